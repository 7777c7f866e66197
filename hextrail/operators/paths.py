"""Distributed shortest paths between many pairs of cells.

The graph is partitioned into overlapping regions, one per tile. Each task runs a bounded batch of searches
within one region. A search continues in the next region only if that could still lower a target's cost.
This takes one Spark round per region crossed rather than per move, so a city-sized graph needs one round.
Only a cost and a parent pointer pass between regions. A final round reconstructs the legs of the best paths.
A search with no length limit leaves its first region only for targets known to be reachable.

Ties on cost are broken by the fewest regions crossed, then the fewest moves, then the lowest predecessor
cell names.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hextrail.functions.arrays import collect_in_order
from hextrail.functions.grid import Hex
from hextrail.functions.tiles import cell_to_tile
from hextrail.operators.joins import LookupTable, cogroup_in_lots, salted_join
from hextrail.operators.ranking import first_per_group
from hextrail.operators.reachability import ENDPOINT_COLUMNS, label_reachable
from hextrail.scratch import checkpoint, stored

ANY_LENGTH = 2**31 - 1
PATH_KEY = ["from_cell", "to_cell", "n_moves"]

# Pairs with the same source cell, the same target tile and similar lengths share one search.
_SEARCH_KEY = ["from_cell", "goal"]
_LENGTHS_PER_SEARCH = 64
_SEARCHES_PER_TASK = 256
_TILE_BITS = 8

# A leg is a path segment within one region, from an entry to a target (arrival) or an exit. Only arrivals populate
# ``via``, which excludes the entry cell. An open row marks a target that is reachable from outside its own region.
_ARRIVAL, _EXIT, _OPEN = range(3)
_LEG_SCHEMA = pa.schema(
    {
        "kind": pa.int32(),
        "from_cell": pa.string(),
        "goal": pa.int64(),
        "to_cell": pa.string(),
        "n_moves": pa.int32(),
        "moves": pa.int32(),
        "cost": pa.float64(),
        "region": pa.int64(),
        "entry_cell": pa.string(),
        "entry_moves": pa.int32(),
        "via": pa.list_(pa.string()),
    }
)
_PREVIOUS_LEG_TYPE = "struct<region: bigint, entry_cell: string, entry_moves: int, to_cell: string, moves: int>"


def find_shortest_paths(
    edges: DataFrame,
    requests: DataFrame,
    exact_length: bool = False,
    tile_bits: int = _TILE_BITS,
) -> DataFrame:
    """Return a minimum-cost path for each distinct ``from_cell``, ``to_cell`` and ``n_moves``, if one exists.

    ``edges`` has ``from_cell``, ``to_cell`` and a non-negative ``cost``. A path has at most
    ``n_moves`` edges, or exactly that many with ``exact_length``. The result adds the path's ``cost``
    and ``via``, its cells excluding the endpoints. Tiles are ``2 ** tile_bits`` cells wide.
    """
    regions = checkpoint(_assign_edges_to_regions(edges, tile_bits))
    tile = cell_to_tile("to_cell", tile_bits).alias("tile")
    goal = F.xxhash64(tile, F.floor(F.col("n_moves") / _LENGTHS_PER_SEARCH)).alias(
        "goal"
    )
    pairs = requests.select(*PATH_KEY).distinct()
    is_same_cell = F.col("from_cell") == F.col("to_cell")
    source_cells = regions.select(
        "from_cell", F.lit(True).alias("has_edges")
    ).distinct()
    candidates = (
        LookupTable(source_cells, ["from_cell"])
        .join(pairs, PATH_KEY, "left")
        .where(is_same_cell | F.col("has_edges"))
    )
    targets = checkpoint(
        candidates.select(*PATH_KEY, goal, F.lit(None).cast("double").alias("cost"))
    )

    # Start in the targets' region, so the first round also determines whether they are reachable from outside it.
    legs = _search_regions(
        regions, _starts(targets.select("*", tile)), targets, exact_length, round_no=0
    )
    arrivals = _filter_by_kind(legs, _ARRIVAL)
    exits = [_filter_by_kind(legs, _EXIT)]
    if not exits[0].isEmpty():
        targets = checkpoint(
            _drop_unreachable_targets(
                _filter_by_kind(legs, _OPEN).select(*PATH_KEY, "goal"),
                regions,
                tile_bits,
            )
        )
    while not exits[-1].isEmpty():
        target_costs = targets.join(
            arrivals.select(*PATH_KEY, "cost"), PATH_KEY, "left"
        )
        legs = _search_regions(
            regions,
            exits[-1].select("*", tile),
            target_costs,
            exact_length,
            round_no=len(exits),
        )
        order_by = ["cost", "round_no", "moves", F.reverse("via")]
        arrivals = checkpoint(
            first_per_group(
                arrivals.union(_filter_by_kind(legs, _ARRIVAL)), PATH_KEY, order_by
            )
        )
        exits.append(
            stored(
                _drop_dominated_exits(
                    _filter_by_kind(legs, _EXIT),
                    reduce(DataFrame.union, exits),
                    exact_length,
                )
            )
        )

    if len(exits) > 1:
        arrivals = arrivals.withColumn(
            "legs", F.array().cast(f"array<{_PREVIOUS_LEG_TYPE}>")
        )
        arrivals = _reconstruct_paths(
            reduce(_backtrack_exits, reversed(exits[:-1]), arrivals), regions
        )
    intermediate_cells = F.slice(
        "via", 1, F.greatest(F.size("via") - 1, F.lit(0))
    ).alias("via")
    return arrivals.select(*PATH_KEY, "cost", intermediate_cells)


def _filter_by_kind(legs: DataFrame, kind: int) -> DataFrame:
    return legs.where(F.col("kind") == kind)


def _assign_edges_to_regions(edges: DataFrame, tile_bits: int) -> DataFrame:
    """Replicate each edge to its endpoints' regions. A region is a tile, plus a quarter-tile margin on planar grids."""
    margin = (1 << tile_bits) // 4

    def get_nearby_tiles(endpoint: str) -> Column:
        cell = Hex.columns(f"{endpoint}_")
        own_tile = F.array(cell_to_tile(f"{endpoint}_cell", tile_bits))
        corners = product(
            (cell.q - margin, cell.q + margin), (cell.r - margin, cell.r + margin)
        )
        return F.when(cell.q.isNull(), own_tile).otherwise(
            F.array(*(Hex(*corner).tile(tile_bits) for corner in corners))
        )

    return (
        edges.select(
            "*",
            *Hex.named("from_cell").aliased("from_"),
            *Hex.named("to_cell").aliased("to_"),
        )
        .withColumns(
            {
                f"{endpoint}_tiles": get_nearby_tiles(endpoint)
                for endpoint in ("from", "to")
            }
        )
        .withColumn("tile", F.explode(F.array_union("from_tiles", "to_tiles")))
        .withColumns(
            {
                f"{endpoint}_inside": F.array_contains(
                    f"{endpoint}_tiles", F.col("tile")
                )
                for endpoint in ("from", "to")
            }
        )
        .select("tile", "from_cell", "to_cell", "cost", "from_inside", "to_inside")
    )


def _drop_unreachable_targets(
    targets: DataFrame, regions: DataFrame, tile_bits: int
) -> DataFrame:
    """Drop unreachable pairs with no length limit, since their searches would traverse every reachable cell."""
    is_unbounded = F.col("n_moves") == ANY_LENGTH
    pairs = targets.where(is_unbounded)
    if pairs.isEmpty():
        return targets
    reachable_pairs = label_reachable(regions, pairs, tile_bits).where("reachable")
    return pairs.join(reachable_pairs, ENDPOINT_COLUMNS, "left_semi").unionByName(
        targets.where(~is_unbounded)
    )


def _drop_dominated_exits(
    exits: DataFrame, previous_exits: DataFrame, exact_length: bool
) -> DataFrame:
    """Deduplicate exits and drop those the same search already reached at no greater cost and move count.

    With ``exact_length``, only exits with equal move counts are compared.
    """
    exits = first_per_group(
        exits, [*_SEARCH_KEY, "to_cell", "moves"], ["cost", "entry_cell", "entry_moves"]
    )
    key_conditions = [
        F.col(f"new.{name}") == F.col(f"old.{name}")
        for name in (*_SEARCH_KEY, "to_cell")
    ]
    is_dominated = F.expr(
        f"old.cost <= new.cost AND old.moves {'=' if exact_length else '<='} new.moves"
    )
    return exits.alias("new").join(
        previous_exits.alias("old"), [*key_conditions, is_dominated], "left_anti"
    )


def _backtrack_exits(arrivals: DataFrame, exits: DataFrame) -> DataFrame:
    """Follow parent pointers back through one round's exits, appending each non-empty leg to ``legs``."""
    predecessors = exits.select(
        *_SEARCH_KEY,
        (F.col("round_no") + 1).alias("round_no"),
        F.col("to_cell").alias("entry_cell"),
        F.col("moves").alias("entry_moves"),
        F.struct("round_no", "entry_cell", "entry_moves").alias("before"),
        F.when(
            F.expr("moves > entry_moves"),
            F.struct(*StructType.fromDDL(_PREVIOUS_LEG_TYPE).names),
        ).alias("leg"),
    )
    pointer_cols = ["round_no", "entry_cell", "entry_moves"]
    updates = {name: F.coalesce(f"before.{name}", name) for name in pointer_cols}
    updates["legs"] = F.array_compact(F.array_append("legs", F.col("leg")))
    return checkpoint(
        arrivals.join(predecessors, [*_SEARCH_KEY, *pointer_cols], "left")
        .withColumns(updates)
        .drop("before", "leg")
    )


def _reconstruct_paths(arrivals: DataFrame, regions: DataFrame) -> DataFrame:
    """Prepend the cells of each path's earlier ``legs`` to ``via`` by rerunning the search for each distinct leg."""
    n_moves = F.col("leg.moves") - F.col("leg.entry_moves")
    legs = arrivals.select(
        F.struct(*PATH_KEY).alias("path"), F.explode("legs").alias("leg")
    ).select(
        "path",
        "leg.entry_moves",
        F.col("leg.region").alias("tile"),
        F.col("leg.entry_cell").alias("from_cell"),
        "leg.to_cell",
        n_moves.alias("n_moves"),
        F.xxhash64("leg.region", F.floor(n_moves / _LENGTHS_PER_SEARCH)).alias("goal"),
    )
    if legs.isEmpty():
        return arrivals
    join_keys = [*PATH_KEY, "goal"]
    targets = legs.select(
        *join_keys, F.lit(None).cast("double").alias("cost")
    ).distinct()
    leg_paths = _filter_by_kind(
        _search_regions(regions, _starts(legs), targets, exact_length=True, round_no=0),
        _ARRIVAL,
    )
    prefixes = (
        salted_join(legs, leg_paths.select(*join_keys, "via"), join_keys, ["path"])
        .groupBy(*(f"path.{name}" for name in PATH_KEY))
        .agg(F.flatten(collect_in_order("via", "entry_moves")).alias("before"))
    )
    return arrivals.join(prefixes, PATH_KEY, "left").withColumn(
        "via", F.coalesce(F.concat("before", "via"), "via")
    )


def _starts(searches: DataFrame) -> DataFrame:
    """Return each search's initial entry in its ``tile``: the source cell, with zero moves and cost."""
    return searches.selectExpr(
        *_SEARCH_KEY, "tile", "from_cell AS to_cell", "0 AS moves", "0D AS cost"
    ).distinct()


def _search_regions(
    regions: DataFrame,
    entries: DataFrame,
    targets: DataFrame,
    exact_length: bool,
    round_no: int,
) -> DataFrame:
    """Run one search round and return the legs from ``entries`` through their regions."""

    def collect_endpoints(
        df: DataFrame, keys: list[str], moves: str, output_col: str
    ) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.collect_list(F.struct("to_cell", moves, "cost")).alias(output_col)
        )

    def search_region(searches: pa.Table, edges: pa.Table) -> pa.Table:
        searches = searches.to_pylist()
        graph = _RegionGraph(
            edges,
            {
                endpoint["to_cell"]
                for row in searches
                for endpoint in row["entries"] + row["targets"]
            },
        )
        legs = [
            {
                "from_cell": search["from_cell"],
                "goal": search["goal"],
                "region": search["tiles"][0],
                **leg,
            }
            for search in searches
            for leg in graph.search(
                search["entries"],
                search["targets"],
                exact_length,
                at_home=round_no == 0,
            )
        ]
        return pa.Table.from_pylist(legs, _LEG_SCHEMA)

    searches = collect_endpoints(
        entries.withColumn("tiles", F.array("tile")),
        ["tiles", *_SEARCH_KEY],
        "moves",
        "entries",
    )
    searches = searches.join(
        collect_endpoints(targets, _SEARCH_KEY, "n_moves", "targets"), _SEARCH_KEY
    )
    batches = cogroup_in_lots(searches, regions, _SEARCH_KEY, _SEARCHES_PER_TASK)
    return stored(
        batches.applyInArrow(search_region, from_arrow_schema(_LEG_SCHEMA)).withColumn(
            "round_no", F.lit(round_no)
        )
    )


class _SearchFrontier(NamedTuple):
    """Sorted nodes reached at one move count, with their minimum costs, parents (-1 if none) and entry indices."""

    nodes: np.ndarray
    costs: np.ndarray
    parents: np.ndarray
    origins: np.ndarray


class _RegionGraph:
    """One region's graph in CSR format. Node IDs follow name order; node ``i`` has edges ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, edges: pa.Table, extra_cells: set[str]):
        edges = edges.sort_by("from_cell")
        endpoints = [
            edges[f"{endpoint}_cell"].to_pylist() for endpoint in ("from", "to")
        ]
        self._names = sorted(extra_cells.union(*endpoints))
        self._node = {name: node for node, name in enumerate(self._names)}
        tails, self._heads = (
            np.array([self._node[name] for name in names], np.int64)
            for names in endpoints
        )
        self._offsets = np.searchsorted(tails, np.arange(len(self._names) + 1))
        self._costs = edges["cost"].to_numpy()
        self._outside = np.ones(len(self._names), bool)
        for endpoint, nodes in (("from", tails), ("to", self._heads)):
            self._outside[nodes[edges[f"{endpoint}_inside"].to_numpy()]] = False

        self._entered, nodes = np.zeros(len(self._names), bool), np.flatnonzero(
            self._outside
        )
        while len(nodes):
            nodes = np.unique(self._heads[self._edges_from(nodes)[0]])
            nodes = nodes[~self._entered[nodes]]
            self._entered[nodes] = True

    def search(
        self,
        entries: list[dict],
        target_rows: list[dict],
        exact_length: bool,
        at_home: bool,
    ) -> Iterator[dict]:
        """Expand the frontier from ``entries`` one move at a time until no target's cost can improve, then yield legs."""
        targets = np.array([self._node[target["to_cell"]] for target in target_rows])
        move_limits = np.array([target["n_moves"] for target in target_rows])
        best_costs = np.array(
            [
                math.inf if target["cost"] is None else target["cost"]
                for target in target_rows
            ]
        )
        pending = defaultdict(list)
        for entry_idx, entry in enumerate(entries):
            pending[entry["moves"]].append(entry | {"entry_no": entry_idx})
        node_costs = np.full(len(self._names), math.inf)
        frontiers = {}
        arrival_moves = np.full(len(targets), -1)

        nodes, costs, origins, moves = (
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int64),
            min(pending),
        )
        while (active := move_limits >= moves).any():
            nodes, costs, _, _ = frontier = self._one_move_on(
                nodes, costs, origins, pending.pop(moves, [])
            )
            can_improve = costs < np.minimum(
                node_costs[nodes], best_costs[active].max()
            )
            nodes, costs, _, origins = frontiers[moves] = _SearchFrontier(
                *(column[can_improve] for column in frontier)
            )
            if not len(nodes):
                moves = min(pending, default=math.inf)
                continue
            if not exact_length:
                node_costs[nodes] = costs
            idx = np.minimum(np.searchsorted(nodes, targets), len(nodes) - 1)
            improved = (
                (nodes[idx] == targets)
                & (costs[idx] < best_costs)
                & (move_limits == moves if exact_length else active)
            )
            best_costs[improved], arrival_moves[improved] = costs[idx[improved]], moves
            inside = ~self._outside[nodes]
            nodes, costs, origins, moves = (
                nodes[inside],
                costs[inside],
                origins[inside],
                moves + 1,
            )

        def build_leg(node: int, moves: int) -> dict:
            idx = frontiers[moves].nodes.searchsorted(node)
            entry = entries[frontiers[moves].origins[idx]]
            end = {
                "to_cell": self._names[node],
                "moves": moves,
                "cost": frontiers[moves].costs[idx],
            }
            return end | {"entry_cell": entry["to_cell"], "entry_moves": entry["moves"]}

        for target in np.flatnonzero(arrival_moves >= 0):
            end = targets[target], arrival_moves[target]
            yield {
                "kind": _ARRIVAL,
                "n_moves": move_limits[target],
                "via": self._trail(frontiers, *end),
                **build_leg(*end),
            }
        is_open = self._entered[targets] if at_home else np.ones(len(targets), bool)
        exits = [
            {"kind": _EXIT, **build_leg(node, moves)}
            for moves, (nodes, costs, _, _) in frontiers.items()
            for node in nodes[
                self._outside[nodes]
                & (costs < best_costs[is_open & (move_limits > moves)].max(initial=0))
            ]
        ]
        yield from exits
        if exits and at_home:
            yield from (
                {"kind": _OPEN, **target_rows[target]}
                for target in np.flatnonzero(is_open)
            )

    def _edges_from(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing edge indices of ``nodes``, and the position in ``nodes`` of each edge's source."""
        degrees = self._offsets[nodes + 1] - self._offsets[nodes]
        source_idx = np.repeat(np.arange(len(nodes)), degrees)
        return (
            np.arange(len(source_idx))
            + (self._offsets[nodes + 1] - np.cumsum(degrees))[source_idx],
            source_idx,
        )

    def _one_move_on(
        self,
        nodes: np.ndarray,
        costs: np.ndarray,
        origins: np.ndarray,
        entries: list[dict],
    ) -> _SearchFrontier:
        """Return the next frontier: the successors of ``nodes`` plus new ``entries``, at the minimum cost per node."""
        edges, source_idx = self._edges_from(nodes)
        next_nodes = self._heads[edges]
        costs = costs[source_idx] + self._costs[edges]
        parents = nodes[source_idx]
        origins = origins[source_idx]
        if entries:
            next_nodes = np.append(
                next_nodes, [self._node[entry["to_cell"]] for entry in entries]
            )
            costs = np.append(costs, [entry["cost"] for entry in entries])
            parents = np.append(parents, [-1] * len(entries))
            origins = np.append(origins, [entry["entry_no"] for entry in entries])
        order = np.lexsort((costs, next_nodes))
        best_idx = order[np.diff(next_nodes[order], prepend=-1) > 0]
        return _SearchFrontier(
            next_nodes[best_idx], costs[best_idx], parents[best_idx], origins[best_idx]
        )

    def _trail(
        self, frontiers: dict[int, _SearchFrontier], node: int, moves: int
    ) -> list[str]:
        cells = []
        while (
            parent := frontiers[moves].parents[
                frontiers[moves].nodes.searchsorted(node)
            ]
        ) >= 0:
            cells.append(self._names[node])
            node, moves = parent, moves - 1
        return cells[::-1]
