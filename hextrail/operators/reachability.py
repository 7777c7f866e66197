"""Distributed reachability between pairs of cells in a directed graph.

A search can only prove a target unreachable by visiting everything reachable from the source, so this module
contracts the graph instead, once for all pairs. Each task condenses one tile into strongly connected components
and keeps only the boundary components (``gates``): those with an edge crossing the tile boundary. A pair is
resolved once a path connects it within a tile, or one endpoint has no path to or from the boundary. The endpoints
of the remaining pairs are replaced by boundary components, and the next pass runs on the contracted graph with
tiles sixteen times as wide.

Tasks therefore load only the boundaries of smaller tiles, not their internal edges, and a worldwide graph takes
four passes.
"""

from collections import defaultdict
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hextrail.functions.tiles import cell_to_tile
from hextrail.operators.joins import cogroup_in_lots
from hextrail.scratch import stored

ENDPOINT_COLUMNS = ["from_cell", "to_cell"]

_INITIAL_TILE_BITS = 8
_GROWTH_BITS = 4
_TILED_PASSES = 3
_PAIRS_PER_TASK = 8192

_EDGE_SCHEMA = pa.schema(dict.fromkeys(ENDPOINT_COLUMNS, pa.string()))
# A pair is reachable (``joined``) if any of its ``sources`` has a path to any of its ``targets``.
_PAIR_SCHEMA = pa.schema(
    [
        *_EDGE_SCHEMA,
        ("joined", pa.bool_()),
        ("sources", pa.list_(pa.string())),
        ("targets", pa.list_(pa.string())),
    ]
)


def label_reachable(
    edges: DataFrame, pairs: DataFrame, tile_bits: int = _INITIAL_TILE_BITS
) -> DataFrame:
    """Return each distinct ``from_cell`` and ``to_cell`` in ``pairs``, with a ``reachable`` flag based on ``edges``.

    A cell always reaches itself, even if it is not in the graph. Pairs and edges with a null endpoint are dropped.
    The initial tiles are ``2 ** tile_bits`` cells wide; their size does not affect the result.
    """
    edges, pairs = (
        df.select(*ENDPOINT_COLUMNS).dropna().distinct() for df in (edges, pairs)
    )
    pairs, resolved = (
        pairs.withColumns(
            {"sources": F.array("from_cell"), "targets": F.array("to_cell")}
        ),
        [],
    )
    is_unresolved = ~F.col("joined") & (F.size("sources") > 0) & (F.size("targets") > 0)
    for pass_no in range(_TILED_PASSES + 1):
        bits = tile_bits + pass_no * _GROWTH_BITS
        tiles = [
            (
                cell_to_tile(name, bits)
                if pass_no < _TILED_PASSES
                else F.lit(0).cast("long")
            )
            for name in ENDPOINT_COLUMNS
        ]
        tiled_edges = stored(_explode_endpoint_tiles(edges, *tiles))
        pairs = stored(
            _moved_to_gates(_explode_endpoint_tiles(pairs, *tiles), tiled_edges)
        )
        resolved.append(
            pairs.where(~is_unresolved).select(
                *ENDPOINT_COLUMNS, F.col("joined").alias("reachable")
            )
        )
        pairs = pairs.where(is_unresolved)
        if pairs.isEmpty():
            break
        edges = tiled_edges.groupBy("tile").applyInArrow(
            _contract_tile, from_arrow_schema(_EDGE_SCHEMA)
        )
    return reduce(DataFrame.union, resolved)


def _explode_endpoint_tiles(
    rows: DataFrame, from_tile: Column, to_tile: Column
) -> DataFrame:
    """Emit one row per distinct endpoint ``tile``, flagging which endpoints lie inside it."""
    return (
        rows.withColumns({"from_tile": from_tile, "to_tile": to_tile})
        .withColumn(
            "tile", F.explode(F.array_distinct(F.array("from_tile", "to_tile")))
        )
        .withColumns(
            {
                f"{endpoint}_inside": F.col(f"{endpoint}_tile") == F.col("tile")
                for endpoint in ("from", "to")
            }
        )
        .drop("from_tile", "to_tile")
    )


def _moved_to_gates(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Check reachability and map endpoints to boundary components per tile, then merge each pair's results."""
    batches = cogroup_in_lots(
        pairs.withColumn("tiles", F.array("tile")).drop("tile"),
        edges,
        ENDPOINT_COLUMNS,
        _PAIRS_PER_TASK,
    )
    results = batches.applyInArrow(
        _resolve_tile_reachability, from_arrow_schema(_PAIR_SCHEMA)
    )
    return results.groupBy(*ENDPOINT_COLUMNS).agg(
        *(F.max(name).alias(name) for name in ("joined", "sources", "targets"))
    )


def _resolve_tile_reachability(pairs: pa.Table, edges: pa.Table) -> pa.Table:
    graph, rows = _TileGraph(edges), pairs.to_pylist()
    sources = [
        graph.groups_of(row["sources"] if row["from_inside"] else ()) for row in rows
    ]
    targets = [
        graph.groups_of(row["targets"] if row["to_inside"] else ()) for row in rows
    ]
    bitmasks = _propagate_reachability(sources, graph.ahead)
    results = {
        "joined": [
            row["from_cell"] == row["to_cell"]
            or any(
                bitmasks[component] >> pair_idx & 1 for component in targets[pair_idx]
            )
            for pair_idx, row in enumerate(rows)
        ],
        "sources": graph.first_gates(sources, graph.ahead),
        "targets": graph.first_gates(targets, graph.behind),
    }
    return pa.table(pairs.select(ENDPOINT_COLUMNS).to_pydict() | results, _PAIR_SCHEMA)


def _contract_tile(edges: pa.Table) -> pa.Table:
    """Contract a tile to its outgoing edges and shortcuts between its boundary cells, for use in the next pass."""
    graph = _TileGraph(edges)
    boundary_components = sorted(graph.gates)
    successors = graph.first_gates(
        [graph.ahead[component] for component in boundary_components], graph.ahead
    )
    contracted_edges = graph.leaving + [
        (tail, head)
        for tail, heads in zip(boundary_components, successors, strict=True)
        for head in heads
    ]
    for cell in sorted(graph.border - graph.gates):
        contracted_edges += [(cell, graph.group[cell]), (graph.group[cell], cell)]
    return pa.Table.from_pylist(
        [dict(zip(ENDPOINT_COLUMNS, edge, strict=True)) for edge in contracted_edges],
        _EDGE_SCHEMA,
    )


class _TileGraph:
    """One tile's graph condensed into strongly connected components, each identified by its lowest cell name.

    ``ahead`` maps each component to its successors and is in topological order. ``behind`` maps each to its
    predecessors and is in reverse topological order.
    """

    def __init__(self, edges: pa.Table):
        successors = defaultdict(set)
        predecessors = defaultdict(set)
        self.border, self.leaving = set(), []
        columns = (
            edges.select([*ENDPOINT_COLUMNS, "from_inside", "to_inside"])
            .to_pydict()
            .values()
        )
        for tail, head, tail_inside, head_inside in zip(*columns, strict=True):
            if tail_inside and head_inside:
                successors[tail].add(head)
                predecessors[head].add(tail)
            elif tail_inside:
                self.border.add(tail)
                self.leaving.append((tail, head))
            else:
                self.border.add(head)

        components = {
            min(cells): cells
            for cells in _strongly_connected_components(
                self.border.union(successors), successors, predecessors
            )
        }
        self.group = {
            cell: name for name, cells in components.items() for cell in cells
        }
        self.gates = self.groups_of(self.border)

        def condense_edges(
            moves: Mapping[str, set[str]], names: Iterable[str]
        ) -> dict[str, set[str]]:
            return {
                name: self.groups_of(
                    neighbour for cell in components[name] for neighbour in moves[cell]
                )
                - {name}
                for name in names
            }

        self.ahead = condense_edges(successors, components)
        self.behind = condense_edges(predecessors, reversed(components))

    def groups_of(self, cells: Iterable[str]) -> set[str]:
        return {self.group[cell] for cell in cells if cell in self.group}

    def first_gates(
        self, sources: Sequence[set[str]], moves: Mapping[str, set[str]]
    ) -> list[list[str]]:
        """For each set of source components, return the boundary components reachable without crossing another one."""
        bitmasks = _propagate_reachability(sources, moves, self.gates)
        results = [[] for _ in sources]
        for component in sorted(self.gates):
            mask = bitmasks[component]
            while mask:
                results[(mask & -mask).bit_length() - 1].append(component)
                mask &= mask - 1
        return results


def _propagate_reachability(
    sources: Sequence[set[str]],
    moves: Mapping[str, set[str]],
    stop_at: Container[str] = (),
) -> dict[str, int]:
    """Compute a bitmask per component in one topological pass, with bit ``i`` set if ``sources[i]`` reaches it."""
    bitmasks = defaultdict(int)
    for source_idx, components in enumerate(sources):
        for component in components:
            bitmasks[component] |= 1 << source_idx
    for component, neighbours in moves.items():
        if component in bitmasks and component not in stop_at:
            for neighbour in neighbours:
                bitmasks[neighbour] |= bitmasks[component]
    return bitmasks


def _strongly_connected_components(
    roots: Iterable[str],
    successors: Mapping[str, set[str]],
    predecessors: Mapping[str, set[str]],
) -> Iterator[list[str]]:
    """Yield strongly connected components in topological order, using Kosaraju's algorithm (Sharir, 1981)."""
    postorder, unassigned, stack = [], set(), [(None, iter(roots))]
    while stack:
        next_cell = next(
            (cell for cell in stack[-1][1] if cell not in unassigned), None
        )
        if next_cell is None:
            postorder.append(stack.pop()[0])
        else:
            unassigned.add(next_cell)
            stack.append((next_cell, iter(successors[next_cell])))
    for root in reversed(postorder):
        if root in unassigned:
            unassigned.remove(root)
            component = [root]
            for cell in component:
                component += predecessors[cell] & unassigned
                unassigned -= predecessors[cell]
            yield component
