"""Connected components of the graph of cells linked by trips.

Most edges connect nearby cells, so the graph is contracted tile by tile, with tiles growing
sixteenfold per pass. The work per task is bounded by tile geometry rather than traffic volume, and
a global dataset takes four passes regardless of graph diameter.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.functions.grid import DEFAULT_GRID, Hex, HexGrid, Point
from hextrail.operators.joins import LookupTable, with_group_total
from hextrail.operators.trips import explode_trip_points
from hextrail.scratch import checkpoint

_INITIAL_TILE_BITS = 8
_GROWTH_BITS = 4


def cell_components(
    trips: DataFrame, grid: HexGrid = DEFAULT_GRID, tile_bits: int = _INITIAL_TILE_BITS
) -> DataFrame:
    """Return each visited ``cell`` with its ``component`` (labelled by its minimum cell) and the component size."""
    src, dst = Hex.columns(), Hex.columns("next_")
    transitions = checkpoint(
        explode_trip_points(trips, next_point=1)
        .select(
            *grid.locate(Point.of("point")).aliased(),
            *grid.locate(Point.of("next_point")).aliased("next_")
        )
        .distinct()
    )
    cells = transitions.select(grid.name(src).alias("cell")).distinct()
    links = transitions.where(src.steps_to(dst) == 1).select(
        grid.name(src).alias("one"), grid.name(dst).alias("other")
    )
    members = label_components(cells, links, tile_bits).withColumn("n", F.lit(1))
    return with_group_total(members, ["component"], "n", "n_cells").select(
        "cell", "component", "n_cells"
    )


def label_components(
    cells: DataFrame, links: DataFrame, tile_bits: int = _INITIAL_TILE_BITS
) -> DataFrame:
    """Label each distinct ``cell`` with its ``component``: the minimum cell reachable via ``one``-``other`` edges."""
    src, dst = Hex.columns(), Hex.columns("next_")
    labels = cells.withColumn("component", F.col("cell"))
    links = links.select(
        "*", *Hex.named("one").aliased(), *Hex.named("other").aliased("next_")
    )
    while not links.isEmpty():
        tile = src.tile(tile_bits)
        intra_tile_links = links.where(tile == dst.tile(tile_bits)).select(
            tile.alias("tile"), "one", "other"
        )
        roots = intra_tile_links.groupBy("tile").applyInPandas(
            _union_find, "label string, merged_into string"
        )
        root_lookup = LookupTable(roots, ["label"])
        labels = checkpoint(_relabel(labels, "component", root_lookup))
        links = checkpoint(
            _relabel(_relabel(links, "one", root_lookup), "other", root_lookup).where(
                "one <> other"
            )
        )
        tile_bits += _GROWTH_BITS
    return labels.select("cell", "component")


def _relabel(df: DataFrame, column: str, root_lookup: LookupTable) -> DataFrame:
    """Replace merged labels with their roots. One component soon holds most cells, so its label is a hot key."""
    joined = root_lookup.join(df.withColumn("label", F.col(column)), df.columns, "left")
    return joined.withColumn(column, F.coalesce("merged_into", column)).select(
        *df.columns
    )


def _union_find(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on one tile's edges and map each non-root label to the minimum label in its set."""
    parent: dict[str, str] = {}

    def find_root(label: str) -> str:
        while label in parent:
            parent[label] = parent.get(parent[label], parent[label])
            label = parent[label]
        return label

    for src, dst in zip(links["one"], links["other"], strict=True):
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        if min_root != max_root:
            parent[max_root] = min_root
    return pd.DataFrame(
        [(label, find_root(label)) for label in parent],
        columns=["label", "merged_into"],
    )
