import random
import zlib
from collections import Counter
from itertools import groupby, pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hextrail.llm import plans
from hextrail.llm.sharding import assign_shards, with_hilbert_index, write_shards
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    many_small_tasks,
    read_rows,
)
from tests.support import assert_same_rows


def assert_balanced_contiguous_shards(rows: list, n_shards: int) -> None:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = Counter(dict.fromkeys(range(n_shards), 0))
    sizes.update(row.shard for row in rows)
    assert len(sizes) == n_shards and max(sizes.values()) - min(sizes.values()) <= 1
    assert [(row.shard, row.slot) for row in rows] == [
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    ]
    assert all(prev.curve_index <= curr.curve_index for prev, curr in pairwise(rows))


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 4), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells_df = spark.createDataFrame(
        list(product(range(1 << bits), repeat=len(axes))), list(axes)
    )
    curve = (
        with_hilbert_index(cells_df.withColumn("cell", F.array(*axes)), axes, bits)
        .orderBy("curve_index")
        .collect()
    )
    assert [row.curve_index for row in curve] == list(range(1 << bits * len(axes)))
    assert {
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell, strict=True))
        for prev, curr in pairwise(curve)
    } == {1}


@pytest.mark.parametrize(
    ("rows", "n_shards"),
    [(EDGE_CASE_DOCUMENTS, 3), (EDGE_CASE_DOCUMENTS[:2], 8), ([], 8)],
    ids=["odd", "few", "empty"],
)
def test_assigns_every_edge_case_row_to_a_shard(spark, rows, n_shards):
    documents_df = create_df(spark, rows).withColumns(
        {"n_chars": F.length("text"), "lang": F.lit(None).cast("string")}
    )
    sharded_df = assign_shards(
        documents_df.withColumn("shard", F.lit("stale")),
        ["n_chars", "lang", "rank"],
        n_shards,
    )
    assert_balanced_contiguous_shards(sharded_df.collect(), n_shards)
    assert_same_rows(sharded_df.drop("curve_index", "shard", "slot"), documents_df)


def test_rows_with_all_null_metadata_are_sharded_by_id(spark):
    df = spark.range(16).selectExpr(
        "id AS doc_id", "string(null) AS lang", "int(null) AS size", "date(null) AS day"
    )
    sharded_df = assign_shards(df, ["lang", "size", "day"], 8).select(
        "doc_id", "shard", "slot"
    )
    assert sorted(sharded_df.collect()) == [
        (doc_id, *divmod(doc_id, 2)) for doc_id in range(16)
    ]


def test_filter_on_either_dimension_can_skip_most_files(spark, tmp_path):
    is_hot_key = F.col("id") % 3 == 0
    df = spark.range(6400).select(
        F.col("id").alias("doc_id"),
        F.when(is_hot_key, "hot")
        .otherwise(F.md5(F.col("id").cast("string")))
        .alias("source"),
        F.when(is_hot_key, 0)
        .otherwise(F.pow(F.pmod(F.hash("id"), 1000), 3))
        .alias("size"),
    )
    with many_small_tasks(spark):
        sharded_df = assign_shards(df, ["source", "size"], 8)
    assert_balanced_contiguous_shards(sharded_df.collect(), 8)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    files = [
        pq.read_table(path).to_pydict() for path in tmp_path.glob("shards/*/*.parquet")
    ]
    assert len(files) == 64 and all(
        file["slot"] == list(range(file["slot"][0], file["slot"][0] + 100))
        for file in files
    )
    for column, value in (("source", "5"), ("size", 700.0**3)):
        assert (
            sum(min(file[column]) <= value <= max(file[column]) for file in files) <= 16
        )


def test_hilbert_shards_plan_includes_every_document(spark, city_tables):
    rows = plans.hilbert_shards(spark, city_tables).collect()
    assert_balanced_contiguous_shards(rows, 8)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in read_rows(city_tables)
    ]
    assert_same_rows([row[:4] for row in rows], expected)


def test_shards_and_slots_match_recursive_hilbert_curve(spark):
    curve = [(0, 0)]
    for half in (1, 2, 4):
        first_quadrant = [(y, x) for x, y in curve]
        last_quadrant = [(2 * half - 1 - y, half - 1 - x) for x, y in curve]
        curve = (
            first_quadrant
            + [(x + shift, y + half) for shift in (0, half) for x, y in curve]
            + last_quadrant
        )

    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice([None, "hot", "hot", *"abcdefgh"]), rng.randrange(40))
        for doc_id in range(203)
    ]

    def quantize(row: tuple, axis: int) -> int:
        values = [other[axis] for other in rows if other[axis] is not None]
        return (
            0
            if row[axis] is None
            else 8 * sum(value < row[axis] for value in values) // len(values)
        )

    sorted_keys = sorted(
        (curve.index((quantize(row, 1), quantize(row, 2))), row[0]) for row in rows
    )
    shards = groupby(
        enumerate(sorted_keys), key=lambda ranked: 5 * ranked[0] // len(rows)
    )
    expected = [
        (doc_id, index, shard, slot)
        for shard, group in shards
        for slot, (_, (index, doc_id)) in enumerate(group)
    ]
    sharded_df = assign_shards(
        create_df(spark, rows, "doc_id bigint, source string, size int"),
        ["source", "size"],
        5,
        bits=3,
    )
    assert_same_rows(
        sharded_df.select("doc_id", "curve_index", "shard", "slot"), expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_write_shards_preserves_all_columns(spark, tmp_path, rows):
    sharded_df = create_df(spark, rows).withColumns(
        {"slot": F.lit(0), "shard": F.pmod(F.hash("doc_id"), F.lit(2))}
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.schema(sharded_df.schema).parquet(str(tmp_path / "shards")),
        sharded_df,
    )
