import random
from collections import Counter

from pyspark.sql import functions as F

from hextrail.functions.draws import seeded_hash
from hextrail.operators.joins import salted_join
from hextrail.operators.ranking import (
    RandomOrder,
    exact_median,
    number_duplicates,
    with_global_row_number,
    with_exclusive_prefix_sum,
)
from hextrail.session import temporary_settings


def test_rows_are_numbered_in_order_across_partitions(spark):
    names_df = spark.range(400_000).select(
        F.md5(F.col("id").cast("string")).alias("name")
    )
    numbered_df = with_global_row_number(names_df, ["name"], "number", start=5)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.toArrow().sort_by("name")["number"].to_pylist() == list(
        range(5, 400_005)
    )


def test_random_order_is_exact_with_tied_hashes(spark):
    df = (
        spark.range(3000)
        .withColumn("group", F.col("id") % 40)
        .withColumn("drawn", seeded_hash(1, "test", "group"))
    )
    order = RandomOrder(df, F.col("drawn"), "id")
    splits_df = order.cut(df, "part", {"early": 1234, "late": 3000})
    ranked = sorted(
        splits_df.select(
            "drawn", "id", order.rank(), F.col("part") == "early"
        ).collect()
    )
    assert [row[2:] for row in ranked] == [(rank, rank < 1234) for rank in range(3000)]


def test_duplicates_span_splits_only_when_sizes_require_it(spark):
    df = spark.range(100).select((F.col("id") % 4).alias("key"))
    splits_df = RandomOrder(df, F.col("key"), "key").cut(
        df, "part", {"none": 0, "a": 30, "b": 35, "c": 75, "d": 100}
    )
    expected = [
        (0, "a", 25),
        (1, "a", 5),
        (1, "b", 5),
        (1, "c", 15),
        (2, "c", 25),
        (3, "d", 25),
    ]
    assert sorted(splits_df.groupBy("key", "part").count().collect()) == expected


def test_prefix_sum_accumulates_across_partitions(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        prefix_sums_df = with_exclusive_prefix_sum(
            spark.range(500), ["id"], "id", "before"
        )
    assert sorted(prefix_sums_df.collect()) == [
        (n, n * (n - 1) // 2) for n in range(500)
    ]


def test_salted_join_distributes_skewed_key_and_matches_unsalted_join(spark):
    facts_df = spark.range(4000).withColumn("key", F.least("id", F.lit(9)))
    lookup_df = spark.range(5, 12).toDF("key")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        rows = (
            salted_join(facts_df, lookup_df, ["key"], ["id"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in rows) == list(range(5, 4000))
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_large_duplicate_group_is_numbered_across_partitions(spark):
    duplicates_df = number_duplicates(
        spark.range(450_001).select(F.least("id", F.lit(1)).alias("value"))
    ).filter("value = 1")
    summary_df = duplicates_df.withColumn("task", F.spark_partition_id()).agg(
        F.count("*"),
        F.countDistinct("copy_no"),
        F.min("copy_no"),
        F.max("copy_no"),
        F.countDistinct("task") > 1,
    )
    assert tuple(summary_df.first()) == (450_000, 450_000, 0, 449_999, True)


def test_exact_median_returns_lower_median(spark):
    rng = random.Random(3)
    groups = {
        "single": [0.0],
        "even": [1.0, 2.0, 3.0, 1e9],
        "one bin": [100 + rng.random() / 1e6 for _ in range(101)],
        "mostly equal": [7.0] * 600 + [rng.expovariate(0.1) for _ in range(400)],
    }
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        ["key", "value"],
    )
    expected = {
        key: sorted(values)[(len(values) - 1) // 2] for key, values in groups.items()
    }
    assert dict(exact_median(df, ["key"], "value", "median").collect()) == expected
