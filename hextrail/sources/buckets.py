"""Hash-bucketed Parquet tables, where key lookups use partition pruning to read only a few small directories."""

import math
from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.scratch import checkpoint
from hextrail.sources import files

ROWS_PER_BUCKET_SETTING = "spark.hextrail.rowsPerBucket"
_DEFAULT_ROWS_PER_BUCKET = 100_000
_MAX_BUCKETS = 1 << 16
_BUCKET_COLUMN = "key_bucket"


def compute_bucket_id(key_cols: Sequence[str], n_buckets: int) -> Column:
    """Hash the key columns to a bucket id.

    Bucket counts are powers of two, so a key's id for a smaller count is this id modulo that count.
    """
    return F.pmod(
        F.xxhash64(*(F.col(name).cast("string") for name in key_cols)), F.lit(n_buckets)
    ).cast("int")


def write_buckets(df: DataFrame, path: str, key_cols: Sequence[str]) -> None:
    """Write ``df`` to up to 65,536 buckets, based on row count. Data that fits in one bucket is not partitioned."""
    spark, df = df.sparkSession, checkpoint(df)
    required_buckets = math.ceil(
        df.count()
        / int(spark.conf.get(ROWS_PER_BUCKET_SETTING, str(_DEFAULT_ROWS_PER_BUCKET)))
    )
    if required_buckets <= 1:
        df.write.parquet(path)
        return
    n_buckets = min(1 << (required_buckets - 1).bit_length(), _MAX_BUCKETS)
    # Unlike a repartition, a rebalance lets several tasks write the bucket of a hot key.
    bucketed_df = df.withColumn(
        _BUCKET_COLUMN, compute_bucket_id(key_cols, n_buckets)
    ).hint("rebalance", _BUCKET_COLUMN)
    bucketed_df.write.parquet(path, partitionBy=_BUCKET_COLUMN)
    files.write_json(spark, f"{path}/_buckets.json", n_buckets)


def get_buckets_for_keys(
    keys_df: DataFrame, key_cols: Sequence[str], n_buckets: int
) -> set[int]:
    """Return the bucket ids for the keys in ``keys_df``."""
    if n_buckets == 1:
        return {0}
    return {
        bucket
        for (bucket,) in keys_df.select(compute_bucket_id(key_cols, n_buckets))
        .distinct()
        .collect()
    }


class BucketedTable:
    """Reader for a table written by ``write_buckets``. The file listing is cached on first read."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        metadata_path = f"{path}/_buckets.json"
        self.n_buckets: int = (
            files.read_json(spark, metadata_path)
            if files.exists(spark, metadata_path)
            else 1
        )
        self._spark = spark
        self._path = path
        self._schema = schema

    @cached_property
    def _scan(self) -> DataFrame:
        return self._spark.read.schema(f"{self._schema}, {_BUCKET_COLUMN} int").parquet(
            self._path
        )

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only the given ``buckets``, whose ids may come from a table with more buckets."""
        bucket_ids = (
            range(self.n_buckets)
            if buckets is None
            else {bucket % self.n_buckets for bucket in buckets}
        )
        if len(bucket_ids) == self.n_buckets:
            return self._scan.drop(_BUCKET_COLUMN)
        return self._scan.filter(
            f"{_BUCKET_COLUMN} IN ({', '.join(map(str, sorted(bucket_ids))) or 'NULL'})"
        ).drop(_BUCKET_COLUMN)
