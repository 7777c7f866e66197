"""Utilities for broadcasting a table or model to executors, subject to a size limit in bytes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_BYTES_SETTING = "spark.hextrail.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_FIELD_BYTES = 8


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a single broadcast table."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size as eight bytes per value plus the length of string and binary values.

    This triggers a Spark job, so prefer a checkpointed input.
    """
    column_sizes = [
        _estimate_value_size(df[field.name], field.dataType) for field in df.schema
    ]
    return df.agg(F.sum(sum(column_sizes, F.lit(0).cast("long")))).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_in_bytes(df) <= get_max_broadcast_bytes(df.sparkSession)


def _estimate_value_size(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            content_size = F.octet_length(value)
        case ArrayType():
            content_size = F.aggregate(
                value,
                F.lit(0),
                lambda acc, x: acc + _estimate_value_size(x, data_type.elementType),
            )
        case StructType():
            content_size = sum(
                (
                    _estimate_value_size(value[field.name], field.dataType)
                    for field in data_type
                ),
                F.lit(0),
            )
        case _:
            content_size = F.lit(0)
    return F.coalesce(content_size, F.lit(0)) + _FIELD_BYTES


def broadcast_with_worker_cache[Data, Built](
    spark: SparkSession, data: Data, build: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Broadcast plain ``data`` and return a function that tasks call to get ``build(data)``.

    The caller must check the size of ``data``. Python workers cache broadcast values between tasks,
    so the result is built once per worker rather than once per task.
    """
    broadcast_state = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(state["data"])
            del state["data"]
        return state["built"]

    return get_or_build
