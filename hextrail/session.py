"""Spark session setup and the recommended configuration for hextrail jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One pass of an iterative job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no custom classes, and a per-session class loader slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Value stack for each setting overridden by ``temporary_settings``: the original, then one per active context.
_OVERRIDES: dict[tuple[SparkSession, str], list[str | None]] = {}
_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("hextrail").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for queries started in this context, and restore the previous values on exit.

    Contexts may overlap across threads. The original value is restored when the last one exits.
    """
    with _LOCK:
        for name, value in settings.items():
            _OVERRIDES.setdefault((spark, name), [spark.conf.get(name, None)]).append(
                value
            )
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _LOCK:
            for name in settings:
                value_stack = _OVERRIDES.pop((spark, name))[:-1]
                if len(value_stack) > 1:
                    _OVERRIDES[spark, name] = value_stack
                if value_stack[-1] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value_stack[-1])


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
