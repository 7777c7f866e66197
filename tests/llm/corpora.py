"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.session import temporary_settings

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "key KEY_ bytes start end copies unique found digest row row_no rank run copy_no a.b length offset".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es or é ñu ßa".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "x"),
    (5, generate_text(1, 80)),
    (5, generate_text(1, 80)),
    (6, generate_text(1, 80).upper()),
    (7, generate_text(2, 90)),
    (7, generate_text(3, 70)),
    (8, generate_text(2, 90).replace("th", "TH")),
    (None, generate_text(3, 70)),
    (None, generate_text(4, 60)),
    (None, None),
    (-(2**63), "雨 \U0001f600 K İ \x00 ΟΔΟΣ <|endoftext|> " * 30),
    (2**63 - 1, generate_text(5, 70_000) + " " + generate_text(4, 60)),
    (9, "a" * 3000),
]


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with at most three partitions and extra columns that test for name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def read_rows(
    tables_dir: str,
    name: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    table = pq.read_table(f"{tables_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(tables_dir, f"{name}.parquet"))
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_lower_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", to_lower_bytes(text))


@contextmanager
def many_small_tasks(spark: SparkSession) -> Iterator[None]:
    """Simulate a large input by disabling shuffle partition coalescing and using small Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with temporary_settings(spark, settings):
        yield
