"""Read and write trip and cell sequence CSV files with headers. Parsing matches Python's ``csv`` module."""

import csv
import io
import re
from collections.abc import Sequence
from itertools import compress
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hextrail.functions.arrays import projection_barrier
from hextrail.functions.csv_fields import column_name, parse_record
from hextrail.operators.inference import (
    infer_types,
    get_value_by_name,
    to_typed_columns,
)
from hextrail.operators.joins import LookupTable, prepare_lookup_table
from hextrail.scratch import checkpoint, expiring_tables, new_scratch_table_path
from hextrail.sources import files
from hextrail.sources.csv_records import CSV_GLOB_OPTIONS, read_records

# The sequence column name expected by external tools.
SEQUENCE_HEADER = "Trajectory_Sequence"

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write a directory of CSV part files with headers. Strings are preserved exactly and quoted as needed."""
    rows.write.options(**_CSV_OPTIONS).csv(folder, header=True)


def write_one_csv(rows: DataFrame, path: str) -> None:
    """Write a single CSV file with a header by concatenating part files, for tools that cannot read a directory."""
    spark, header = rows.sparkSession, io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(rows.columns)
    with expiring_tables(spark):
        rows.hint("rebalance").write.options(**_CSV_OPTIONS).csv(
            parts_dir := new_scratch_table_path(spark)
        )
        files.concatenate(spark, header.getvalue(), f"{parts_dir}/*.csv", path)


def read_plain_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read ``write_csv`` output with a known ``schema``, skipping the pre-scan. Values must not need quoting."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **CSV_GLOB_OPTIONS)
        .csv(folder, header=True)
    )


def read_trips_csv(
    spark: SparkSession, path: str, infer_schema: bool = False
) -> DataFrame:
    """Read ``trip_id`` and ``polyline`` from a CSV file or directory. Missing or invalid ids become null.

    With ``infer_schema``, return all columns from all files instead, each cast to the narrowest type that fits
    its values. This requires an extra scan.
    """
    path = files.require_path(spark, path, "trip files")
    if infer_schema:
        headers, records, _ = _parse_csv_with_headers(spark, path, "polyline")
        return to_typed_columns(
            records.drop("file_path"), infer_types(headers, records, "file_path")
        )
    trips = read_csv(spark, path, "polyline", ["trip_id"])
    trip_id = F.col("trip_id") if "trip_id" in trips.columns else F.lit(None)
    return trips.select(trip_id.try_cast("bigint").alias("trip_id"), "polyline")


def read_sequences_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``trajectory_sequence`` from a CSV file or directory, plus ``seq_id`` and ``trip_id`` if present."""
    path = files.require_path(spark, path, "sequence files")
    return read_csv(spark, path, SEQUENCE_HEADER.lower(), ["seq_id", "trip_id"])


def read_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of every file in a directory for ingestion, with ``file_name`` and a 1-based ``line_no``.

    Large files are split into blocks and read in parallel. A line's number is its position within its block
    plus the line count of the preceding blocks.
    """
    block_key_cols = ["file_name", "file_block_start"]
    lines = checkpoint(
        spark.read.text(files.require_path(spark, folder, "uploads")).select(
            *(f"_metadata.{name}" for name in block_key_cols),
            "value",
            F.monotonically_increasing_id().alias("line_order"),
        )
    )
    n_preceding_lines = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    ) - F.col("n")
    offsets = (
        lines.groupBy(*block_key_cols)
        .agg(F.count("*").alias("n"), F.min("line_order").alias("first_order"))
        .select(
            *block_key_cols,
            (n_preceding_lines - F.col("first_order") + 1).alias("offset"),
        )
    )
    line_no = (F.col("line_order") + F.col("offset")).alias("line_no")
    return lines.join(prepare_lookup_table(offsets), block_key_cols).select(
        "file_name", line_no, F.col("value").alias("line_text")
    )


def read_csv(
    spark: SparkSession, path: str, required_col: str, optional_cols: Sequence[str] = ()
) -> DataFrame:
    """Read the ``*.csv`` files at ``path`` as string columns, resolving columns by name in each file.

    An optional column is included if any file has it. Quoted fields may contain line breaks. Unquoted empty
    fields become null. Empty lines and empty files are skipped. Raises an error if there are no CSV files,
    if none has a header, or if a header is missing the required column.
    """
    _, records, present_cols = _parse_csv_with_headers(
        spark, path, required_col, optional_cols
    )
    return records.select(
        *(get_value_by_name(name).alias(name) for name in (*present_cols, required_col))
    )


def _parse_csv_with_headers(
    spark: SparkSession, path: str, required_col: str, optional_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Parse CSV files and return their headers, their records and the optional columns found.

    Both DataFrames have ``file_path`` and the file's column ``names``. Records also have their ``values``.
    """
    line = F.col("value")
    may_be_header = F.lower(line).contains(required_col) & line.rlike(
        f'(?i)(^|,)"?{re.escape(required_col)}"?(,|$)'
    )
    headers, rows, includes_headers = read_records(spark, path, may_be_header)
    headers = headers.withColumn(
        "names", F.transform(parse_record("header"), column_name)
    )
    layout = F.struct("header", "names")
    has_required = F.coalesce(F.array_contains("names", required_col), F.lit(False))
    min_layout, max_layout, invalid_file, *has_optional = headers.agg(
        F.min(layout),
        F.max(layout),
        F.min(F.when(~has_required, F.col("file_path"))),
        *(F.bool_or(F.array_contains("names", name)) for name in optional_cols),
    ).first()
    if invalid_file:
        raise ValueError(f"{unquote(invalid_file)} has no column {required_col!r}")
    if (
        min_layout is None
        and spark.read.options(**CSV_GLOB_OPTIONS).text(path).inputFiles()
    ):
        raise ValueError(f"No CSV file at {path} has a header")
    if min_layout is None:
        raise FileNotFoundError(f"No file ending in .csv at {path}")

    if min_layout == max_layout:
        rows = rows.withColumns(
            {"header": F.lit(min_layout.header), "names": F.lit(min_layout.names)}
        )
    else:
        rows = LookupTable(headers, ["file_path"]).join(rows, ["record"])
    if includes_headers:
        rows = rows.filter("record <> header")
    records = rows.select(
        "file_path", "names", projection_barrier(parse_record("record")).alias("values")
    )
    return headers, records, list(compress(optional_cols, has_optional))
