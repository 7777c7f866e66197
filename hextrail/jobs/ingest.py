"""Ingest uploaded trip CSV files with varying schemas into a typed table and quarantine invalid lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.functions.arrays import projection_barrier
from hextrail.functions.clock import seconds_interval
from hextrail.functions.csv_fields import column_name, field_value, split_raw_fields
from hextrail.functions.polylines import EMPTY, INVALID
from hextrail.operators.inference import infer_types, to_typed_columns
from hextrail.operators.joins import prepare_lookup_table
from hextrail.operators.trips import parse_trips
from hextrail.scratch import checkpoint, expiring_tables, stored
from hextrail.sources import files
from hextrail.sources.stored_table import StoredTable

MALFORMED = "malformed"

_LINE_KEY = ["file_name", "line_no"]
_KNOWN_COLUMNS = ("trip_id", "taxi_id", "timestamp", "missing_data", "note", "polyline")
_TRIPS_SCHEMA = (
    "trip_key string, file_name string, line_no bigint, status string, trip_id bigint, taxi_id bigint, "
    "start_ts timestamp_ntz, missing_data boolean, note string, polyline string, n_points int"
)
_QUARANTINE_SCHEMA = "file_name string, line_no bigint, status string, reason string, trip_id bigint, line_text string"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line of the ``.csv`` files into typed fields, a ``status`` and, if invalid, a ``reason``.

    Each file's header is joined to its lines, so no task needs to hold an entire file in memory.
    """
    lines = lines.filter(F.col("file_name").endswith(".csv"))
    text = F.col("line_text")
    names = F.transform(
        split_raw_fields(text), lambda field: F.lower(field_value(field))
    )
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", text.alias("header"), names.alias("names")
    )
    layouts = headers.select(
        "file_name",
        "header",
        F.array_size("names").alias("n_columns"),
        *(
            (F.array_position("names", name) - 1).cast("int").alias(f"{name}_at")
            for name in _KNOWN_COLUMNS
        ),
    )

    parse_error = F.when(
        F.col("fields").isNull(), "a quote is misplaced or stays open"
    ).when(
        ~F.array_size("fields").eqNullSafe(F.col("n_columns")),
        "the field count differs from the header's",
    )
    is_well_formed = F.col("flaw").isNull()
    records = (
        lines.filter((F.col("line_no") > 1) & (text != ""))
        .join(prepare_lookup_table(layouts), "file_name", "left")
        .filter(~text.eqNullSafe(F.col("header")))
        .withColumn("fields", projection_barrier(split_raw_fields(text)))
        .withColumn("flaw", parse_error)
        .withColumns(
            {
                name: F.when(is_well_formed, F.get("fields", f"{name}_at"))
                for name in _KNOWN_COLUMNS
            }
        )
        .select(
            *lines.columns,
            "flaw",
            *(field_value(F.col(name)).alias(name) for name in _KNOWN_COLUMNS),
        )
    )

    status = F.col("status")
    typed = parse_trips(records).select(
        *lines.columns,
        F.when(is_well_formed, status).otherwise(MALFORMED).alias("status"),
        F.coalesce(
            "flaw", F.when(status == INVALID, "the polyline is absent or invalid")
        ).alias("reason"),
        _parse_unsigned_int("trip_id", 18).alias("trip_id"),
        _parse_unsigned_int("taxi_id", 18).alias("taxi_id"),
        (
            F.expr("TIMESTAMP_NTZ '1970-01-01'")
            + seconds_interval(_parse_unsigned_int("timestamp", 11))
        ).alias("start_ts"),
        F.col("missing_data").try_cast("boolean").alias("missing_data"),
        "note",
        "polyline",
        F.when(status == EMPTY, 0).otherwise(F.array_size("points")).alias("n_points"),
    )
    return typed.withColumn(
        "trip_key",
        F.coalesce(F.col("trip_id").cast("string"), F.concat_ws(":", *_LINE_KEY)),
    )


def _parse_unsigned_int(column: str, max_digits: int) -> Column:
    return F.when(
        F.col(column).rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), F.col(column)
    ).cast("bigint")


def load_with_inferred_types(lines: DataFrame, folder: str) -> DataFrame:
    """Load uploads that have no declared schema and return the column types from ``infer_types``.

    Only ``.csv`` files with a well-formed header are loaded. Records are the subsequent well-formed lines that
    differ from the header and match its field count. Writes a new output version under ``folder`` containing the
    typed ``records`` table, the ``types`` table, and ``report.json``, which includes the number of skipped lines.
    """
    spark = lines.sparkSession
    text = F.col("line_text")
    values = F.transform(split_raw_fields(text), field_value)
    non_empty_lines = lines.filter(F.col("file_name").endswith(".csv") & (text != ""))
    headers = non_empty_lines.filter("line_no = 1").select(
        "file_name", text, F.transform(values, column_name)
    )
    headers = checkpoint(headers.toDF("file_name", "header", "names").dropna())
    records = (
        non_empty_lines.filter("line_no > 1")
        .join(prepare_lookup_table(headers), "file_name")
        .filter(text != F.col("header"))
        .select(*_LINE_KEY, "names", projection_barrier(values).alias("values"))
        .filter(F.array_size("values") == F.array_size("names"))
    )
    with files.VersionedOutput(spark, folder).new() as path:
        types = stored(infer_types(headers, records, "file_name"), f"{path}/types")
        n_records = stored(to_typed_columns(records, types), f"{path}/records").count()
        n_files = headers.count()
        report = {
            "n_files": n_files,
            "n_records": n_records,
            "n_other_lines": lines.count() - n_files - n_records,
        }
        files.write_json(spark, f"{path}/report.json", report)
    return types


class UploadStore:
    """Stores each ingested line exactly once, in the typed ``trips`` table or, if invalid, in ``quarantine``.

    ``trip_key`` is the trip ID, falling back to the file name and line number when the ID is missing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.trips = StoredTable(spark, f"{folder}/trips", _TRIPS_SCHEMA)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)

    def load(self, lines: DataFrame) -> None:
        """Append only lines that are not yet stored, so loads are idempotent and can resume after an interruption."""
        is_invalid = F.col("reason").isNotNull()
        with expiring_tables(lines.sparkSession):
            parsed = stored(classify_lines(lines))
            for table, df in (
                (self.trips, parsed.filter(~is_invalid)),
                (self.quarantine, parsed.filter(is_invalid)),
            ):
                table.commit(
                    table.next_version(), df.join(table.read(), _LINE_KEY, "left_anti")
                )
