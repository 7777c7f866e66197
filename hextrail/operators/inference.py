"""Schema inference for CSV files with different layouts, based on all values in each column.

Each value maps to its set of compatible types, and each column to the intersection of those sets.
Intersection is commutative and associative, so the result does not depend on file, record or column order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.operators.joins import prepare_lookup_table
from hextrail.scratch import checkpoint

# A column gets the first type compatible with all its values. In a type bitmask, bit ``i`` represents ``TYPES[i]``.
TYPES = ("void", "int", "bigint", "double", "boolean", "string")


def infer_types(headers: DataFrame, records: DataFrame, file_col: str) -> DataFrame:
    """Infer column types, returning one row per ``file_col`` and ``column_no``.

    Each row has the ``column_name``, the non-empty value count ``n_values``, the ``file_type`` inferred for that
    column, and the ``merged_type`` inferred across all columns with the same name. ``headers`` holds each file's
    column ``names``, and ``records`` holds arrays of ``values``.
    """
    values = records.select(
        file_col, F.posexplode_outer("values").alias("column_no", "value")
    ).filter("value <> ''")
    column_stats = values.groupBy(file_col, "column_no").agg(
        F.count("*").alias("n_values"),
        F.bit_and(_compatible_types(F.col("value"))).alias("fitting"),
    )
    columns = checkpoint(
        headers.select(
            file_col, F.posexplode("names").alias("column_no", "column_name")
        )
        .join(column_stats, [file_col, "column_no"], "left")
        .fillna({"n_values": 0, "fitting": _type_bitmask(*TYPES)})
    )
    merged_types = columns.groupBy("column_name").agg(
        _narrowest_type(F.bit_and("fitting")).alias("merged_type")
    )
    return columns.join(prepare_lookup_table(merged_types), "column_name").select(
        file_col,
        "column_no",
        "column_name",
        "n_values",
        _narrowest_type(F.col("fitting")).alias("file_type"),
        "merged_type",
    )


def to_typed_columns(
    records: DataFrame, types: DataFrame, max_columns: int = 4096
) -> DataFrame:
    """Replace the ``names`` and ``values`` arrays with one column per name in ``types``, cast to its merged type.

    Missing and empty values become null, and all-null columns are typed as string. If a file has duplicate
    column names, the first is used. Empty or conflicting names are suffixed with underscores.
    """
    merged_types = sorted(
        types.select("column_name", "merged_type").distinct().take(max_columns + 1)
    )
    if len(merged_types) > max_columns:
        raise ValueError(
            f"The files have more than max_columns, {max_columns:,}, different column names"
        )
    passthrough_columns = records.drop("names", "values").columns
    used_names = {"", *map(str.lower, passthrough_columns)}
    typed_columns = []
    for name, dtype in merged_types:
        value = F.nullif(get_value_by_name(name), F.lit("")).cast(
            "string" if dtype == "void" else dtype
        )
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        typed_columns.append(value.alias(name))
    return records.select(*passthrough_columns, *typed_columns)


def get_value_by_name(name: str) -> Column:
    """Return the element of ``values`` at the index of ``name`` in ``names``, or null if it is missing."""
    return F.get("values", F.array_position("names", name).cast("int") - 1)


def _type_bitmask(*types: str) -> int:
    return sum(1 << TYPES.index(name) for name in types)


def _compatible_types(value: Column) -> Column:
    integer_bitmask = (
        F.when(
            value.try_cast("int").isNotNull(),
            _type_bitmask("int", "bigint", "double", "string"),
        )
        .when(
            value.try_cast("bigint").isNotNull(),
            _type_bitmask("bigint", "double", "string"),
        )
        .otherwise(_type_bitmask("double", "string"))
    )
    return (
        F.when(value.rlike(r"\A[+-]?[0-9]++\z"), integer_bitmask)
        .when(
            value.rlike(r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"),
            _type_bitmask("double", "string"),
        )
        .when(value.rlike(r"\A(?i:true|false)\z"), _type_bitmask("boolean", "string"))
        .otherwise(_type_bitmask("string"))
    )


def _narrowest_type(bitmask: Column) -> Column:
    return F.coalesce(
        *(F.when(bitmask.bitwiseAND(_type_bitmask(name)) > 0, name) for name in TYPES)
    )
