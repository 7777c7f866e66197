"""Helpers for passing arbitrarily named input columns through an operator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
