"""CSV field parsing for the RFC 4180 dialect: quotes are escaped by doubling, and whitespace is preserved.

Spark's built-in CSV functions silently repair misplaced quotes and require one schema for all rows.
``split_raw_fields`` rejects such lines instead, for files where every malformed line must be accounted for.
``parse_record`` treats a misplaced quote as a literal character, as Python's ``csv`` module does.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_LENIENT_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\r]*+'


def split_raw_fields(line: Column) -> Column:
    """Split a line into raw fields, keeping their quotes. Return null if a quote is misplaced or unterminated."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    return F.when(line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), fields)


def field_value(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if the value is empty."""
    text = F.when(
        field.startswith('"'), _unescape_quotes(_strip_quotes(field))
    ).otherwise(field)
    return F.when(~field.isin("", '""'), text)


def column_name(value: Column) -> Column:
    """Normalize a header value for column lookup by lowercasing ASCII letters."""
    return F.translate(
        F.coalesce(value, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )


def ends_in_quotes(text: Column | str) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted field."""
    is_closed = F.regexp_like(
        text, F.lit(rf"\A{_LENIENT_FIELD}(?:[,\r]{_LENIENT_FIELD})*+\z")
    )
    return F.contains(text, F.lit('"')) & ~is_closed


def split_records(text: str) -> Column:
    """Split text into non-empty records on unquoted carriage returns, closing any unterminated quote."""
    terminated = F.when(ends_in_quotes(text), F.concat(text, F.lit('"'))).otherwise(
        F.col(text)
    )
    return F.array_remove(
        F.regexp_extract_all(
            terminated, F.lit(f"{_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+"), 0
        ),
        "",
    )


def parse_record(record: Column | str) -> Column:
    """Parse a record into an array of field values. Unquoted empty fields become null."""

    def parse_field(field: Column) -> Column:
        quoted = F.regexp_extract(field, rf'\A"({_QUOTED_CONTENT})"', 1)
        return (
            F.when(~field.startswith('"'), F.when(field != "", field))
            .when(~_strip_quotes(field).contains('"'), _strip_quotes(field))
            .otherwise(
                F.concat(
                    _unescape_quotes(quoted), F.substr(field, F.length(quoted) + 3)
                )
            )
        )

    return F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_LENIENT_FIELD}),"), 1
        ),
        parse_field,
    )


def _strip_quotes(field: Column) -> Column:
    return field.substr(F.lit(2), F.length(field) - 2)


def _unescape_quotes(text: Column) -> Column:
    return F.replace(text, F.lit('""'), F.lit('"'))
