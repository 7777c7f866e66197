"""Array helpers for processing a trip within a single row, avoiding a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_with_position(
    array: Column | str, value_col: str, pos_col: str = "pos"
) -> Column:
    """Explode a non-empty array into one row per element, with its position.

    Uses ``posexplode_outer`` because, for ``posexplode``, Catalyst infers a non-empty filter and
    pushes it down to the scan, which evaluates a derived array three times instead of once.
    """
    return F.posexplode_outer(array).alias(pos_col, value_col)


def projection_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so downstream filters reuse it instead of recomputing it."""
    return F.explode(F.array(value))


def codegen_barrier(*columns: Column | str) -> Column:
    """Wrap the columns in a single-row generator, to split a long arithmetic chain at a ``select``.

    Works like ``projection_barrier`` and also starts a new method in the generated code. The JVM does
    not JIT-compile methods larger than 8,000 bytes, so they run ten times slower.
    """
    return F.inline(F.array(F.struct(*columns)))


def element_at_offset(
    array: Column | str, offset: int | Column, pos_col: str = "pos"
) -> Column:
    """Return the element at index ``pos_col + offset``, or null if out of bounds."""
    return F.get(array, F.col(pos_col) + offset)


def truncate_array(array: Column | str, limit: int | None) -> Column:
    """Return the first ``limit`` elements, or the whole array if ``limit`` is None."""
    array = F.col(array) if isinstance(array, str) else array
    return array if limit is None else F.slice(array, 1, limit)


def array_positions(array: Column | str, value: int | str) -> Column:
    """Return the positions of all occurrences of ``value``, in ascending order."""
    return F.array_compact(
        F.transform(array, lambda element, pos: F.when(element == value, pos))
    )


def replace_at(array: Column | str, position: Column, value: Column) -> Column:
    """Replace the element at ``position`` with ``value``."""
    return F.transform(
        array, lambda element, pos: F.when(pos == position, value).otherwise(element)
    )


def pad_right(array: Column | str, length: Column, value: Column) -> Column:
    """Right-pad the array with ``value`` to ``length`` elements."""
    return F.concat(array, F.array_repeat(value, length - F.size(array)))


def collect_in_order(value: Column | str, order_by: Column | str) -> Column:
    """Aggregate a group's values into an array, sorted ascending by ``order_by``."""
    entry = F.named_struct(F.lit("order"), order_by, F.lit("value"), value)
    return F.sort_array(F.collect_list(entry))["value"]
