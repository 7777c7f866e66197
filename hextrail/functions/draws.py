"""Deterministic pseudo-random values, computed by hashing a seed and a row's keys.

Unlike ``rand()``, the results are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
HOLDOUT_MODULUS = 20


def seeded_hash(seed: int, salt: str, key_col: str) -> Column:
    """Hash ``key_col`` to a uniform 64-bit integer. Different salts give independent values.

    The key is cast to a string first, so a row's hash is unchanged by a CSV round trip.
    """
    return F.xxhash64(F.lit(f"{seed}:{salt}"), F.col(key_col).cast("string"))


def rehash(hash_value: Column, *keys: Column | int) -> Column:
    """Derive an independent hash for each value of ``keys``, such as a position within the row."""
    return F.xxhash64(hash_value, *(F.lit(key) for key in keys))


def hash_to_fraction(hash_value: Column) -> Column:
    """Map a hash to a uniform double in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(1 << 53)


def hash_to_index(hash_value: Column, size: Column | int) -> Column:
    """Map a hash to a uniform integer from 0 to ``size - 1``."""
    return F.pmod(hash_value, F.lit(size))


def is_held_out(key_col: str) -> Column:
    """Check whether a row is in the fixed 5% holdout set used to compare model experiments."""
    return F.col(key_col) % HOLDOUT_MODULUS == 0
