"""Deterministic sampling based on a seed and row key, independent of partitioning.

A retried task therefore selects the same rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniformly distributed value in (0, 1]."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - _DOUBLE_BITS)
    return (bits + 1) / float(2**_DOUBLE_BITS)


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Uniformly sample ``size`` rows, or all rows if there are fewer. ``key`` must be unique."""
    return df.orderBy(uniform(seed, key), key).limit(size)
