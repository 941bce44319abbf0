"""Choosing training rows: held-out folds by id, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes are compared with a share of so many steps, fine enough for a few rows out of any table.
_STEPS = 1 << 62


def fold(key: str, folds: int) -> Column:
    """The row's fold, from the CRC-32 of its id as text, so that it never changes."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def hash_limit(rows: int, count: int) -> int:
    """Below which of ``_STEPS`` hashes ``rows`` out of ``count`` rows lie."""
    return _STEPS * rows // max(count, 1)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer; the same ones in every run."""
    limit = hash_limit(rows, df.select(key).count())
    return df if limit >= _STEPS else df.where(F.pmod(F.xxhash64(key), F.lit(_STEPS)) < limit)
