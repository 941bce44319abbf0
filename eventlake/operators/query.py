"""Queries over the keyed table: key ranges, row and cell filters, point and batched lookups, ordered reads.

A range is ``[start, stop)`` on the unsalted row key in UTF-8 byte order; bounds may be key prefixes. Every
bucket is searched: the salt is a column of its own, so no per-bucket scan planning is needed, and the
key predicate reaches the Parquet reader as a pushed filter. Row tests come from
:mod:`eventlake.functions.filters`. Limits count rows in key order and plan as a top-k: each task keeps
at most ``n`` rows before the final merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import keys as K
from .positions import dense_positions
from .table import cell, key_range


def range_scan(rows: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """All rows whose key lies in ``[start, stop)``, from every bucket."""
    return rows.filter(key_range(start, stop))


def first_n_by_key(rows: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` rows with the smallest keys (all rows when ``n`` is None)."""
    if n is None:
        return rows
    return rows.orderBy("row_key").limit(n)


def column_where(rows: DataFrame, family: str, qualifier: str, start: str | None,
                 stop: str | None, test: Column | None = None, limit: int | None = None,
                 require_cell: bool = False, value_test=None) -> DataFrame:
    """One column of the rows in a key range that pass a row test.

    Returns ``row_key``, ``display_key`` (padding removed) and ``value`` (NULL when the row lacks the
    column, unless ``require_cell`` leaves such rows out). ``value_test`` is an optional cell test on
    the returned column.
    """
    cond = key_range(start, stop)
    if test is not None:
        cond = cond & test
    v = cell(family, qualifier, rows)
    if require_cell or value_test is not None:
        cond = cond & v.isNotNull()
    if value_test is not None:
        cond = cond & value_test(v)
    picked = first_n_by_key(rows.filter(cond), limit)
    return picked.select("row_key", K.display_key("row_key").alias("display_key"),
                         v.alias("value"))


def rows_where(rows: DataFrame, family: str, start: str | None, stop: str | None,
               test: Column | None = None, limit: int | None = None) -> DataFrame:
    """All cells of one family for the first ``limit`` rows in a range that pass a row test.

    The limit counts rows, not cells. Returns ``row_key``, ``qualifier``, ``value``.
    """
    cond = key_range(start, stop)
    if test is not None:
        cond = cond & test
    picked = first_n_by_key(rows.filter(cond).select("row_key", "cells"), limit)
    return picked.select("row_key", F.explode(F.col("cells")[family]).alias("qualifier", "value"))


def get_row(rows: DataFrame, key: str, bucket: int | None = None) -> DataFrame:
    """Point lookup by exact key; with the table's salt bucket the other partitions are pruned."""
    cond = F.col("row_key") == F.lit(key)
    if bucket is not None:
        cond = cond & (F.col("bucket") == F.lit(bucket))
    return rows.filter(cond)


def decimal_ranges(lo: int, hi: int) -> list[tuple[str, str]]:
    """First and last decimal text of the integers in ``[lo, hi)``, for each number of digits.

    Texts of equal length sort like their numbers, so each pair bounds a range of keys.
    """
    pairs = [(max(lo, 10 ** (n - 1) if n > 1 else 0), min(hi, 10 ** n) - 1)
             for n in range(len(str(max(lo, 0))), len(str(max(hi - 1, 0))) + 1)]
    return [(str(first), str(last)) for first, last in pairs if first <= last]


def multi_get_numeric(rows: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows whose key is the decimal text of an integer in ``[lo, hi)``, looked up as exact keys.

    The keys are generated by ``spark.range`` and joined with a semi join, so Spark picks a broadcast
    or a shuffled join from their count; a wide range never becomes one huge ``IN`` list. Their ranges reach the
    scan as filters, so a sorted table is only read where such keys can be.
    """
    spark = rows.sparkSession
    near = reduce(lambda a, b: a | b, [F.col("row_key").between(*pair) for pair in decimal_ranges(lo, hi)], F.lit(False))
    keys = spark.range(max(lo, 0), max(lo, hi, 0)).select(F.col("id").cast("string").alias("row_key"))
    return rows.where(near).join(keys, "row_key", "left_semi")


def ordered_rows(rows: DataFrame) -> DataFrame:
    """The union of all buckets in key order, with ``pos`` numbering rows from 1.

    Ties (the same key in two buckets) go to the lower bucket.
    """
    return dense_positions(rows.select("row_key", "bucket"), ["row_key", "bucket"])


def first_n_positions(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest keys with their 1-based position; the input is already at most ``n`` rows."""
    from pyspark.sql import Window
    top = rows.orderBy("row_key").limit(n)
    # ``top`` holds at most n rows, so a single-partition window over it is bounded by n.
    return top.select(F.row_number().over(Window.orderBy("row_key")).cast("int").alias("pos"),
                      "row_key")


def project_column(rows: DataFrame, family: str, qualifier: str) -> DataFrame:
    """One column of the whole table as ``row_key``, ``value`` and a ``key:value`` text line."""
    v = cell(family, qualifier, rows)
    return rows.filter(v.isNotNull()).select(
        "row_key", v.alias("value"), F.concat_ws(":", "row_key", v).alias("line"))
