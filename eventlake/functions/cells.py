"""Column accessors for keyed-table rows: one cell, its stored top-level copy, and key ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_PREFIX = "hot__"


def hot_column(family: str, qualifier: str) -> str:
    """Name of the top-level copy of a frequently tested cell."""
    return f"{HOT_PREFIX}{family}__{qualifier}"


def with_hot_cells(rows: DataFrame, hot: list[tuple[str, str]]) -> DataFrame:
    """Copy the given (family, qualifier) cells to top-level columns of their own.

    Parquet prunes and filters top-level columns but not map entries, so a row test or projection on
    a hot cell reads that one column and can skip row groups, instead of reading every row's whole
    map. The map keeps all cells; the copies are derived from it.
    """
    for family, qualifier in hot:
        rows = rows.withColumn(hot_column(family, qualifier), F.col("cells")[family][qualifier])
    return rows


def cell(family: str, qualifier: str, rows: DataFrame | None = None) -> Column:
    """Value of one cell of the current row; NULL when the row lacks it.

    Given the ``rows`` being queried, a stored top-level copy of the cell is used when there is one.
    """
    if rows is not None and hot_column(family, qualifier) in rows.columns:
        return F.col(hot_column(family, qualifier))
    return F.col("cells")[family][qualifier]


def key_range(start: str | None, stop: str | None) -> Column:
    """``start <= row_key < stop`` on the unsalted key, compared as UTF-8 bytes; an empty stop is open.

    Bounds may be prefixes (``202503050900``). The comparison is a plain column predicate, so Parquet
    receives it as a pushed filter and skips row groups outside the range.
    """
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cond
