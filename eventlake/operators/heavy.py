"""Frequent items with exact counts, without keeping a count for every distinct item."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(items: DataFrame, col: str, support: float) -> DataFrame:
    """Items that make up at least ``support`` of all non-null items: ``col`` and ``est_n`` (exact count).

    A sketch first names the candidates. It tracks 50 / ``support`` items, which keeps its error below a
    tenth of ``support``, so every frequent item is among its top 2 / ``support``. Only these are then
    counted; their number does not grow with the data.
    """
    if not 0 < support < 1:
        raise ValueError("support must lie strictly between 0 and 1")
    named = items.select(F.col(col).cast("string").alias(col)).filter(F.col(col).isNotNull())
    wanted, tracked = math.ceil(2 / support), math.ceil(50 / support)
    found = named.agg(F.count(F.lit(1)).alias("total"),
                      F.expr(f"approx_top_k(`{col}`, {wanted}, {tracked})").alias("top")).first()
    candidates = named.sparkSession.createDataFrame([(t["item"],) for t in found["top"] or []], f"`{col}` string")
    return (named.join(F.broadcast(candidates), col, "left_semi")
            .groupBy(col).agg(F.count(F.lit(1)).alias("est_n"))
            .filter(F.col("est_n") >= F.lit(support * found["total"])))
