"""What happened to the cells of a keyed table: changes from one day to the next, and periods of equal values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_path
from .positions import dense_positions

CELL = ["row_key", "family", "qualifier"]


def daily_changes(writes: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """What each day's writes change in a keyed table: ``day``, the cell, ``change``, ``old_value``, ``new_value``.

    ``writes`` and ``base`` hold ``row_key, family, qualifier, value, version``, and ``writes`` a ``day`` too.
    The days are applied in ascending order, on top of ``base`` if given; in a cell, the largest version holds.
    Only its value at the end of a day counts: a day gives one ``insert`` or ``update`` for a cell that is new
    or differs from the day before, and nothing for one that is as it was. Any number of days takes one pass.
    Writes are first reduced to the last of each day, so a much-written cell moves as few rows as there are days.
    """
    if base is not None:
        writes = writes.unionByName(base.withColumn("day", F.lit(None).cast("string")), allowMissingColumns=True)
    last = (writes.where(F.col("value").isNotNull()).groupBy(*CELL, "day")
            .agg(F.max(F.struct("version", "value")).alias("last")))
    days = Window.partitionBy(*CELL).orderBy("day")
    held = last.withColumn("held", F.max("last").over(days)).withColumn("before", F.lag("held").over(days))
    changed = F.col("before").isNull() | (F.col("before.value") != F.col("held.value"))
    return held.where(F.col("day").isNotNull() & changed).select(
        "day", *CELL, F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"),
        F.col("before.value").alias("old_value"), F.col("held.value").alias("new_value"))


def _same_cell(left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}") == F.col(f"{right}.{c}") for c in CELL])


def _periods_by_window(writes: DataFrame) -> DataFrame:
    """Periods of cells that each fit into one task."""
    order = Window.partitionBy(*CELL).orderBy("version")
    starts = writes.withColumn("before", F.lag("value").over(order)).where("before IS NULL OR before != value")
    return starts.select(*CELL, "value", F.col("version").alias("valid_from"),
                         F.lead("version").over(order).alias("valid_to"))


def _periods_by_position(writes: DataFrame, partitions: int) -> DataFrame:
    """Periods of cells of any size: neighbours meet by their position in the order of cells and versions."""
    order = [*CELL, "version"]

    def with_neighbour(rows: DataFrame, step: int) -> DataFrame:
        placed = dense_positions(rows, order, partitions=partitions)
        near = placed.select((F.col("pos") + step).alias("pos"), *order, "value")
        return placed.alias("own").join(near.alias("near"), (F.col("own.pos") == F.col("near.pos"))
                                        & _same_cell("own", "near"), "left")

    starts = with_neighbour(writes, 1).where("near.value IS NULL OR near.value != own.value")
    return with_neighbour(starts.select("own.*").drop("pos"), -1).select(
        *[f"own.{c}" for c in CELL], "own.value", F.col("own.version").alias("valid_from"),
        F.col("near.version").alias("valid_to"))


def value_periods(puts: DataFrame, partitions: int | None = None) -> DataFrame:
    """The history of each cell: ``value`` held from the version ``valid_from`` until ``valid_to``.

    The last period of a cell has no ``valid_to``. Puts with a null value are ignored, and of several puts with
    one version the largest value counts. A cell written more often than an even share of ``partitions`` would
    hold up the task that it falls to, so such cells, fewer than there are partitions, are spread over all.
    """
    spark = puts.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_path(spark, "cell-versions")
    (puts.where(F.col("value").isNotNull()).groupBy(*CELL, "version").agg(F.max("value").alias("value"))
     .write.parquet(path))
    writes = spark.read.parquet(path)
    share = writes.count() / partitions
    hot = writes.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > share).drop("n")
    hot_path = new_work_path(spark, "hot-cells")
    hot.write.parquet(hot_path)
    hot = F.broadcast(spark.read.parquet(hot_path))
    return _periods_by_window(writes.join(hot, CELL, "left_anti")).unionByName(
        _periods_by_position(writes.join(hot, CELL, "left_semi"), partitions))
