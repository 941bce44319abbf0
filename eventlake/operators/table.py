"""The sparse keyed table: merging writes, assembling rows and storing them as Parquet.

A table is Parquet in the *rows* shape, one row per key::

    bucket INT (partition column), row_key STRING,
    cells MAP<family, MAP<qualifier, value>>, versions MAP<family, MAP<qualifier, BIGINT>> (optional)

partitioned by ``bucket`` and sorted by ``row_key`` within files, so a key range becomes Parquet
row-group skipping and a row-level filter needs no shuffle. :func:`cells_view` turns rows back into one
row per cell.

Merging is done per cell: ``groupBy(row_key, family, qualifier)`` with ``max_by`` pre-aggregates on the map
side, so a hot key that receives a large share of all writes is combined before the shuffle and never
collected as a list. Only the merged cells of a row are then gathered into its maps. Most keys are written once,
though, and have nothing to merge: :func:`key_splitter` sets their rows apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_path
from ..functions.cells import HOT_PREFIX, cell, hot_column, key_range, with_hot_cells

__all__ = ["HOT_PREFIX", "cell", "hot_column", "key_range", "with_hot_cells", "key_splitter", "merge_cells",
           "assemble_rows", "with_bucket", "write_table", "read_table", "cells_view", "CELL_COLUMNS"]

CELL_COLUMNS = ["row_key", "bucket", "family", "qualifier", "value"]


def key_splitter(*writes: DataFrame) -> Callable[[DataFrame, bool], DataFrame]:
    """A function that takes the rows whose ``row_key`` stands ``once`` in all ``writes`` together, or the others.

    Only hashes of the keys are shuffled to find out. Keys whose hashes meet count as repeated, which costs a merge
    but changes nothing. The repeated hashes are written to the shared folder, so Spark knows from their size whether
    to broadcast them.
    """
    spark, key_hash = writes[0].sparkSession, F.xxhash64("row_key").alias("_hash")
    hashes = writes[0].select(key_hash)
    for more in writes[1:]:
        hashes = hashes.unionAll(more.select(key_hash))
    path = new_work_path(spark, "repeated-keys")
    hashes.groupBy("_hash").count().where("count > 1").select("_hash").write.parquet(path)

    def take(rows: DataFrame, once: bool) -> DataFrame:
        return rows.withColumn("_hash", key_hash).join(
            spark.read.parquet(path), "_hash", "left_anti" if once else "left_semi").drop("_hash")

    return take


def merge_cells(cells: DataFrame, order: Column, keep_version: Column | None = None,
                carry: list[str] | None = None) -> DataFrame:
    """Latest write per (row_key, family, qualifier), where ``order`` says which write is later.

    ``cells`` has row_key, family, qualifier, value and whatever ``order`` reads. Null values are
    ignored. With ``keep_version``, the winning write's version is kept as ``version``; ``carry``
    columns (such as a bucket) are kept from the winning write too.
    """
    payload = [F.col("value").alias("value")]
    if keep_version is not None:
        payload.append(keep_version.alias("version"))
    payload += [F.col(c) for c in carry or []]
    winner = F.max_by(F.struct(*payload), order)
    return (cells.filter(F.col("value").isNotNull())
            .groupBy("row_key", "family", "qualifier")
            .agg(winner.alias("w"))
            .select("row_key", "family", "qualifier", "w.*"))


def assemble_rows(merged: DataFrame, with_versions: bool = False, carry: list[str] | None = None,
                  ranges: int | None = None, bucket_by_key: bool = True) -> DataFrame:
    """One row per key with its cells as ``map<family, map<qualifier, value>>``.

    The cells of one key are gathered in a single aggregation; the nested maps are then built with
    higher-order functions inside that row, so there is one shuffle by ``row_key``.

    ``ranges`` deals the rows into so many ranges of (bucket, row_key), for :func:`write_table`. Where the carried
    ``bucket`` follows from the key, cells are dealt before they are gathered, which saves a shuffle.
    """
    carry = carry or []
    keys = ["row_key"]
    if ranges and bucket_by_key:
        keys, carry = ["bucket", "row_key"], [c for c in carry if c != "bucket"]
        merged = merged.repartitionByRange(ranges, *keys)
    entry = [F.col("family"), F.col("qualifier"), F.col("value")]
    if with_versions:
        entry.append(F.col("version"))
    grouped = merged.groupBy(*keys).agg(F.collect_list(F.struct(*entry)).alias("_c"),
                                            *[F.max(c).alias(c) for c in carry])
    fams = F.array_sort(F.array_distinct(F.transform("_c", lambda c: c["family"])))

    def nested(field: str) -> Column:
        return F.map_from_arrays(
            fams,
            F.transform(fams, lambda f: F.map_from_entries(F.transform(
                F.array_sort(F.filter("_c", lambda c: c["family"] == f)),
                lambda c: F.struct(c["qualifier"], c[field])))))

    cols = [*[F.col(c) for c in (*keys, *carry)], nested("value").alias("cells")]
    if with_versions:
        cols.append(nested("version").alias("versions"))
    rows = grouped.select(*cols)
    return rows.repartitionByRange(ranges, "bucket", "row_key") if ranges and not bucket_by_key else rows


def with_bucket(rows: DataFrame, salt) -> DataFrame:
    """Add ``bucket = salt(row_key)``; ``salt`` is any function from a Column to a Column."""
    return rows.withColumn("bucket", salt(F.col("row_key")).cast("int"))


def write_table(rows: DataFrame, path: str, in_order: bool = False) -> None:
    """Store rows as Parquet partitioned by bucket and sorted by row_key within each file.

    Rows keep the partitioning of the step that made them. If :func:`assemble_rows` dealt them into ranges, every
    file holds one contiguous key range of one bucket (a bulk load). ``in_order`` says that each partition is sorted
    by bucket and row_key already. Of two sorts Spark keeps only the last, which would hold the finished rows.
    """
    if not in_order:
        rows = rows.sortWithinPartitions("bucket", "row_key")
    rows.write.mode("errorifexists").partitionBy("bucket").parquet(path)


def read_table(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)


def cells_view(rows: DataFrame, family: str | None = None) -> DataFrame:
    """One row per cell: row_key, bucket, family, qualifier, value (and version when stored)."""
    has_versions = "versions" in rows.columns
    rows = rows.select("row_key", "bucket", "cells", *(["versions"] if has_versions else []))
    fam = rows.select("row_key", "bucket", *(["versions"] if has_versions else []),
                      F.explode("cells").alias("family", "_q"))
    if family is not None:
        fam = fam.filter(F.col("family") == family)
    out = fam.select("row_key", "bucket", "family", *(["versions"] if has_versions else []),
                     F.explode("_q").alias("qualifier", "value"))
    if has_versions:
        out = out.withColumn("version", F.col("versions")[F.col("family")][F.col("qualifier")]) \
                 .drop("versions")
    return out
