"""Packing many small files into one container of (full path, bytes) records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sinks
from ..operators.positions import dense_positions
from ..session import new_work_path
from ..sources.files import read_every_file
from ..sources.tables import read_table


def pack_files(spark: SparkSession, files: DataFrame, path: str, fmt: str = "sequence") -> DataFrame:
    """Write ``files`` (path, content) as one container in path order and read the records back.

    ``fmt`` is ``sequence`` (a sequence file of text paths and binary bodies) or
    ``parquet`` (path and content columns, range-partitioned and sorted by path).

    Returns ``pos`` (1-based, path order), ``path``, ``length`` and ``content`` as read from the
    container.
    """
    if fmt == "sequence":
        sinks.write_sequence_file(files, path)
        back = sinks.read_sequence_file(spark, path)
    elif fmt == "parquet":
        ordered = files.select("path", "content")
        (ordered.repartitionByRange(max(1, ordered.rdd.getNumPartitions()), "path")
         .sortWithinPartitions("path").write.parquet(path))
        back = spark.read.parquet(path)
    else:
        raise ValueError(f"unknown container format {fmt!r}; use 'sequence' or 'parquet'")
    verify_same_files(files.select("path", "content"), back)
    ranked = dense_positions(back, ["path"])
    return ranked.select("pos", "path", F.octet_length("content").cast("bigint").alias("length"),
                         "content")


def pack_folder(spark: SparkSession, folder: str, path: str, fmt: str = "sequence") -> DataFrame:
    """:func:`pack_files` for every file below a folder, empty and hidden ones included."""
    return pack_files(spark, read_every_file(spark, folder), path, fmt)


class PackMismatch(RuntimeError):
    """Raised when a packed container does not read back as the files written into it."""


def verify_same_files(written: DataFrame, read_back: DataFrame) -> None:
    """Check that both sides hold the same (path, content) records, duplicates counted.

    Bodies are compared by length and SHA-256, so they stay where they are: each side moves one small row per path.
    """
    def digests(files: DataFrame, sign: int) -> DataFrame:
        return files.select("path", F.octet_length("content").alias("length"), F.sha2("content", 256).alias("sha256"),
                            F.lit(sign).alias("sign"))

    balance = digests(written, 1).unionByName(digests(read_back, -1)).groupBy("path", "length", "sha256").agg(F.sum("sign").alias("n"))
    if balance.where(F.col("n") != 0).limit(1).count():
        raise PackMismatch("the container does not hold exactly the files written into it")


def pack_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All small files packed into one sequence-file container, read back in path order."""
    files = read_table(spark, data_dir, "small_files")
    return pack_files(spark, files, new_work_path(spark, "packed"))


# SQL (DuckDB) stating the expected result: every small file in path order with its size and bytes.
FILES_IN_PATH_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY path) AS pos, path, octet_length(content) AS length, content
FROM small_files
"""
