"""Reading the stored input tables (Parquet) by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, e.g. ``flow_lines`` or ``cell_puts``, as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, length, modificationTime`` of the data files at ``path``, a file or a folder; no content is read."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")


def files_version(spark: SparkSession, path: str) -> str:
    """Names the state of the files that a stored table consists of; any added or changed file changes it."""
    row = stored_files(spark, path).agg(
        F.count(F.lit(1)), F.min("path"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return "|".join(map(str, row))
