"""Text and container sinks: ``(key,value)`` lines, gzip TSV, and sequence files of whole files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_pairs(df: DataFrame, key: str, value: str, path: str) -> None:
    """One ``(key,value)`` text line per row."""
    line = F.format_string("(%s,%s)", F.col(key).cast("string"), F.col(value).cast("string"))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_text_pairs(spark: SparkSession, path: str) -> DataFrame:
    """``(key,value)`` lines back as string columns ``key`` and ``value``."""
    m = r"(?s)^\((.*),(.*)\)\z"
    lines = spark.read.text(path)
    return lines.select(F.regexp_extract("value", m, 1).alias("key"),
                        F.regexp_extract("value", m, 2).alias("value"))


def write_tsv(df: DataFrame, key: str, value: str, path: str, gzip: bool = True) -> None:
    """Key, tab, value lines; gzip-compressed unless ``gzip`` is False."""
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
    writer = df.select(line.alias("value")).write.mode("errorifexists")
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.text(path)


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Key/value TSV lines back as string columns; the key is everything before the last tab."""
    lines = spark.read.text(path)
    m = r"(?s)^(.*)\t([^\t]*)\z"
    return lines.select(F.regexp_extract("value", m, 1).alias("key"),
                        F.regexp_extract("value", m, 2).alias("value"))


def write_sequence_file(files: DataFrame, path: str) -> None:
    """Pack ``(path, content)`` rows into a sequence file of (text, bytes) records.

    Rows are range-partitioned and sorted by path first, so the part files hold the records in path
    order. Writing sequence files is only exposed on pair RDDs, the one place this library leaves the
    DataFrame API.
    """
    n = max(1, files.rdd.getNumPartitions())
    ordered = files.select("path", "content").repartitionByRange(n, "path").sortWithinPartitions("path")
    ordered.rdd.map(lambda r: (r[0], bytearray(r[1]))).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Records of a sequence file written by :func:`write_sequence_file` as ``path``, ``content``."""
    rdd = spark.sparkContext.sequenceFile(path)
    return spark.createDataFrame(rdd.map(lambda kv: (kv[0], bytes(kv[1]))), "path string, content binary")
