"""Removing passages that repeat across documents, by overlapping windows of three lines.

A window is three consecutive lines that aren't blank. Where the same window occurs more than once in the
corpus, its first occurrence stays and the lines of the later ones go, so that overlapping windows add up to
passages of any length. Inside one document too: a line repeated many times over shrinks to its first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsontext import compute_once
from ..session import new_work_path
from ..sources.tables import read_table
from .rows import ROW, with_row_id

WINDOW_LINES = 3


def text_lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_windows(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = WINDOW_LINES) -> DataFrame:
    """``key, at, h1, h2``: two 64-bit hashes of each window and the positions ``at`` of its lines."""
    lines = docs.select(key, F.filter(
        F.transform(text_lines(text), lambda line, i: F.struct(i.alias("i"), F.trim(line).alias("line"))),
        lambda x: x["line"] != "").alias("lines"))
    hashed = lines.select(key, F.col("lines.i").alias("i"),
                          F.transform("lines", lambda x: F.xxhash64(x["line"])).alias("a"),
                          F.transform("lines", lambda x: F.xxhash64(x["line"], F.lit(1))).alias("b"))
    start = F.explode(F.sequence(F.lit(1), F.size("i") - size + 1))
    window = hashed.where(F.size("i") >= size).select(key, "i", "a", "b", start.alias("start"))
    return window.select(key, F.slice("i", F.col("start"), size).alias("at"),
                         F.xxhash64(F.slice("a", F.col("start"), size)).alias("h1"),
                         F.xxhash64(F.slice("b", F.col("start"), size)).alias("h2"))


def repeated_lines(windows: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, covered``: the positions of lines in later occurrences of a repeated window.

    The first occurrence is the one with the smallest key, then the earliest position.
    """
    place = F.struct(F.col(key), F.col("at"))
    first = (windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    later = windows.join(first, ["h1", "h2"]).where(place != F.col("first"))
    return (later.select(key, F.explode("at").alias("i")).distinct()
            .groupBy(key).agg(F.collect_list("i").alias("covered")))


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, text, n_lines, n_removed``: every document without the passages that occurred earlier.

    Documents with fewer than three lines that aren't blank have no window and stay as they are, and so
    do null texts. A document made of repeated passages alone keeps its row with what is left. Rows that
    repeat a key are told apart by their texts; rows that repeat both count as one document.
    """
    marked = with_row_id(docs, text, key)
    path = new_work_path(docs.sparkSession, "line-windows")
    line_windows(marked, text, ROW).write.parquet(path)
    covered = repeated_lines(docs.sparkSession.read.parquet(path), ROW)
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("covered"))
    kept = F.array_join(F.transform(places, lambda i: F.get("_lines", i)), "\n")
    joined = compute_once(marked.select(ROW, key, text).join(covered, ROW, "left"),
                          _lines=F.when(F.col("covered").isNotNull(), text_lines(text)))
    return (joined.select(key, F.when(F.col("covered").isNull(), F.col(text)).otherwise(kept).alias(text),
                    F.size(text_lines(text)).alias("n_lines"),
                    F.coalesce(F.size("covered"), F.lit(0)).alias("n_removed")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of three or more lines that an earlier one holds."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
