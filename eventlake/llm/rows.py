"""Telling rows apart in tables that repeat their keys, and keeping one row of each group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_path

ROW = "_row"


def with_row_id(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``_row``, the key and a hash of the text. It sorts by key, and different texts under one key differ."""
    return docs.withColumn(ROW, F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")))


def keep_one_each(marked: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``marked`` that ``found`` (``_row, kept``, one row for each) keeps, without ``_row``.

    Of rows that repeat both key and text, one stays. Only decisions on dropped and repeated rows are
    joined, so that the texts of the many others needn't move while those are few.
    """
    path = new_work_path(marked.sparkSession, "row-decisions")
    (found.groupBy(ROW).agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
     .where("NOT kept OR n > 1").select(ROW, "kept").write.parquet(path))
    special = marked.sparkSession.read.parquet(path)
    repeated = marked.join(special.where("kept"), ROW, "left_semi").dropDuplicates([ROW])
    return marked.join(special, ROW, "left_anti").unionByName(repeated).drop(ROW)
