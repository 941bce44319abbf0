"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then the whole text.

Each step only looks at rows that an earlier one could not tell apart. Rows whose length or beginning is
theirs alone are settled without comparing whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path
from ..sources.tables import read_table
from .rows import ROW, keep_one_each, with_row_id

PREFIX_CHARS = 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: str) -> Column:
    """The text that counts for equality: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def shared_only(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys occur more than once. Keys are counted before rows move, so a hot key is no burden."""
    several = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return rows.join(several, keys, "left_semi")


def text_keys(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """What refinement compares, from one pass over the texts: ``key, length, prefix, digest``."""
    plain = normalised(text)
    return docs.select(key, F.octet_length(plain).alias("length"),
                       F.xxhash64(F.substring(plain, 1, PREFIX_CHARS)).alias("prefix"),
                       F.sha2(plain.cast("binary"), 256).alias("digest"))


def duplicate_groups(keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """``digest, keep_id, group_size`` of texts that occur more than once, out of ``text_keys``.

    The largest key of a group stays. Rows repeated with the same key count each.
    """
    candidates = shared_only(shared_only(keys, ["length"]), ["length", "prefix"])
    return (candidates.groupBy("digest").agg(F.max(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1"))


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key, keep_id, group_size, kept, text_sha256``.

    Null and empty texts are equal to each other. An empty table gives no rows; other columns are ignored.
    The keys are written to the shared folder, so that the texts are read once.
    """
    path = new_work_path(docs.sparkSession, "text-keys")
    text_keys(docs, text, key).write.parquet(path)
    keys = docs.sparkSession.read.parquet(path)
    return (keys.join(duplicate_groups(keys, key), "digest", "left")
            .select(key, F.coalesce("keep_id", key).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.coalesce("keep_id", key) == F.col(key)).alias("kept"), F.col("digest").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents, with all their columns: of equal texts, the one with the largest key.

    Rows that repeat a key are judged by their own texts, and of rows that repeat both, one stays.
    """
    marked = with_row_id(docs, text, key)
    return keep_one_each(marked, exact_duplicates(marked, text, ROW))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


DOCUMENT_DUPLICATES_SQL = f"""
WITH plain AS (
  SELECT doc_id, translate(coalesce(text, ''), '{UPPER}', '{LOWER}') AS plain FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(plain) AS text_sha256
FROM plain WINDOW same AS (PARTITION BY plain)
"""
