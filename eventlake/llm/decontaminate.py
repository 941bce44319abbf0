"""Benchmark passages in documents, found by a prefix-filtered join of word shingles and exact windows.

A window is ten consecutive words of a benchmark item, or all of a shorter one. A document holds a window only if
it holds all of the window's three-word shingles. So one of them is enough to find the places to look at, and the
rarest one leaves the fewest. A place stays if the window fits between the document's first and last word, and if
the other shingles stand where the window has them. Shingles are compared as text, so what is found is exact.

Documents are read once for their shingles. Only those that some item has too leave the scan, and texts never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsontext import compute_once
from ..session import new_work_path
from ..sources.tables import read_table
from .exact import LOWER, UPPER
from .rows import ROW, with_row_id

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: ASCII characters that part words: all but digits and letters.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words(text: str) -> Column:
    """The words of a text, A-Z in lower case; null has none."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER + SEPARATORS, LOWER + " " * len(SEPARATORS))
    return F.array_remove(F.split(plain, " "), "")


def item_windows(items: DataFrame, text: str = "text", key: str = "item_id") -> DataFrame:
    """``window, size, items``: each distinct window as text, its number of words, and the items that have it."""
    listed = compute_once(items.select(key, text), w=words(text)).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW_WORDS + 1, F.lit(1)))
    each = listed.select(F.col(key).cast("string").alias("item"), "w", F.explode(starts).alias("start")).select(
        "item", F.slice("w", F.col("start"), WINDOW_WORDS).alias("w"))
    return each.groupBy(F.array_join("w", " ").alias("window"), F.size("w").alias("size")).agg(
        F.array_sort(F.collect_set("item")).alias("items"))


def window_shingles(windows: DataFrame) -> DataFrame:
    """``window, size, at, shingle``: the shingles of each window and their places in it."""
    parts = compute_once(windows, w=F.split("window", " "))
    width = F.least(F.size("w"), F.lit(SHINGLE_WORDS))
    shingles = F.transform(F.sequence(F.lit(1), F.size("w") - width + 1),
                           lambda i: F.array_join(F.slice("w", i, width), " "))
    return parts.select("window", "size", F.posexplode(shingles).alias("at", "shingle"))


def shared_shingles(docs: DataFrame, shingles: DataFrame, widths: list[int], text: str = "text") -> DataFrame:
    """``_row, n_words, pos, shingle``: every place of a document with one of the ``shingles`` (each given once)."""
    most = max(widths, default=1)
    parts = compute_once(docs.select(ROW, text), w=words(text)).drop(text)
    following = F.arrays_zip(*[F.slice("w", i + 1, F.greatest(F.size("w"), F.lit(1))).alias(f"w{i}") for i in range(most)])
    placed = parts.select(ROW, F.size("w").alias("n_words"), F.posexplode(following).alias("pos", "z"))
    found = [F.when(F.col(f"z.w{n - 1}").isNotNull(), F.concat_ws(" ", *[f"z.w{i}" for i in range(n)])) for n in widths]
    one = found[0] if len(found) == 1 else F.explode(F.array(*found)) if found else F.lit(None).cast("string")
    return placed.select(ROW, "n_words", "pos", one.alias("shingle")).join(shingles, "shingle")


def occurring_windows(docs: DataFrame, windows: DataFrame, text: str = "text") -> DataFrame:
    """``_row, start, size, window``: every place where a document (with its ``_row``) holds a whole window."""
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = new_work_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    parts = written(window_shingles(windows), "window-shingles")
    widths = [r[0] for r in parts.select(F.least("size", F.lit(SHINGLE_WORDS))).distinct().collect()]
    # Written, so that Spark knows the size: it sends few shingles to all tasks and shuffles many.
    wanted = written(parts.select("shingle").distinct(), "shingles")
    shared = written(shared_shingles(docs, wanted, widths, text), "shared-shingles")
    counts = shared.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarest = (parts.join(counts, "shingle", "left").groupBy("window", "size")
              .agg(F.min(F.struct("n", "at", "shingle")).alias("first"), F.count_if(F.col("n").isNull()).alias("unseen"))
              .where("unseen = 0").select("window", "size", "first.at", "first.shingle"))
    places = (shared.join(written(rarest, "rarest-shingles"), "shingle")
              .select(ROW, "n_words", (F.col("pos") - F.col("at")).alias("start"), "size", "window")
              .where("start >= 0 AND start + size <= n_words").distinct())  # repeated rows have equal places
    expected = places.join(parts.drop("size"), "window").select(
        ROW, "start", "size", "window", (F.col("start") + F.col("at")).alias("pos"), "shingle")
    whole = F.count(F.lit(1)) == F.col("size") - F.least("size", F.lit(SHINGLE_WORDS)) + 1
    return (expected.join(shared.select(ROW, "pos", "shingle").distinct(), [ROW, "pos", "shingle"])
            .groupBy(ROW, "start", "size", "window").agg(whole.alias("whole")).where("whole").drop("whole"))


def contamination(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text",
                  item_key: str = "item_id") -> DataFrame:
    """``key, n_words, n_hit, items``: a document's words, those inside an item's window, and these items' ids.

    A document without a hit has an empty list, and so have null and empty texts; an empty table of items gives no
    hits. Ids are sorted as text, and items that repeat one count once. Items without an id or without a word are
    never listed. Documents that repeat an id are judged by their own texts. Other columns are ignored.
    """
    spark = docs.sparkSession
    marked = with_row_id(docs.select(key, text), text, key)
    path = new_work_path(spark, "item-windows")
    item_windows(items, item_text, item_key).write.parquet(path)
    windows = spark.read.parquet(path)
    found = occurring_windows(marked, windows, text)
    # Many documents hold the same few lists of items, so lists are merged once for each combination.
    named = windows.select("window", "items", F.xxhash64("items").alias("list"))
    covered = F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("size") - 1)))
    hits_path = new_work_path(spark, "hits")
    (found.join(named.drop("items"), "window").groupBy(ROW)
     .agg(F.size(F.array_distinct(covered)).alias("n_hit"), F.array_sort(F.collect_set("list")).alias("lists"))
     .write.parquet(hits_path))
    hits = spark.read.parquet(hits_path)
    merged = (hits.select("lists").distinct().select("lists", F.explode("lists").alias("list"))
              .join(named.select("list", "items").distinct(), "list").groupBy("lists")
              .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return (marked.select(ROW, key, F.size(words(text)).cast("long").alias("n_words"))
            .join(hits.join(merged, "lists").select(ROW, "n_hit", "items"), ROW, "left")
            .select(key, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
