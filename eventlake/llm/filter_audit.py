"""How quality filters interact: what each removes, and what it would remove anyway, for every order of applying them.

Documents that fail the same filters share their fate in any order, so they are counted by that pattern first.
There are few patterns, whatever the number of documents. A pattern is removed at the first step whose filter it
fails. For all patterns and orders at once that is a product of two matrices in which sums take the place of
products and minima that of sums: 0 for a failed filter or infinity for a passed one, plus the filter's step.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsontext import compute_once
from ..session import new_work_path
from ..sources.tables import read_table
from .exact import UPPER

#: Six filters have 720 orders. Each more multiplies their number.
MOST_FILTERS = 6
WHITE_SPACE = " \t\n\v\f\r"


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Orders, the step of each filter in each order, and the step that removes each pattern in each order.

    Bit ``f`` of a pattern says that filter ``f`` fails. Steps count from 0; patterns never removed have the step
    after the last.
    """
    orders = np.array(list(permutations(range(filters)))).reshape(-1, filters)
    steps = np.argsort(orders, axis=1)  # the inverse permutations
    fails = (np.arange(1 << filters)[:, None] >> np.arange(filters)) & 1
    cost = np.where(fails, 0, filters)
    removed_at = np.minimum((cost[:, None, :] + steps[None, :, :]).min(axis=2, initial=filters), filters)
    return orders, steps, removed_at


def interactions(patterns: pd.DataFrame, names: list[str], counts: list[str]) -> pd.DataFrame:
    """The audit of one part: ``patterns`` holds each pattern once, with ``n`` and the other ``counts``."""
    filters = len(names)
    orders, steps, removed_at = removal_steps(filters)
    weights = np.zeros((1 << filters, 1 + len(counts)), np.int64)
    weights[patterns["pattern"]] = patterns[["n", *counts]]
    removed = np.zeros((len(orders), filters + 1, weights.shape[1]), np.int64)
    every = np.arange(len(orders))
    for pattern in patterns["pattern"]:
        removed[every, removed_at[pattern]] += weights[pattern]
    gone = removed[:, :filters]
    failing = np.array([weights[(np.arange(len(weights)) >> f) & 1 == 1, 0].sum() for f in range(filters)])
    shares = np.array([gone[every, steps[:, f], 0].sum() for f in range(filters)])
    columns = {
        "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], filters),
        "step": np.tile(np.arange(1, filters + 1), len(orders)),
        "kept": (weights[:, 0].sum() - gone[:, :, 0].cumsum(axis=1)).ravel(),
        "removed": gone[:, :, 0].ravel(),
        "redundant": (failing[orders] - gone[:, :, 0]).ravel(),
        "unique_fails": weights[1 << orders, 0].ravel(),
    }
    columns |= {f"{c}_lost": gone[:, :, 1 + i].ravel() for i, c in enumerate(counts)}
    return pd.DataFrame(columns | {"shapley": shares[orders].ravel()})


def audit_filters(marked: DataFrame, filters: list[str], part: str, counts: list[str] | None = None) -> DataFrame:
    """One row for each ``part`` of the documents, order of the filters and step in it, zeros included.

    ``marked`` has a boolean column for every filter, true where a document fails, and one for each of ``counts``.
    Null is false in both. Columns: ``part, filter_order`` (the names strung together), ``step`` (from 1), documents
    ``kept`` after it, ``removed`` by it, ``redundant`` (they fail its filter, but were removed before) and
    ``unique_fails`` (they fail no other filter); ``X_lost``, the removed ones that count as X; and ``shapley``, what
    its filter removes, summed over all orders. No documents give no rows.
    """
    counts = counts or []
    if not 0 < len(filters) <= MOST_FILTERS:
        raise ValueError(f"an audit takes 1 to {MOST_FILTERS} filters")

    def yes(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(False)).cast("bigint")

    pattern = sum((yes(f) * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    patterns = marked.groupBy(F.col(part).alias("part"), pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(yes(c)).alias(c) for c in counts])

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = interactions(rows, filters, counts)
        found.insert(0, "part", key[0])
        return found

    longs = ["kept", "removed", "redundant", "unique_fails", *[f"{c}_lost" for c in counts], "shapley"]
    kind = marked.schema[part].dataType.simpleString()
    return patterns.groupBy("part").applyInPandas(
        audit, f"part {kind}, filter_order string, step int, " + ", ".join(f"`{c}` bigint" for c in longs))


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of the four filters that look at one text alone."""
    words = F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")
    capitals = F.length(text) - F.length(F.translate(text, UPPER, ""))
    return {"A": F.size(words) < 200,  # short
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),  # repetitive
            "C": 100 * capitals > 3 * F.length(text),  # shouting
            "D": F.regexp_like(text, F.lit(r"[#$%&*|]"))}  # symbols


def mark_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``lang, A, B, C, D, E, good, toxic`` of every document; null texts are empty, and null languages too.

    E fails for a text that a document with a smaller id has too. Labels that repeat an id count if any says so.
    Texts are read once; what is compared and joined afterwards is their digests.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "text-marks")
    plain = compute_once(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text"),
                         whole=F.coalesce("text", F.lit("")))
    plain.select("doc_id", "lang", F.unhex(F.md5("whole")).alias("digest"),
                 *[c.alias(name) for name, c in text_filters(F.col("whole")).items()]).write.parquet(path)
    marks = spark.read.parquet(path)
    # Joined by id too, so that the copies of a common text don't all meet in one task.
    first = marks.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"),
                                         F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return (marks.join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
            .withColumn("E", F.col("is_first").isNull()))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five filters interact on the documents of each language."""
    marked = mark_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return audit_filters(marked, list("ABCDE"), "lang", ["good", "toxic"])
