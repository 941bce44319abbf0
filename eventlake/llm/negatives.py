"""Hard negatives: vectors of another class that come close to an anchor, but clearly less than its positives.

A block of vectors is held by columns. For each anchor, its largest components are read first, a few columns at a
time. What the unread ones can still add to a score lies between a least and a greatest sum, from the smallest and
largest value of each column. Vectors whose bounds rule them out are dropped from the columns read next. What is
left at the end has exact scores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .topk import whole_vectors

#: Columns read between two looks at the bounds.
COLUMNS_A_STEP = 8
#: A task holds one block of each. Vectors move once for every block of anchors.
BLOCK_ROWS = BLOCK_ANCHORS = 16_384


def greatest(values: np.ndarray, k: int) -> float:
    """The ``k``-th greatest value, or less than any if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def vertical_scan(columns: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, able: np.ndarray,
                  keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The vectors, among those ``able`` at first, that ``keep`` never rules out, and their scores.

    ``low`` and ``high`` are the extremes of each column; ``keep`` gets the least and greatest possible scores.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * low, anchor * high])[:, order]
    unread = np.zeros((2, len(order) + 1), columns.dtype)
    unread[0, :-1] = ends.min(axis=0)[::-1].cumsum()[::-1]
    unread[1, :-1] = ends.max(axis=0)[::-1].cumsum()[::-1]
    scores = np.zeros(len(able), columns.dtype)
    for start in range(0, len(order), COLUMNS_A_STEP):
        read = order[start:start + COLUMNS_A_STEP]
        scores = scores + anchor[read] @ columns[np.ix_(read, able)]
        rest = unread[:, start + len(read)]
        kept = keep(scores + rest[0], scores + rest[1])
        able, scores = able[kept], scores[kept]
    return able, scores


class Block:
    """A block of vectors in the order of their ids, held by columns."""

    def __init__(self, rows: pd.DataFrame, anchors: pd.DataFrame) -> None:
        rows = rows.sort_values("id", kind="stable")
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        whole, asked = np.stack(rows["v"]), np.stack(anchors["v"])
        most = float(np.abs(whole).max(initial=0)) * float(np.abs(asked).max(initial=0)) * whole.shape[1]
        kind = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64  # exact sums
        self.columns, self.anchors = np.ascontiguousarray(whole.T, dtype=kind), asked.astype(kind)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, i: int, able: np.ndarray, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of what a scan for anchor ``i`` leaves, best first, ties to the smaller id."""
        at, scores = vertical_scan(self.columns, self.low, self.high, self.anchors[i], np.flatnonzero(able), keep)
        order = np.argsort(-scores, kind="stable")
        return self.ids[at[order]], scores[order].astype(np.int64)


def block_positives(anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """``anchor, other, score``: each anchor's ``k`` best other vectors with its label in one block."""
    block, found = Block(rows, anchors), []
    for i, (anchor, own, label) in enumerate(zip(anchors["anchor"], anchors["id"], anchors["label"], strict=True)):
        ids, scores = block.scan(i, (block.labels == label) & (block.ids != own),
                                 lambda least, most: most >= greatest(least, k))
        found += [(anchor, other, score) for other, score in zip(ids[:k], scores[:k], strict=True)]
    return pd.DataFrame(found, columns=["anchor", "other", "score"])


def block_negatives(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, percent: tuple[int, int]) -> pd.DataFrame:
    """``anchor, place, other, score``: for each anchor's positive at ``place``, the ``k`` best negatives of a block."""
    block, found = Block(rows, anchors), []
    for i, (anchor, label, positives) in enumerate(zip(anchors["anchor"], anchors["label"], anchors["scores"], strict=True)):
        # Scores from ceil(percent[0] * positive / 100) to floor(percent[1] * positive / 100).
        windows = [(-(-percent[0] * int(p) // 100), percent[1] * int(p) // 100) for p in positives]

        def able(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            kept = np.zeros(len(least), bool)
            for first, last in windows:
                sure = least[(least >= first) & (most <= last)]
                kept |= (most >= max(first, greatest(sure, k))) & (least <= last)
            return kept

        ids, scores = block.scan(i, block.labels != label, able)
        for place, (first, last) in enumerate(windows):
            inside = np.flatnonzero((scores >= first) & (scores <= last))[:k]
            found += [(anchor, place, other, score) for other, score in zip(ids[inside], scores[inside], strict=True)]
    return pd.DataFrame(found, columns=["anchor", "place", "other", "score"])


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), scale: int = 256, vector: str = "embedding",
                   key: str = "vec_id", label: str = "label") -> DataFrame:
    """For every anchor and each of its positives, the best vectors with another label in a window of scores.

    An anchor's positives are the ``positives`` best other vectors of its label. A negative's score lies between
    ``percent`` of the positive's. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; ranks count from 1, and ties go to the smaller id. Scores are inner products of components
    taken as ``floor(scale * x)``, and must fit 64 bits.

    Rows with a null label or vector, or a null or non-finite component, take no part, and neither do anchors like
    that. Only vectors of the anchor's length are compared. Equal rows count once; different rows that share an id
    count each, but never as each other's positives. Anchors without a positive or a negative give no rows, and nor
    do empty tables. Other columns are ignored. Anchors meet all vectors in blocks, so no task holds either side whole.
    """
    rows = whole_vectors(vectors.where(F.col(label).isNotNull()), vector, key, scale, F.col(label).alias("label")).distinct()
    asked = (whole_vectors(anchors.where(F.col(label).isNotNull()), vector, key, scale, F.col(label).alias("label"))
             .distinct().withColumn("anchor", F.struct("id", F.xxhash64("label", "v").alias("hash"))))
    row_blocks = -(-rows.count() // BLOCK_ROWS) or 1
    anchor_blocks = -(-asked.count() // BLOCK_ANCHORS) or 1
    pair = ["anchor_block", "row_block", "n"]
    anchor_type = "struct<id:bigint,hash:bigint>"

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("*", F.size("v").alias("n"), F.pmod(F.xxhash64("id"), F.lit(blocks).cast("long")).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(anchors: DataFrame, work: Callable, found: str) -> DataFrame:
        def run(a: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
            if a.empty or r.empty:
                return pd.DataFrame(columns=[c.split()[0] for c in found.split(", ")])
            out = work(a.assign(anchor=list(range(len(a)))), r)
            hits = out["anchor"].to_numpy(dtype=np.int64)
            return out.assign(anchor=a["anchor"].to_numpy()[hits])

        sides = (dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks),
                 dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks))
        return sides[0].groupBy(*pair).cogroup(sides[1].groupBy(*pair)).applyInPandas(run, found)

    best = [F.desc("score"), "other"]
    near = search(asked, lambda a, r: block_positives(a, r, positives), f"anchor {anchor_type}, other bigint, score bigint")
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("anchor").orderBy(*best)) - 1)
    near = near.where(F.col("place") < positives).groupBy("anchor").agg(
        F.array_sort(F.collect_list(F.struct("place", "other", "score"))).alias("positives"))
    ready = asked.join(near, "anchor").withColumn("scores", F.col("positives.score"))
    far = search(ready.drop("positives"), lambda a, r: block_negatives(a, r, negatives, percent),
                 f"anchor {anchor_type}, place int, other bigint, score bigint")
    far = far.withColumn("rank", F.row_number().over(Window.partitionBy("anchor", "place").orderBy(*best)))
    positive = F.get("positives", F.col("place"))
    return far.where(F.col("rank") <= negatives).join(near, "anchor").select(
        F.col("anchor.id").alias("anchor_id"), positive["other"].alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"))
