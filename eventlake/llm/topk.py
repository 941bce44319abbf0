"""Exact top-k inner products by aggregating sorted lists without random access.

Vectors have whole-number components. For every dimension, a block's components are sorted into a list and
read from the end that favours the query. What is not yet read of a list adds no more than the last value read
and no less than the value at the list's far end, which gives every vector an upper and a lower bound. Reading
stops once few enough vectors can still be among the best, and only their rows are looked up for final scores.

Reading a list down to some value and bounding the rest by that value is the same as clipping the component at
it. So matrix products give the bounds of a whole block for many queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Shares of the lists that are read before checking whether to stop; the last one is all.
DEPTHS = (0.8, 0.95, 1.0)
#: Reading goes on while more than this share of a block can still qualify.
UNSETTLED = 0.05
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 2_048
FOUND = "query_id bigint, vec_id bigint, score bigint"


def score_bounds(rows: np.ndarray, lists: np.ndarray, unread: int, for_more: np.ndarray, for_less: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each row for each query, while ``unread`` values of every list are not read.

    Queries come as their positive parts, whose lists are read from the top, and their negative ones.
    """
    last_more, last_less, kind = lists[unread], lists[-1 - unread], for_more.dtype
    lower = (for_more @ np.where(rows >= last_more, rows, lists[0]).T.astype(kind)
             + for_less @ np.where(rows <= last_less, rows, lists[-1]).T.astype(kind))
    upper = (for_more @ np.maximum(rows, last_more).T.astype(kind)
             + for_less @ np.minimum(rows, last_less).T.astype(kind))
    return lower, upper


def block_top(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
              ) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, positions and scores of the best rows of the ``k`` best other ids, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    most = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * rows.shape[1]
    kind = np.float32 if most < 2 ** 24 else np.float64  # so that the sums below are exact
    lists = np.sort(rows, axis=0)
    for_more, for_less = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, int),) * 2] * len(queries)
    waiting = np.arange(len(queries))
    copies = int(np.unique(ids, return_counts=True)[1].max())
    wanted = min((k - 1) * copies + 1, len(ids))  # so many rows have k ids, however these repeat
    own = np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, side="right")
    for depth in DEPTHS:
        unread = len(ids) - max(int(depth * len(ids)), 1)
        lower, upper = score_bounds(rows, lists, unread, for_more[waiting], for_less[waiting])
        for i, q in enumerate(waiting.tolist()):
            lower[i, own[0][q]:own[1][q]] = upper[i, own[0][q]:own[1][q]] = -np.inf  # a query doesn't find itself
        lower.partition(len(ids) - wanted, axis=1)
        still = []
        for q, bound, least in zip(waiting.tolist(), upper, lower[:, len(ids) - wanted], strict=True):
            able = np.flatnonzero((bound >= least) & (bound > -np.inf))
            if len(able) > max(UNSETTLED * len(ids), 4 * wanted) and unread:
                still.append(q)
                continue
            scores = rows[able] @ queries[q]
            top = np.lexsort((able, -scores))
            top = top[np.sort(np.unique(ids[able[top]], return_index=True)[1])[:k]]
            found[q] = order[able[top]], scores[top]
        waiting = np.array(still, dtype=int)
        if not still:
            break
    return found


def whole_vectors(df: DataFrame, vector: str, key: str, scale: int, *more: Column) -> DataFrame:
    """``id, v`` and ``more``: components as ``floor(scale * x)``.

    Vectors with a null or non-finite component are left out.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return (df.where(F.col(vector).isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False)))
            .select(F.col(key).cast("long").alias("id"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"), *more))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64,
                       vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query, its ``k`` best vectors other than itself.

    Ties go to the smaller id; with fewer than ``k`` other vectors, all are returned. Only vectors of the
    query's length are compared. Ids may repeat on either side: equal rows count once, and an id with several
    vectors has the best score that any of them reaches, so each query finds ``k`` different ids. Queries and
    vectors meet in blocks of bounded size, so no task holds either side whole.
    """
    rows = whole_vectors(vectors, vector, key, scale)
    asked = whole_vectors(queries, vector, key, scale)
    row_blocks = -(-rows.count() // BLOCK_ROWS) or 1
    query_blocks = -(-asked.count() // BLOCK_QUERIES) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.distinct().select(
            "id", "v", F.size("v").alias("n"), F.pmod(F.xxhash64("id", "v"), F.lit(blocks).cast("long")).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids = rows["id"].to_numpy()
        found = block_top(ids, np.stack(rows["v"]), asked["id"].to_numpy(), np.stack(asked["v"]), k)
        return pd.DataFrame({"query_id": np.repeat(asked["id"].to_numpy(), [len(at) for at, _ in found]),
                             "vec_id": ids[np.concatenate([at for at, _ in found])],
                             "score": np.concatenate([scores for _, scores in found])})

    pair = ["query_block", "row_block", "n"]
    found = (dealt(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*pair)
             .cogroup(dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*pair))
             .applyInPandas(search, FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 closest other embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))
