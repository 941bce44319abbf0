"""Packing tokenised documents into as few fixed-length training sequences as a greedy plan can.

Only lengths decide a packing, and there are no more lengths than the capacity. So the plan is made on the
histogram of lengths, whose size doesn't grow with the corpus, and then dealt out to the documents by their
rank among those of equal length.

The plan matches large items first: those above a third of the capacity go at most two to a bin, each with
the largest partner that fits. Smaller items then fill the tightest gaps left.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_path
from ..sources.tables import read_table
from .batches import map_texts, ragged, segment_sums, slices, split_words
from .bpe import load_tokenizer, read_model, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"
CAPACITY = 1024
END_ID = 2
#: Ranks among equal lengths are counted within so many shares of the documents.
SHARES = 1024
#: Text that is encoded at a time, unless a single text is longer. It bounds the memory of a task.
SLICE_BYTES = 1 << 20
#: How a byte-level model parts a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def plan_bins(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Bins for items given as ``{length: count}``.

    Returns runs ``(length, first, count, bin, offset)``: the items of that length ranked ``first`` and the
    ``count - 1`` after it go to bins ``bin``, ``bin + 1`` and so on, each at ``offset``.
    """
    left = {n: c for n, c in histogram.items() if c}
    if any(not 0 < n <= capacity for n in left):
        raise ValueError("lengths must lie between 1 and the capacity")
    used = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free space -> runs of bins (first, count)
    sizes: list[int] = []  # free spaces in use, ascending
    bins = 0

    def place(length: int, count: int, first_bin: int, offset: int) -> None:
        runs.append((length, used[length], count, first_bin, offset))
        used[length] += count
        left[length] -= count

    def leave(free: int, first_bin: int, count: int) -> None:
        if free and count:
            if free not in gaps:
                gaps[free] = []
                insort(sizes, free)
            gaps[free].append((first_bin, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        fit = [b for b in large if a + b <= capacity and left[b] > (a == b)]
        b = fit[-1] if fit else 0
        count = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
        place(a, count, bins, 0)
        if b:
            place(b, count, bins, a)
        leave(capacity - a - b, bins, count)
        bins += count
        large = [n for n in large if left[n]]

    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect_left(sizes, n)
            if at == len(sizes):  # no gap is wide enough
                opened = -(-left[n] // (capacity // n))
                leave(capacity, bins, opened)
                bins += opened
                continue
            free = sizes[at]
            first_bin, count = gaps[free].pop()
            if not gaps[free]:
                del gaps[free], sizes[at]
            taken = min(count, left[n])
            leave(free, first_bin + taken, count - taken)
            place(n, taken, first_bin, capacity - free)
            leave(free - n, first_bin, taken)
    return runs


def pack(items: DataFrame, order: list[str], length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items with a length between 1 and the capacity.

    ``order`` names columns that together identify an item; equal lengths are dealt out in their order
    within shares of the items, so the result doesn't depend on partitions.
    """
    spark = items.sparkSession
    shared = items.withColumn("_share", F.pmod(F.xxhash64(*order), F.lit(SHARES)))
    sizes = shared.groupBy(F.col(length).alias("_length"), "_share").agg(F.count(F.lit(1)).alias("_n"))
    histogram = {r["_length"]: r["n"] for r in sizes.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}
    runs = spark.createDataFrame(plan_bins(histogram, capacity) or [(0, 0, 0, 0, 0)],
                                 "_length int, _first bigint, _count bigint, _bin bigint, offset bigint")
    before = Window.partitionBy("_length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    own = Window.partitionBy("_length", "_share").orderBy(*order)
    ranked = (shared.withColumn("_length", F.col(length))
              .withColumn("_own", F.row_number().over(own) - 1)
              .join(starts, ["_length", "_share"]).withColumn("_rank", F.col("_start") + F.col("_own")))
    # The runs are bounded by the capacity, not by the number of items.
    inside = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("_count"))
    return (ranked.join(F.broadcast(runs.withColumnRenamed("_length", "_size")),
                        (F.col("_length") == F.col("_size")) & inside)
            .withColumn("sequence_id", F.col("_bin") + F.col("_rank") - F.col("_first"))
            .drop("_share", "_length", "_own", "_start", "_rank", "_size", "_first", "_count", "_bin"))


def token_pieces(docs: DataFrame, model_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """The pieces that each document is packed as: ``key, piece, start, length, ids_crc32``.

    A document is its ids and ``end_id``; null and empty texts are the end alone. Documents longer than the
    capacity are cut into full pieces, with what is left over as the first piece.
    """
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text", SLICE_BYTES):
            flat, counts = encode_spaced(model, texts)
            ends = np.cumsum(counts)
            ids = np.insert(flat, ends, end_id).astype("<u4")
            totals = counts + 1
            first = np.cumsum(totals) - totals
            n = -(-totals // capacity)
            owner = np.repeat(np.arange(len(totals)), n)
            piece = ragged(np.zeros(len(n), np.int64), n)
            head = totals - capacity * (n - 1)
            start = np.where(piece == 0, 0, head[owner] + (piece - 1) * capacity)
            length = np.where(piece == 0, head[owner], capacity)
            at = first[owner] + start
            sums = [crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length), pa.array(sums, pa.int64())],
                ["key", "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return (map_texts(source, run, f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")
            .withColumnRenamed("key", key))


@lru_cache(maxsize=1)
def word_encoder(model: str):
    """A smaller and faster encoder than the vocabulary file's own library, and a pattern of what it can't take."""
    import tiktoken

    parsed = json.loads(model)
    specials = [t["content"] for t in parsed["added_tokens"]]
    shown = bytes_shown()
    ranks = {bytes(shown[c] for c in piece): i for piece, i in parsed["model"]["vocab"].items()
             if piece not in specials}
    encoder = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoder, re.compile("|".join(map(re.escape, specials)) or "(?!)")


def encode_all(model: str, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text, flat, and how many each has. Only texts with a special string need the file's own library."""
    encoder, special = word_encoder(model)
    ids, counts = array("I"), array("q")
    for text in texts:
        found = (load_tokenizer(model).encode(text, add_special_tokens=False).ids if special.search(text)
                 else encoder.encode_ordinary(text))
        ids.extend(found)
        counts.append(len(found))
    return np.frombuffer(ids, np.uint32), np.frombuffer(counts, np.int64)


def bytes_shown() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes of Latin-1 stand for themselves, the others for the code points from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def encode_spaced(model: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts, flat, and ids per text, for a model that takes a space as part of the next word.

    Every word but a text's first is encoded with the space before it. That holds only where the space
    stands alone, so texts with other white space beside a space are encoded as a whole.
    """
    words = split_words(texts)
    distinct = words.distinct.to_pylist()
    heads, tails = words.starts[:-1], words.starts[1:] - 1  # a split text has one word at least
    inner = np.ones(len(words.codes), bool)
    inner[heads] = False
    opened = np.fromiter((w[:1].isspace() for w in distinct), bool, len(distinct))[words.codes] & inner
    empty = np.fromiter((not w for w in distinct), bool, len(distinct))[words.codes] & inner
    closed = np.fromiter((w[-1:].isspace() for w in distinct), bool, len(distinct))[words.codes]
    closed[tails] = empty[tails] = False
    whole = np.flatnonzero(np.logical_or.reduceat(opened | empty | closed, heads)) if len(heads) else []

    # Distinct words with a space, then each text's first word or the whole text.
    first = [distinct[c] for c in words.codes[heads].tolist()]
    for i in whole:
        first[i] = texts[i].as_py()
    flat, lengths = encode_all(model, chain((" " + w for w in distinct), first))
    codes = words.codes.astype(np.int64)
    codes[heads] = len(distinct) + np.arange(len(heads))
    counts = lengths[codes]
    for i in whole:
        counts[heads[i] + 1:tails[i] + 1] = 0
    ids = flat[ragged((np.cumsum(lengths) - lengths)[codes], counts)]
    return ids, segment_sums(counts, words.starts)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, one row per piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(VOCABULARY))


def pack_documents(docs: DataFrame, model_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut documents into pieces and pack them: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    The pieces are written to the shared folder first: the plan needs them all before the first is placed.
    """
    path = new_work_path(docs.sparkSession, "pieces")
    token_pieces(docs, model_path, capacity).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), ["doc_id", "piece"], capacity=capacity)
