"""Token counts of whole texts without producing ids: initial symbols minus byte-pair merges.

A word's symbols form a linked list. A heap holds the adjacent pairs that the vocabulary can merge, lowest
rank first and leftmost among equals; each pop that still holds joins two symbols and offers the pairs
next to the joined one. Every merge removes one symbol, so counting merges is enough.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import slices, split_words
from .bpe import VOCABULARY, load_tokenizer, read_model, tokenizer_file

#: Distinct word parts whose counts a task keeps before it starts afresh.
KEPT_PARTS = 500_000
#: Stands alone between words when many are normalised in one call.
BORDER = "\x02"


@lru_cache(maxsize=2)
def merge_table(model: str) -> tuple[dict, dict, str]:
    """Symbol ids, ``(left, right) -> (rank, joined)`` and the suffix of a word's last symbol."""
    bpe = json.loads(model)["model"]
    ids = bpe["vocab"]
    merges = {}
    for rank, (left, right) in enumerate(bpe["merges"]):
        merges[ids[left], ids[right]] = (rank, ids[left + right])
    return ids, merges, bpe["end_of_word_suffix"] or ""


def count_tokens(part: str, ids: dict, merges: dict, suffix: str) -> int:
    """Symbols left after all merges of one word part."""
    symbols = [ids[c] for c in part[:-1]] + [ids[part[-1] + suffix]]
    left = len(symbols)
    after = list(range(1, left + 1))
    before = list(range(-1, left - 1))
    heap = [(*found, i) for i in range(left - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
    heapify(heap)
    end = left
    while heap:
        _, joined, i = heappop(heap)
        j = after[i]
        if symbols[i] is None or j >= end or merges.get((symbols[i], symbols[j]), (0, None))[1] != joined:
            continue
        symbols[i], symbols[j] = joined, None
        left -= 1
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            if found := merges.get((joined, symbols[k])):
                heappush(heap, (*found, i))
        if (h := before[i]) >= 0 and (found := merges.get((symbols[h], joined))):
            heappush(heap, (*found, h))
    return left


def word_parts(tokenizer, words: list[str], group: int = 256) -> Iterator[list[str]]:
    """For each word, the parts within which symbols may merge, after the model's normalisation."""
    def parts(text: str) -> list[str]:
        return [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    border = parts(BORDER)[0]
    for i in range(0, len(words), group):
        some = words[i:i + group]
        if any(BORDER in w for w in some):
            yield from map(parts, some)
            continue
        own: list[str] = []
        for part in parts(f" {BORDER} ".join(some) + f" {BORDER}"):
            if part == border:
                yield own
                own = []
            else:
                own.append(part)


def token_counts(docs: DataFrame, model_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokens of every text: ``key, n_bytes, n_tokens``.

    Null and empty texts have no tokens. A special token spelled out in a text counts as one, as the
    library's default has it. Repeated rows each keep their own result row; other columns are ignored.
    """
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(model)
        ids, merges, suffix = merge_table(model)
        specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        known: dict[str, int] = {}

        def count(parts: list[str]) -> int:
            total = 0
            for part in parts:
                if (n := known.get(part)) is None:
                    n = known[part] = count_tokens(part, ids, merges, suffix)
                total += n
            return total

        for rows, texts in slices(batches, "text"):
            if len(known) > KEPT_PARTS:
                known.clear()
            words = split_words(texts)
            distinct = words.distinct.to_pylist()
            extra = np.zeros(len(distinct), np.int64)
            for special in specials:
                for i in np.flatnonzero(pc.match_substring(words.distinct, special)):
                    extra[i] += distinct[i].count(special)
                    distinct[i] = distinct[i].replace(special, " ")
            per_word = extra + np.fromiter(map(count, word_parts(tokenizer, distinct)), np.int64, len(distinct))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(words.sums(per_word))],
                ["key", "n_bytes", "n_tokens"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counted = token_counts(read_table(spark, data_dir, "documents"), tokenizer_file(VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
