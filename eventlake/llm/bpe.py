"""Byte-pair encoding and decoding of whole texts through a table of distinct words.

Each slice of a task's texts is split into words, every distinct word is encoded once, and the ids go back
to the positions where the word stands. Decoding joins ids to their pieces, again once per distinct word.
The results equal the ``tokenizers`` library's on the whole text, for models whose pre-tokenizer drops
white space and whose pieces are joined by spaces when decoded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import binary_rows, ragged, slices, split_words

VOCABULARY = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_model(path: str) -> str:
    """The vocabulary file as text; it goes to the executors with the task, so they need no copy."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def load_tokenizer(model: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_distinct(tokenizer, words: list[str], group: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word, flat, and the number of ids per word.

    Words are encoded in groups, parted by a special token that the library treats as a border, which
    saves most of the cost of a call. Words that themselves hold a special token are encoded alone.
    """
    border, border_id = next((t.content, i) for i, t in sorted(tokenizer.get_added_tokens_decoder().items()))
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    alone = {i for s in specials for i in np.flatnonzero(pc.match_substring(pa.array(words, pa.string()), s))}
    plain = [w if i not in alone else "" for i, w in enumerate(words)] if alone else words
    joined = [border.join(plain[i:i + group]) + border for i in range(0, len(plain), group)]
    flat = np.concatenate([np.array(e.ids, dtype=np.uint32) for e in
                           tokenizer.encode_batch_fast(joined, add_special_tokens=False)] or
                          [np.zeros(0, np.uint32)])
    borders = np.flatnonzero(flat == border_id)
    counts = np.diff(borders, prepend=-1) - 1
    flat = np.delete(flat, borders)
    if alone:
        own = np.split(flat, np.cumsum(counts)[:-1])
        for i in alone:
            own[i] = np.array(tokenizer.encode(words[i], add_special_tokens=False).ids, dtype=np.uint32)
        counts = np.array([len(x) for x in own])
        flat = np.concatenate(own)
    return flat, counts


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode and decode every text: ``key, n_tokens, ids, decoded``.

    ``ids`` is binary, little-endian unsigned 32-bit. A null or empty text has no ids and decodes to an
    empty text. Repeated rows each keep their own result row; other columns are ignored.
    """
    model = read_model(model_path)
    if json.loads(model)["decoder"] is not None:
        raise ValueError("the model needs pieces that decode by joining them with spaces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(model)
        pieces = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())
        for rows, texts in slices(batches, "text"):
            words = split_words(texts)
            flat, counts = encode_distinct(tokenizer, words.distinct.to_pylist())
            first = np.cumsum(counts) - counts
            lengths = counts[words.codes]
            ids = flat[ragged(first[words.codes], lengths)]
            starts = np.concatenate([[0], np.cumsum(lengths)])[words.starts]
            spelled = pc.binary_join(pa.ListArray.from_arrays(
                pa.array(np.append(first, len(flat)), pa.int32()), pc.take(pieces, pa.array(flat))), " ")
            full = lengths > 0  # words of other white space have no pieces
            kept = np.concatenate([[0], np.cumsum(full)])[words.starts]
            decoded = pc.binary_join(pa.ListArray.from_arrays(
                pa.array(kept, pa.int32()), pc.take(spelled, pa.array(words.codes[full]))), " ")
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(starts), pa.int64()), binary_rows(ids, starts), decoded],
                ["key", "n_tokens", "ids", "decoded"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return (source.mapInArrow(run, f"key {kind}, n_tokens bigint, ids binary, decoded string")
            .withColumnRenamed("key", key))


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    coded = encode_texts(read_table(spark, data_dir, "documents"), tokenizer_file(VOCABULARY))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
