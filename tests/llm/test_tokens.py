"""Encoding, counting and packing against the tokenizers library on the whole text."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from eventlake.llm import bpe, counts, packing

tokenizers = pytest.importorskip("tokenizers")

# Made-up texts: odd white space, special strings, case, scripts and lengths.
TEXTS = ["", None, " ", "  a  b\n\n c", "Hello<|endoftext|> it's", "<|startoftext|>", "a\x1cb \x1f \x85 x", "é É İ ß ΑΣ",
         "日本語 12345 a_b", "a <|endoftext|> b", "x" * 5000, "\x00 a", "\x02 a\x02 ", "a ", "a  ", "a \n", "\na b\n", " b",
         "a\n b", "word " * 3000, "same words", "same words", "banana hahahahaha"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, key long")


def library(name):
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_ids_and_decoded_text_equal_the_library(docs):
    whole = library(bpe.VOCABULARY)
    rows = bpe.encode_texts(docs, bpe.tokenizer_file(bpe.VOCABULARY)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = whole.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == whole.decode(ids, skip_special_tokens=False)


def test_counts_equal_the_library(docs):
    whole = library(counts.VOCABULARY)
    for r in counts.token_counts(docs, bpe.tokenizer_file(counts.VOCABULARY)).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.n_tokens == len(whole.encode(text, add_special_tokens=False).ids)
        assert r.n_bytes == len(text.encode())


def test_packed_pieces_cover_every_document_and_fill_sequences_without_gaps(docs):
    whole = library(packing.VOCABULARY)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, bpe.tokenizer_file(packing.VOCABULARY)).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    total = 0
    for i, text in enumerate(TEXTS):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        at = 0
        for n, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at)
            assert r.ids_crc32 == crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
        total += at
    for rows in by_sequence.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.CAPACITY
    assert len(by_sequence) <= -(-total // packing.CAPACITY) + 1


def test_empty_tables_give_no_rows(docs):
    none = docs.where("false")
    assert bpe.encode_texts(none, bpe.tokenizer_file(bpe.VOCABULARY)).count() == 0
    assert counts.token_counts(none, bpe.tokenizer_file(counts.VOCABULARY)).count() == 0
    assert packing.pack_documents(none, bpe.tokenizer_file(packing.VOCABULARY)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_item_once_and_overfills_no_bin(seed):
    random = np.random.default_rng(seed)
    histogram = {int(n): int(c) for n, c in zip(random.integers(1, 101, 30), random.integers(1, 40, 30), strict=True)}
    bins, ranks = defaultdict(int), defaultdict(set)
    for length, first, count, start, _ in packing.plan_bins(histogram, 100):
        for k in range(count):
            bins[start + k] += length
            assert first + k not in ranks[length]
            ranks[length].add(first + k)
    assert {n: len(r) for n, r in ranks.items()} == histogram
    assert max(bins.values()) <= 100
    large = sum(c for n, c in histogram.items() if n > 50)
    bound = max(large, -(-sum(n * c for n, c in histogram.items()) // 100))
    assert len(bins) <= 1.12 * bound + 1
