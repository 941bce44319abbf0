"""Benchmark passages in documents, against a search of every window in every document."""

import random
import re

import pytest

from eventlake.llm import decontaminate as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def search(docs, items):
    windows = [(i, w[s:s + 10]) for i, t in items if (w := words(t)) for s in range(max(len(w) - 9, 1))]
    out = []
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for item, window in windows:
            for s in range(len(w) - len(window) + 1):
                if w[s:s + len(window)] == window:
                    hit.update(range(s, s + len(window)))
                    found.add(item)
        out.append((key, len(w), len(hit), sorted({str(i) for i in found if i is not None})))
    return sorted(out, key=str)


def found(spark, docs, items):
    df = D.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string"))
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in df.collect()), key=str)


@pytest.mark.parametrize("short_items", [False, True])
def test_matches_a_full_search(spark, short_items):
    rng = random.Random(5)
    vocabulary = ["the", "a", "of", "Ärger", "naïve", "x1", "42", "ÉCOLE", "东", "end"]

    def text(n):
        return rng.choice([" ", "-", "\n\t", "_"]).join(rng.choice(vocabulary) for _ in range(n))

    items = [(i, text(rng.choice([10, 11, 25]))) for i in range(12)] + [(3, text(14)), (None, text(12)), (90, None), (91, " -_ ")]
    if short_items:
        items += [(100, "the Ärger"), (101, "42 42 42"), (102, "zebra"), (103, text(6)), (104, "END")]
    docs = [(i, text(rng.randrange(40))) for i in range(40)]
    docs += [(100 + i, f"{text(3)} {(rng.choice(items)[1] or '').upper()}. {text(5)}") for i in range(40)]
    docs += [(7, docs[45][1]), (7, docs[45][1]), (200, None), (201, ""), (202, "@ zebra!"), (203, "\x00the\x7fÄrger`")]
    docs += [(300, " ".join(t or "" for _, t in items) * 3)]
    assert found(spark, docs, items) == search(docs, items)


def test_long_texts_and_empty_tables(spark):
    item = " ".join(f"w{i}" for i in range(5000))
    docs = [(1, "new " * 100_000 + item), (2, f"{item} " * 20), (3, "other words")]
    assert found(spark, docs, [(1, item)]) == [(1, 105_000, 5000, ["1"]), (2, 100_000, 100_000, ["1"]), (3, 2, 0, [])]
    assert found(spark, docs[2:], [(1, None)]) == [(3, 2, 0, [])]
    assert found(spark, docs[2:], []) == [(3, 2, 0, [])] and found(spark, [], [(1, item)]) == []


def test_plan_has_no_python(spark):
    df = D.contamination(spark.createDataFrame([(1, "a")], "doc_id long, text string").repartition(2),
                         spark.createDataFrame([(1, "a")], "item_id long, text string").repartition(2))
    assert "Python" not in df._jdf.queryExecution().toString()
