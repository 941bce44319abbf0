"""Hard negatives, against scoring every pair."""

import math

import numpy as np
import pytest

from eventlake.llm import negatives as N

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def usable(row):
    return row[1] is not None and row[2] is not None and all(x is not None and math.isfinite(x) for x in row[2])


def score_all(rows, anchors):
    def whole(v):
        return [math.floor(256 * float(np.float32(x))) for x in v]

    def distinct(rows):
        return sorted({(i, label, tuple(whole(v))) for i, label, v, _ in filter(usable, rows)})

    out = []
    for i, label, v in distinct(anchors):
        others = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, other) for j, other, w in distinct(rows)
                        if len(w) == len(v))
        for s, j, _ in [x for x in others if x[2] == label and x[1] != i][:5]:
            fit = [(n, -t) for t, n, other in others if other != label and -50 * s <= -100 * t <= -95 * s]
            out += [(i, j, rank, n, -s, t) for rank, (n, t) in enumerate(fit[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [16_384, 40])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK_ROWS", block)
    monkeypatch.setattr(N, "BLOCK_ANCHORS", block // 2)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20))
    rows = [(i, int(rng.integers(4)), [float(x) for x in centres[i % 4] + rng.normal(size=20) * 0.7], "clashes")
            for i in range(300)]
    rows += rows[:30] + [(5, 1, rows[9][2], "x"), (1000, 9, rows[3][2], "x"), (1001, None, rows[3][2], "x"), (1002, 1, None, "x"),
                         (1003, 1, [None] * 20, "x"), (1004, 1, [math.nan] * 20, "x"), (1005, 1, [math.inf] * 20, "x"),
                         (1006, 1, [0.5, 0.5], "x"), (1007, 1, [0.5, 0.6], "x"), (1008, 2, [0.4, 0.4], "x"), (1009, 2, [], "x")]
    rows += [(2000 + i, i % 2, rows[7][2], "ties") for i in range(20)]
    anchors = [r for r in rows if r[0] % 10 == 0 or r[0] > 1000]
    got = N.hard_negatives(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(anchors, SCHEMA))
    assert sorted(map(tuple, got.collect())) == score_all(rows, anchors)


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, 1, [1.0], "x"), (2, 1, [1.0], "x")], SCHEMA)
    assert N.hard_negatives(none, none).count() == N.hard_negatives(one, none).count() == N.hard_negatives(one, one).count() == 0
