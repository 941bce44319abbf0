"""Topic jobs: envelopes, rejects, offsets and republishing, checked against plain-Python models."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

import flow_model as M
from eventlake.plans import topics
from eventlake.sources import topics as TP


def nkey(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def nsorted(rows):
    return sorted(rows, key=nkey)


def rows_of(df, *cols):
    return nsorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def messages(data_dir):
    return pq.read_table(f"{data_dir}/flow_messages.parquet").to_pylist()


def test_unpack_and_rejects(spark, data_dir, messages):
    exp_recs, exp_rej = [], []
    for m in messages:
        key = (m["topic"], m["partition"], m["offset"])
        st, elems = M.envelope(m["value"])
        if st != "ok":
            exp_rej.append((*key, None, st))
        for pos, is_object, x in elems:
            if not is_object:
                exp_rej.append((*key, pos, "not_object"))
                continue
            exp_recs.append((*key, pos, M.dumps(x)))
            rs = M.record_status(x)
            if rs != "ok":
                exp_rej.append((*key, pos, rs))
    got = rows_of(topics.unpack_envelopes(spark, data_dir), "topic", "partition", "offset", "pos", "record")
    assert got == sorted(exp_recs)
    got = [r.asDict() for r in topics.message_rejects(spark, data_dir).collect()]
    key = lambda r: (r[0], r[1], r[2], -1 if r[3] is None else r[3], r[4])
    assert sorted([(r["topic"], r["partition"], r["offset"], r["pos"], r["reason"]) for r in got], key=key) == \
        sorted(exp_rej, key=key)


def test_offsets(spark, data_dir, messages):
    exp = nsorted((m["key"], m["value"], m["topic"], m["partition"], m["offset"]) for m in messages
                  if m["topic"] == "flow-events" and m["partition"] in (0, 1) and 0 <= m["offset"] < 100)
    got = nsorted((r.key, r.value, r.topic, r.partition, r.offset) for r in topics.read_offset_ranges(spark, data_dir).collect())
    assert got == exp
    saved = pq.read_table(f"{data_dir}/saved_offsets.parquet").to_pylist()
    start = {}
    for s in saved:
        if s["group_id"] != "flow-loader":
            continue
        k = (s["topic"], s["partition"])
        cand = (s["committed_at"], s["next_offset"])
        if k not in start or cand > start[k]:
            start[k] = cand
    exp = nsorted((m["topic"], m["partition"], m["offset"], m["key"], m["value"]) for m in messages
                 if (m["topic"], m["partition"]) not in start or m["offset"] >= start[(m["topic"], m["partition"])][1])
    got = nsorted((r.topic, r.partition, r.offset, r.key, r.value) for r in topics.resume_from_saved_offsets(spark, data_dir).collect())
    assert got == exp
    top = {}
    for m in messages:
        k = (m["topic"], m["partition"])
        top[k] = max(top.get(k, -1), m["offset"])
    assert rows_of(topics.commit_positions(spark, data_dir), "group_id", "topic", "partition", "next_offset") == \
        sorted(("flow-loader", t, p, o + 1) for (t, p), o in top.items())


def test_publish(spark, data_dir):
    lines = pq.read_table(f"{data_dir}/flow_lines.parquet").to_pylist()
    exp = sorted((M.plain(dict(rec)["id"]), r["line"]) for r in lines
                 for st, rec in [M.classify(r["line"])] if rec is not None)
    got = topics.publish_flow_records(spark, data_dir).collect()
    assert sorted((r.key, r.value) for r in got) == exp
    assert {r.topic for r in got} == {"flow-events-replay"}
    part_of = {}
    per_part = {}
    for r in got:
        assert 0 <= r.partition <= 5
        assert part_of.setdefault(r.key, r.partition) == r.partition
        per_part.setdefault(r.partition, []).append(r.offset)
    for offs in per_part.values():
        assert sorted(offs) == list(range(len(offs)))


def test_starting_offsets_json(spark):
    import json
    from eventlake.sources import topics as TP
    # Commits made up for this test.
    saved = spark.createDataFrame([
        ("g", "t", 0, 5, "2025-03-01 00:00:00"), ("g", "t", 0, 7, "2025-03-02 00:00:00"),
        ("g", "t", 1, 9, "2025-03-02 00:00:00"), ("g", "t", 1, 8, "2025-03-02 00:00:00"),
        ("other", "t", 2, 1, "2025-03-02 00:00:00"),
    ], "group_id string, topic string, partition int, next_offset bigint, committed_at string")
    saved = saved.withColumn("committed_at", saved.committed_at.cast("timestamp"))
    assert json.loads(TP.starting_offsets_json(saved, "g")) == {"t": {"0": 7, "1": 9}}


def test_lag_with_gaps_missing_commits_and_empty_partitions(spark):
    at = datetime(2025, 3, 1)
    messages = spark.createDataFrame(
        [("t", 0, o, at.replace(hour=h)) for o, h in [(3, 5), (10, 4), (40, 6)]] + [("t", 1, 7, at), ("u", 0, 1, at)],
        "topic string, partition int, offset long, timestamp timestamp")
    saved = spark.createDataFrame(
        [("g", "t", 0, 5, at), ("g", "t", 0, 4, at.replace(hour=1)), ("g", "t", 0, 11, at.replace(hour=1)),
         ("h", "t", 0, 41, at), ("h", "t", 2, 9, at)],
        "group_id string, topic string, partition int, next_offset long, committed_at timestamp")
    assert sorted(map(tuple, TP.consumer_lag(messages, saved).collect())) == [
        ("g", "t", 0, 11, 41, 1, at.replace(hour=6)),
        ("g", "t", 1, None, 8, 1, at),
        ("h", "t", 0, 41, 41, 0, None),
        ("h", "t", 1, None, 8, 1, at),
        ("h", "t", 2, 9, None, 0, None)]
