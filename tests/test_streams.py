"""Streaming jobs: final results against plain-Python models, and restart with more input arriving."""

import json
import re
import tempfile
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import flow_model as M
from eventlake.operators import table as T
from eventlake.plans import streams
from eventlake.sources import topics as TP
from eventlake.streaming import archive as AR
from eventlake.streaming import counts as C
from eventlake.streaming import ingest as I
from eventlake.streaming import traffic as TR


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def ingest_model(messages, modulo=False):
    table, buckets = {}, {}
    order = sorted(messages, key=lambda m: (m["timestamp"], m["topic"], m["partition"], m["offset"]))
    for m in order:
        st, elems = M.envelope(m["value"])
        for pos, is_object, x in elems:
            if not is_object or M.record_status(x) != "ok":
                continue
            tp = M.time_part(x)
            if modulo and not re.fullmatch("[0-9]+", tp):
                continue
            k = M.row_key(x)
            table.setdefault(k, {}).update(M.cells(x))
            buckets[k] = int(tp) % 4 if modulo else M.hash_bucket(k)
    return table, buckets


@pytest.fixture(scope="module")
def messages(data_dir):
    return pq.read_table(f"{data_dir}/flow_messages.parquet").to_pylist()


def test_ingest_matches_model(spark, data_dir, messages):
    table, buckets = ingest_model(messages)
    exp = sorted((k, buckets[k], "value", q, v) for k, c in table.items() for q, v in c.items())
    got = rows_of(streams.ingest_flow_stream(spark, data_dir), "row_key", "bucket", "family", "qualifier", "value")
    assert got == exp
    assert rows_of(streams.compact_ingested_table(spark, data_dir),
                   "row_key", "bucket", "family", "qualifier", "value") == exp
    table, buckets = ingest_model(messages, modulo=True)
    exp = sorted((k, buckets[k], "v", q, v) for k, c in table.items() for q, v in c.items())
    got = rows_of(streams.ingest_flow_stream_modulo(spark, data_dir),
                  "row_key", "bucket", "family", "qualifier", "value")
    assert got == exp


def test_ingest_restart_and_redelivery(spark, data_dir, messages):
    """Messages arrive in three files over two runs of the stream; one file repeats earlier messages."""
    topic = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = pq.read_schema(f"{data_dir}/flow_messages.parquet")
    third = len(messages) // 3
    parts = [messages[:third], messages[third:2 * third], messages[2 * third:]]

    def publish(i, rows):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{topic}/part-{i}.parquet")

    publish(0, parts[0])
    I.start_ingest(spark, I.stream_source(spark, topic, max_files=1), root,
                   trigger={"availableNow": True}).awaitTermination()
    first = I.compact(spark, root)
    table, _ = ingest_model(parts[0])
    assert rows_of(T.cells_view(I.current_table(spark, root)), "row_key", "qualifier", "value") == \
        sorted((k, q, v) for k, c in table.items() for q, v in c.items())
    assert I.compact(spark, root) == first
    publish(1, parts[1])
    publish(2, parts[2])
    publish(3, parts[0][:5])
    I.start_ingest(spark, I.stream_source(spark, topic, max_files=1), root,
                   trigger={"availableNow": True}).awaitTermination()
    # The second compaction merges the first table with the puts of the later batches only.
    assert I.compact(spark, root) != first
    got = rows_of(T.cells_view(I.current_table(spark, root)), "row_key", "qualifier", "value")
    # Re-delivered messages keep their offsets, so they add nothing new to the table.
    table, _ = ingest_model(messages)
    assert got == sorted((k, q, v) for k, c in table.items() for q, v in c.items())


def test_compaction_rewrites_only_days_with_new_writes(spark):
    """Made-up records of two days and one without a date; then the second day gets a change and a new record."""
    topic = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def publish(offset, *records):
        value = json.dumps({"data": [{"id": i, "ts": ts, "type": kind} for i, ts, kind in records]})
        at = datetime(2025, 3, 9, 0, 0, offset, tzinfo=timezone.utc)
        spark.createDataFrame([("k", value, "t", 0, offset, at)], "key string, value string, topic string, partition int, "
                              "offset bigint, timestamp timestamp").write.mode("append").parquet(topic)
        I.run_ingest(spark, topic, root)
        I.compact(spark, root)

    def stored():
        rows = I.current_table(spark, root).select("row_key", "hot__value__type", F.col("_metadata.file_path").alias("f"))
        return {r[0].rstrip("x"): (r[1], r["f"]) for r in rows.collect()}

    def day(d):
        return {"end": f"2025-03-0{d} 10:00:00"}

    publish(0, (1, day(1), "a"), (2, day(2), "b"), (3, 1740787200, "c"))
    first = stored()
    assert {k: v[0] for k, v in first.items()} == {"202503011000001": "a", "202503021000002": "b", "317407872003": "c"}
    publish(1, (2, day(2), "changed"), (4, day(2), "d"))
    second = stored()
    assert {k: v[0] for k, v in second.items()} == {"202503011000001": "a", "202503021000002": "changed",
                                                    "202503021000004": "d", "317407872003": "c"}
    assert {k for k in first if first[k] == second[k]} == {"202503011000001", "317407872003"}
    publish(2)
    assert stored() == second


def test_stream_flagship_watch(spark, data_dir, messages):
    table, _ = ingest_model(messages)
    exp = []
    for k, c in table.items():
        if "202503050900" <= k < "202503201003" \
                and ("proto" not in c or c["proto"] == '["HTTP","TCP"]') \
                and ("dst" not in c or re.search('"中国"', c["dst"], re.S)):
            exp.append((k, re.sub("x+$", "", k), c.get("dst")))
    assert rows_of(streams.stream_flagship_watch(spark, data_dir), "row_key", "display_key", "value") == sorted(exp)


def test_stream_city_counts(spark, data_dir, messages):
    exp = Counter()
    for m in messages:
        st, elems = M.envelope(m["value"])
        for pos, is_object, x in elems:
            if is_object:
                key, ok = M.city_key(x)
                if ok:
                    exp[key] += 1
    assert dict(rows_of(streams.stream_city_counts(spark, data_dir), "key", "n")) == dict(exp)


def space_tokens(line):
    body = re.sub(" +$", "", line)
    if line != "" and body == "":
        return []
    return body.split(" ")


def test_word_streams(spark, data_dir):
    log = [r for r in pq.read_table(f"{data_dir}/text_log.parquet").to_pylist() if r["value"] is not None]
    exp = Counter(w for r in log for w in space_tokens(r["value"].lower()))
    assert dict(rows_of(streams.stream_running_word_count(spark, data_dir), "word", "n")) == dict(exp)
    exp = Counter((r["timestamp"].replace(microsecond=0), w) for r in log for w in space_tokens(r["value"]))
    got = {(r.batch_start.replace(tzinfo=None), r.word): r.n
           for r in streams.stream_batch_word_count(spark, data_dir).collect()}
    assert got == {(k[0].replace(tzinfo=None), k[1]): n for k, n in exp.items()}


def test_running_counts_survive_restart(spark, data_dir):
    """The text topic arrives in two files with a stop in between; totals carry over in the state."""
    log = pq.read_table(f"{data_dir}/text_log.parquet")
    topic = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    half = log.num_rows // 2
    pq.write_table(log.slice(0, half), f"{topic}/part-0.parquet")
    C.start_updates(C.running_word_counts(I.stream_source(spark, topic)), root,
                    {"availableNow": True}).awaitTermination()
    pq.write_table(log.slice(half), f"{topic}/part-1.parquet")
    C.start_updates(C.running_word_counts(I.stream_source(spark, topic)), root,
                    {"availableNow": True}).awaitTermination()
    vals = [v for v in log.column("value").to_pylist() if v is not None]
    exp = Counter(w for v in vals for w in space_tokens(v.lower()))
    assert dict(rows_of(C.latest_totals(spark, root, ["word"]), "word", "n")) == dict(exp)


def test_stream_new_families(spark, data_dir, messages):
    known = {r["family"].lower() for r in pq.read_table(f"{data_dir}/known_families.parquet").to_pylist()
             if r["table_name"] == "flows_wide"}
    names = {}
    for m in messages:
        st, elems = M.envelope(m["value"])
        for pos, is_object, x in elems:
            if is_object and M.record_status(x) == "ok":
                for k, _ in x:
                    names.setdefault(k.lower(), set()).add(k)
    exp = sorted(min(v) for l, v in names.items() if l not in known)
    assert sorted(r.family for r in streams.stream_new_families(spark, data_dir).collect()) == exp


def test_changelog_and_preview(spark, data_dir):
    log = [r for r in pq.read_table(f"{data_dir}/text_log.parquet").to_pylist() if r["value"] is not None]
    exp = Counter(w for r in log for w in space_tokens(r["value"].lower()))
    msgs = streams.word_count_changelog(spark, data_dir).collect()
    final = {}
    for m in sorted(msgs, key=lambda m: (m.partition, m.offset)):
        final[m.key] = int(m.value)
    assert final == dict(exp)
    per_part = {}
    for m in msgs:
        per_part.setdefault(m.partition, []).append(m.offset)
    assert all(sorted(o) == list(range(len(o))) for o in per_part.values())
    preview = streams.stream_preview_fields(spark, data_dir).collect()
    assert preview and len({(r.topic, r.partition, r.offset) for r in preview}) <= 100


def test_running_counts_with_rocksdb_state(spark, data_dir):
    log = pq.read_table(f"{data_dir}/text_log.parquet")
    topic = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(log, f"{topic}/part-0.parquet")
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    C.use_rocksdb_state(spark)
    try:
        C.start_updates(C.running_word_counts(I.stream_source(spark, topic)), root,
                        {"availableNow": True}).awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    vals = [v for v in log.column("value").to_pylist() if v is not None]
    exp = Counter(w for v in vals for w in space_tokens(v.lower()))
    assert dict(rows_of(C.latest_totals(spark, root, ["word"]), "word", "n")) == dict(exp)


def test_new_family_alerts_once_per_name(spark, data_dir, messages):
    """The later messages arrive first, so the second batch corrects first records but repeats no alert."""
    topic = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = pq.read_schema(f"{data_dir}/flow_messages.parquet")
    half = len(messages) // 2
    declared = spark.read.parquet(f"{data_dir}/known_families.parquet").filter("table_name = 'flows_wide'")
    for i, part in enumerate((messages[half:], messages[:half])):
        pq.write_table(pa.Table.from_pylist(part, schema=schema), f"{topic}/part-{i}.parquet")
        streams.watch_families(I.stream_source(spark, topic), declared, root, {"availableNow": True}) \
            .awaitTermination()
    known = {r.family.lower() for r in declared.collect()}
    first = {}
    for m in messages:
        for pos, is_object, x in M.envelope(m["value"])[1]:
            if is_object and M.record_status(x) == "ok":
                for field, _ in x:
                    seen = (m["timestamp"], m["topic"], m["partition"], m["offset"], pos, field)
                    if field.lower() not in known:
                        first[field.lower()] = min(seen, first.get(field.lower(), seen))
    columns = ("family", "topic", "partition", "offset", "pos", "field")
    expected = sorted((name, *seen[1:]) for name, seen in first.items())
    assert rows_of(streams.first_records(spark, root), *columns) == expected
    assert rows_of(streams.new_family_alerts(spark, data_dir), *columns) == expected
    assert rows_of(spark.read.parquet(f"{root}/alerts"), "family") == [(name,) for name in sorted(first)]


def test_ingest_goes_on_from_saved_positions(spark, data_dir, messages):
    starts = {}
    for r in pq.read_table(f"{data_dir}/saved_offsets.parquet").to_pylist():
        if r["group_id"] == "flow-loader":
            key = (r["topic"], r["partition"])
            starts[key] = max(starts.get(key, (r["committed_at"], 0)), (r["committed_at"], r["next_offset"]))
    unread = [m for m in messages if m["offset"] >= starts.get((m["topic"], m["partition"]), (None, 0))[1]]
    table, buckets = ingest_model(unread)
    assert rows_of(streams.ingest_from_saved_positions(spark, data_dir),
                   "row_key", "bucket", "family", "qualifier", "value") == \
        sorted((k, buckets[k], "value", q, v) for k, c in table.items() for q, v in c.items())


def test_second_ingest_finds_nothing_unread(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{data_dir}/saved_offsets.parquet").write.parquet(f"{root}/positions")
    topic = f"{data_dir}/flow_messages.parquet"
    I.ingest_unread(spark, topic, f"{root}/positions", f"{root}/first")
    saved = spark.read.parquet(f"{root}/positions")
    assert TP.unread(spark.read.parquet(topic), saved, "flow-loader").isEmpty()
    I.ingest_unread(spark, topic, f"{root}/positions", f"{root}/second")
    assert I.current_table(spark, f"{root}/second").isEmpty()


def traffic_model(messages):
    totals = {}
    for key, cells in ingest_model(messages)[0].items():
        if key.startswith("20"):
            size = cells.get("bytes", "")
            size = int(size) if re.fullmatch("-?[0-9]+", size) and -2 ** 63 <= int(size) < 2 ** 63 else 0
            entry = totals.setdefault((key[:10], cells.get("sensor")), [0, 0])
            entry[0] += 1
            entry[1] += size
    return sorted(((*k, *v) for k, v in totals.items()), key=str)


def test_hourly_traffic(spark, data_dir, messages):
    got = streams.stream_traffic_per_hour(spark, data_dir).collect()
    assert sorted(((r.hour, r.sensor, r.records, int(r.bytes)) for r in got), key=str) == traffic_model(messages)


def test_hourly_traffic_over_restarts_and_corrections(spark, tmp_path):
    """Made-up records that come again, corrected, moved to another sensor, and out of order."""
    schema = "topic string, partition int, offset long, timestamp timestamp, value string"

    def message(offset, minute, *records):
        data = [{"id": i, "ts": {"end": f"2025-03-01 {h:02}:00:00"}} | rest for i, h, rest in records]
        return "t", 0, offset, datetime(2025, 3, 1, 5, minute), json.dumps({"data": data})

    batches = [
        [message(0, 0, (1, 3, {"sensor": "a", "bytes": 10}), (2, 3, {"sensor": "a", "bytes": 5})),
         message(1, 1, (3, 3, {"bytes": 7}))],
        [message(2, 2, (1, 3, {"sensor": "a", "bytes": 10}), (2, 3, {"sensor": "b"}), (1, 3, {"sensor": "a", "bytes": 10}))],
        [message(4, 9, (3, 3, {"bytes": "9223372036854775807", "sensor": None})), message(5, 9, (4, 1, {"bytes": "x"}))],
        [message(3, 3, (3, 3, {"bytes": 1, "sensor": "late"}), (5, 3, {"bytes": 9223372036854775807}))],
    ]
    source, root = f"{tmp_path}/topic", f"{tmp_path}/out"
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        TR.start_hourly_traffic(I.stream_source(spark, source), root, {"availableNow": True}).awaitTermination()
        so_far = [dict(zip(schema.replace(",", "").split()[::2], m, strict=True)) for b in batches[:i + 1] for m in b]
        got = [(r.hour, r.sensor, r.records, int(r.bytes)) for r in TR.hourly_traffic(spark, root).collect()]
        assert sorted(got, key=str) == traffic_model(so_far)
    repeat = spark.read.parquet(f"{root}/totals").where("batch_id = 1")
    assert {(r.hour, r.sensor, r.records, int(r.bytes)) for r in repeat.collect()} == {
        ("2025030103", "a", 1, 10), ("2025030103", "b", 1, 5)}  # the totals that this batch changed


def archive_model(messages):
    out = []
    for m in messages:
        day = m["timestamp"].astimezone(timezone.utc).strftime("%Y-%m-%d")
        out += [(day, m["topic"], m["partition"], m["offset"], pos, int(m["timestamp"].timestamp() * 1_000_000 + 0.5), M.dumps(x))
                for pos, is_object, x in M.envelope(m["value"])[1] if is_object]
    return sorted(out)


def archived(df):
    return sorted(tuple(r) for r in df.selectExpr("day", "topic", "partition", "offset", "pos", "unix_micros(timestamp)", "line").collect())


def test_archive_rebuilds_the_table(spark, data_dir, messages):
    archive = streams.archive_flow_topic(spark, data_dir)
    assert archived(archive) == archive_model(messages)
    table, buckets = ingest_model(messages)
    assert rows_of(T.cells_view(AR.rebuilt_table(archive)), "row_key", "bucket", "qualifier", "value") == \
        sorted((k, buckets[k], q, v) for k, c in table.items() for q, v in c.items())


def test_archive_over_restarts(spark, data_dir, messages, tmp_path):
    """Messages arrive in two runs of the stream; then the last batch runs again, as after a stop before its commit."""
    topic, root = tmp_path / "topic", f"{tmp_path}/archive"
    topic.mkdir()
    schema = pq.read_schema(f"{data_dir}/flow_messages.parquet")
    half = len(messages) // 2
    for i, part in enumerate((messages[:half], messages[half:])):
        pq.write_table(pa.Table.from_pylist(part, schema=schema), f"{topic}/part-{i}.parquet")
        AR.start_archive(I.stream_source(spark, str(topic)), root, {"availableNow": True}).awaitTermination()
    for name in ("1", ".1.crc"):
        (tmp_path / "archive/checkpoint/commits" / name).rename(tmp_path / f"not-committed{name}")
    AR.start_archive(I.stream_source(spark, str(topic)), root, {"availableNow": True}).awaitTermination()
    assert archived(AR.archived_records(spark, root)) == archive_model(messages)
    days = {row[0] for row in archive_model(messages)}
    assert {p.name for p in (tmp_path / "archive/records").glob("day=*")} == {f"day={d}" for d in days}
    unusable = sorted((m["topic"], m["partition"], m["offset"], M.envelope(m["value"])[0], m["value"] or "")
                      for m in messages if M.envelope(m["value"])[0] != "ok")
    kept = AR.quarantined_messages(spark, root).selectExpr("topic", "partition", "offset", "reason", "coalesce(value, '') AS value")
    assert sorted(tuple(r) for r in kept.collect()) == unusable


def test_hourly_traffic_compares_batches_in_tables(spark):
    """A made-up record that a later batch corrects, one that comes again unchanged, and a new one."""
    cell = "struct<at string, value string>"
    records = spark.createDataFrame(
        [(0, "2025030103a", ("1", "s"), ("1", "5")), (0, "2025030103b", ("2", "s"), None), (0, "2025030103z", None, None),
         (1, "2025030103a", None, ("3", "7")), (1, "2025030103b", ("4", "s"), None), (1, "2025030104c", None, ("5", "x"))],
        f"batch_id int, row_key string, sensor {cell}, bytes {cell}")
    got = TR.contribution_changes(records, 1).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("2025030103", "s", -1, 5), ("2025030103", "s", 1, 7), ("2025030104", None, 1, 0)]
