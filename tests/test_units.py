"""Edge cases on small rows built here, and properties of the salts and the merge."""

import tempfile
from contextlib import redirect_stdout
from io import StringIO

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import flow_model as M
from eventlake.functions import filters as FL
from eventlake.functions import keys as K
from eventlake.operators import records as R
from eventlake.operators import table as T
from eventlake.plans import cells, flows
from eventlake.sources.files import read_lines

# Sample flow records made up for these tests.
SAMPLE = [
    '{"id":"1001","ts":{"end":"2018-06-17 09:00:05"},"type":"cap","url":"http://example.test/a","proto":["HTTP","TCP"],"dst":{"country":"中国","city":"北京"},"threat_level":3}',
    '{"id":"1002","ts":{"end":"2018-06-17 09:30:10"},"type":"conn","url":"http://example.test/b[1]","proto":[],"dst":{"country":"中国","city":"北京"},"threat_level":10}',
    '{"id":"x1003","ts":{"end":"2018-06-18 10:02:59"},"type":"dns","url":null,"proto":["DNS","UDP"],"dst":{"country":"other","city":null}}',
    '{"id":"1004","ts":{"end":"2018-06-18 10:03:00"},"type":"cap","proto":["HTTP","TCP"],"dst":{"country":"中国","city":"上海"},"threat_level":9}',
    '{"id":"1005","ts":1529226000,"type":"Cap"}',
    '{"id":"123456789012345678","ts":{"end":"2018-06-17 08:59:59"},"type":"cap","proto":["TCP","HTTP"],"dst":{},"threat_level":3}',
]
KEYS = ["201806170900051001xxxxxxxxxxxxx", "201806170930101002xxxxxxxxxxxxx",
        "20180618100259x1003xxxxxxxxxxxx", "201806181003001004xxxxxxxxxxxxx",
        "315292260001005xxxxxxxxxxxxx", "20180617085959123456789012345678"]
HASH_BUCKETS = [4, 6, 6, 8, 7, 9]
MODULO_BUCKETS = [1, 2, 3, 0, 0, 3]
CELL_COUNTS = [7, 6, 5, 6, 3, 6]

# Lines that must be rejected, with the reason, made up for these tests.
BAD = [
    ("{x", "malformed"), ("[1]", "not_object"), ('{"ts":1}', "missing_id"), ('{"id":"9"}', "missing_ts"),
    ('{"id":1,"id":2,"ts":1}', "malformed"), ('{"id":1,"ts":1} x', "malformed"),
    ('{"id":1,"ts":1}{"a":1}', "malformed"), ('{"id":1,"ts":1},0]x', "malformed"),
    ('{"id":{"a":1},"ts":1}', "missing_id"), ('{"id":null,"ts":1}', "missing_id"),
    ('{"id":1,"ts":{"end":5}}', "missing_ts"), ('{"id":1,"ts":null}', "missing_ts"),
    ('{"id":1,"ts":1,"a":{"b":1,"b":2}}', "malformed"), ('{"id":1,"ts":NaN}', "malformed"),
    ('"just a string"', "not_object"), ("null", "not_object"), ('{"id":"7","ts":"x"', "malformed"),
]


def lines_df(spark, lines):
    return spark.createDataFrame([("/t/f.json", i + 1, l) for i, l in enumerate(lines)],
                                 "file_path string, line_no bigint, line string")


def test_sample_keys_and_salts(spark):
    recs = R.valid_records(R.parse_lines(lines_df(spark, SAMPLE)))
    got = recs.select("line_no", "row_key", K.hash_bucket("row_key").alias("h"),
                      K.modulo_bucket("time_part").alias("m")).orderBy("line_no").collect()
    assert [r.row_key for r in got] == KEYS
    assert [r.h for r in got] == HASH_BUCKETS
    assert [r.m for r in got] == MODULO_BUCKETS
    counts = R.record_cells(recs, ["line_no"]).groupBy("line_no").count().orderBy("line_no").collect()
    assert [r["count"] for r in counts] == CELL_COUNTS


def test_rejects_and_blank_lines(spark):
    lines = [l for l, _ in BAD] + ["", "   ", "\t"]
    got = R.rejects(R.parse_lines(lines_df(spark, lines)), ["line_no"]).orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in got] == [(i + 1, reason) for i, (_, reason) in enumerate(BAD)]


def test_strict_mode_stops(spark):
    with pytest.raises(R.RejectedInput):
        R.check_strict(R.parse_lines(lines_df(spark, SAMPLE + ["{x"])), ["line_no"])
    R.check_strict(R.parse_lines(lines_df(spark, SAMPLE + [""])), ["line_no"])


def test_cell_encoding(spark):
    # Values made up to cover the encoding rules.
    line = ('{"id":"7","ts":1,"s":"[]","a":[],"o":{},"e":"","n":null,"q":"x{y","num":1.5,'
            '"b":true,"nest":{"k":"v\\"w","z":[1,"\\u00f1"]},"emoji":["🙂"]}')
    recs = R.valid_records(R.parse_lines(lines_df(spark, [line])))
    got = {r.qualifier: r.value for r in R.record_cells(recs, ["line_no"]).collect()}
    assert got == {"id": "7", "ts": "1", "s": '"[]"', "o": "{}", "e": "", "q": '"x{y"', "num": "1.5",
                   "b": "true", "nest": '{"k":"v\\"w","z":[1,"ñ"]}', "emoji": '["🙂"]'}


def test_filters_on_sample_table(spark):
    recs = R.valid_records(R.parse_lines(lines_df(spark, SAMPLE)))
    rows = flows.merged_rows(recs)
    in_range = rows.filter(T.key_range("201806170900", "201806181003"))
    assert sorted(r.row_key for r in in_range.collect()) == KEYS[:3]
    flag = flows.flagship_query(rows, start="201806170900", stop="201806181003")
    assert sorted(r.row_key for r in flag.collect()) == KEYS[:2]
    strict = FL.all_of(FL.column_compare("value", "proto", "=", '["HTTP","TCP"]', keep_missing=False),
                       FL.column_regex("value", "dst", '"中国"', keep_missing=False))
    assert [r.row_key for r in rows.filter(T.key_range("201806170900", "201806181003") & strict).collect()] \
        == KEYS[:1]
    gt3 = rows.filter(FL.column_compare("value", "threat_level", ">", "3"))
    assert sorted(r.row_key for r in gt3.collect()) == sorted([KEYS[2], KEYS[3], KEYS[4]])
    with pytest.raises(ValueError):
        FL.column_compare("value", "type", "~", "x")
    with pytest.raises(ValueError):
        FL.value_regex(">", "x")
    # "no" matches no value, so only rows lacking the column pass; every sample row has a type.
    assert rows.filter(FL.column_compare("value", "type", "no", "x")).count() == 0


def test_upsert_keeps_untouched_cells_and_is_idempotent(spark):
    # Cell writes made up for this test.
    puts = spark.createDataFrame([
        ("row1", "data", "1", "value1", 1), ("row2", "data", "2", "value2", 1),
        ("row3", "data", "3", "value3", 1), ("row1", "data", "9", "extra", 2),
        ("row2", "data", "2", "newer", 2), ("row2", "data", "2", "newer", 2),
        ("row3", "data", "3", None, 5), ("row3", "data", "4", "a", 7), ("row3", "data", "4", "b", 7),
    ], "row_key string, family string, qualifier string, value string, version bigint")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = cells.apply_puts(spark, puts, f"{work}/t1")
    second = cells.apply_puts(spark, puts, f"{work}/t2", existing_path=first)
    def cells_of(path):
        return sorted((r.row_key, r.qualifier, r.value, r.version)
                      for r in T.cells_view(T.read_table(spark, path)).collect())
    exp = [("row1", "1", "value1", 1), ("row1", "9", "extra", 2), ("row2", "2", "newer", 2),
           ("row3", "3", "value3", 1), ("row3", "4", "b", 7)]
    assert cells_of(first) == exp
    assert cells_of(second) == exp
    later = spark.createDataFrame([("row1", "data", "1", "changed", 3)],
                                  "row_key string, family string, qualifier string, value string, version bigint")
    third = cells.apply_puts(spark, later, f"{work}/t3", existing_path=first)
    assert cells_of(third)[0] == ("row1", "1", "changed", 3)
    with pytest.raises(ValueError):
        cells.apply_puts(spark, later, first, existing_path=first)


def test_read_lines_from_files(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    import os
    os.makedirs(f"{work}/a/b")
    with open(f"{work}/a/one.json", "w") as f:
        f.write("first\n\nthird\n")
    with open(f"{work}/a/b/two.json", "w") as f:
        f.write("only")
    got = sorted((r.file_path.split("/")[-1], r.line_no, r.line) for r in read_lines(spark, f"{work}/a").collect())
    assert got == [("one.json", 1, "first"), ("one.json", 2, ""), ("one.json", 3, "third"), ("two.json", 1, "only")]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=40), min_size=1, max_size=20))
def test_hash_bucket_matches_integer_model(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.b for r in df.select(K.hash_bucket("k").alias("b")).collect()]
    assert got == [M.hash_bucket(k) for k in keys]
    assert [K.hash_bucket_of(k) for k in keys] == got


@settings(max_examples=20, deadline=None)
@given(st.lists(st.from_regex(r"[0-9]{1,30}", fullmatch=True), min_size=1, max_size=10),
       st.integers(min_value=1, max_value=16))
def test_modulo_bucket_matches_integers(spark, parts, n):
    df = spark.createDataFrame([(p,) for p in parts], "t string")
    assert [r.b for r in df.select(K.modulo_bucket("t", n).alias("b")).collect()] == [int(p) % n for p in parts]


def test_merge_does_not_depend_on_input_order(spark):
    recs = R.valid_records(R.parse_lines(lines_df(spark, SAMPLE + SAMPLE[:2])))
    a = sorted(T.cells_view(flows.merged_rows(recs)).collect())
    b = sorted(T.cells_view(flows.merged_rows(recs.repartition(3).orderBy(F.rand(7)))).collect())
    assert a == b


def test_load_from_landing_folder(spark):
    """Flow lines written as files in a dated tree load like the same lines given as a table."""
    import os
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{work}/landing/dt=2018-06-17/c1")
    os.makedirs(f"{work}/landing/dt=2018-06-18/c1")
    with open(f"{work}/landing/dt=2018-06-17/c1/a.json", "w") as f:
        f.write("\n".join(SAMPLE[:3] + ["{x", ""]) + "\n")
    with open(f"{work}/landing/dt=2018-06-18/c1/b.json", "w") as f:
        f.write("\n".join(SAMPLE[3:] + [SAMPLE[0]]))
    res = flows.load_flow_path(spark, f"{work}/landing", f"{work}/out")
    got = sorted((r.row_key, r.bucket) for r in T.read_table(spark, res.table_path).collect())
    assert got == sorted(zip(KEYS, HASH_BUCKETS))
    rej = spark.read.parquet(res.rejects_path).collect()
    assert [(r.line_no, r.reason) for r in rej] == [(4, "malformed")]


def test_pack_as_parquet(spark):
    from eventlake.plans import files
    # File bodies made up for this test: text, binary bytes and an empty file.
    src = spark.createDataFrame([("/in/b.txt", b"hello"), ("/in/_a", b"\x00\xff"), ("/in/.c", b"")],
                                "path string, content binary")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = [(r.pos, r.path, r.length, bytes(r.content)) for r in
           files.pack_files(spark, src, f"{work}/p", fmt="parquet").orderBy("pos").collect()]
    assert got == [(1, "/in/.c", 0, b""), (2, "/in/_a", 2, b"\x00\xff"), (3, "/in/b.txt", 5, b"hello")]
    seq = [(r.pos, r.path, bytes(r.content)) for r in
           files.pack_files(spark, src, f"{work}/s").orderBy("pos").collect()]
    assert seq == [(p, n, c) for p, n, _, c in got]


def test_every_file_of_a_folder_is_read_and_packed(spark, tmp_path):
    from eventlake.plans.files import pack_folder
    from eventlake.sources.files import read_every_file
    bodies = {"a.txt": b"text", "empty": b"", "_SUCCESS": b"", ".hidden": b"\x00\xff", "sub dir/_part": b"x" * 100_000,
              "sub dir/deep/%41 \u00e9": b"", ".git/config": b"c"}
    for name, body in bodies.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(body)
    (tmp_path / "in" / "no files").mkdir()
    expected = {f"file:{tmp_path}/in/{name}": body for name, body in bodies.items()}
    for folder in (f"{tmp_path}/in", f"file://{tmp_path}/in", f"file:{tmp_path}/in"):
        rows = read_every_file(spark, folder).collect()
        assert len(rows) == len(bodies) and {r.path: bytes(r.content) for r in rows} == expected
    assert all(r.length == len(r.content) and r.modification_time for r in rows)
    top = {r.path.rpartition("/")[2] for r in read_every_file(spark, f"{tmp_path}/in", recursive=False).collect()}
    assert top == {"a.txt", "empty", "_SUCCESS", ".hidden"}
    assert [r.path for r in read_every_file(spark, f"{tmp_path}/in/empty").collect()] == [f"file:{tmp_path}/in/empty"]
    assert read_every_file(spark, f"{tmp_path}/in/no files").collect() == []
    with pytest.raises(FileNotFoundError):
        read_every_file(spark, f"{tmp_path}/absent")
    for fmt in ("sequence", "parquet"):
        packed = pack_folder(spark, f"{tmp_path}/in", f"{tmp_path}/{fmt}", fmt).orderBy("pos").collect()
        assert [(r.path, bytes(r.content)) for r in packed] == sorted(expected.items(), key=lambda x: x[0].encode())


def test_whole_files_and_json_view(spark):
    import os
    from eventlake.sources.files import read_json_view, read_whole_files
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{work}/in/sub")
    with open(f"{work}/in/a.bin", "wb") as f:
        f.write(b"\x00\xffbody")
    with open(f"{work}/in/sub/b.txt", "wb") as f:
        f.write(b"text")
    got = sorted((os.path.basename(r.path), r.length, bytes(r.content))
                 for r in read_whole_files(spark, f"{work}/in").collect())
    assert got == [("a.bin", 6, b"\x00\xffbody"), ("b.txt", 4, b"text")]
    with open(f"{work}/records.json", "w") as f:
        f.write("\n".join(SAMPLE[:4]) + "\n")
    read_json_view(spark, f"{work}/records.json", "sample_records")
    rows = spark.sql("SELECT url, ts.end AS e FROM sample_records WHERE type LIKE 'c%' ORDER BY ts.end").collect()
    assert [r.e for r in rows] == ["2018-06-17 09:00:05", "2018-06-17 09:30:10", "2018-06-18 10:03:00"]


def test_loading_new_lines_onto_a_table(spark):
    """Loading in two steps gives the table of one load; a later correction line wins its cells."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A correction of the first sample record, made up for this test, landing in a later file.
    fix = '{"id":"1001","ts":{"end":"2018-06-17 09:00:05"},"type":"dns","threat_level":11}'
    first = spark.createDataFrame([("/l/dt=2018-06-17/a.json", i + 1, l) for i, l in enumerate(SAMPLE[:3])],
                                  "file_path string, line_no bigint, line string")
    later = spark.createDataFrame([("/l/dt=2018-06-18/b.json", i + 1, l)
                                   for i, l in enumerate(SAMPLE[3:] + [fix])],
                                  "file_path string, line_no bigint, line string")
    one = flows.load_flow_lines(first.unionByName(later), f"{work}/all")
    step1 = flows.load_flow_lines(first, f"{work}/s1")
    step2 = flows.load_flow_lines(later, f"{work}/s2", base_path=step1.table_path)
    def cells_of(path):
        return sorted((r.row_key, r.bucket, r.qualifier, r.value)
                      for r in T.cells_view(T.read_table(spark, path)).collect())
    assert cells_of(step2.table_path) == cells_of(one.table_path)
    got = {r.qualifier: r.value for r in T.cells_view(T.read_table(spark, step2.table_path)).collect()
           if r.row_key == KEYS[0]}
    assert got["type"] == "dns" and got["threat_level"] == "11" and got["url"] == "http://example.test/a"
    with pytest.raises(ValueError):
        flows.load_flow_lines(later, f"{work}/s1", base_path=step1.table_path)


def test_loader_strict_mode(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(R.RejectedInput):
        flows.load_flow_lines(lines_df(spark, SAMPLE + ['{"id":"9"}']), f"{work}/strict", strict=True)
    res = flows.load_flow_lines(lines_df(spark, SAMPLE + ["   "]), f"{work}/fine", strict=True)
    assert T.read_table(spark, res.table_path).count() == len(KEYS)


def test_results_do_not_depend_on_salt(spark):
    recs_hash = R.valid_records(flows.keyed_lines(lines_df(spark, SAMPLE), "hash"))
    recs_mod = R.valid_records(flows.keyed_lines(lines_df(spark, SAMPLE), "modulo"))
    by_hash = flows.flagship_query(flows.merged_rows(recs_hash), start="2018", stop="2019")
    by_mod = flows.flagship_query(flows.merged_rows(recs_mod, salt="modulo"), start="2018", stop="2019")
    assert sorted(by_hash.collect()) == sorted(by_mod.collect())


def test_stream_ingest_equals_batch_load(spark):
    """Envelopes carrying the sample lines in line order, ingested as a stream, give the loaded table."""
    import datetime
    import os
    from eventlake.streaming import ingest as I
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = SAMPLE + [SAMPLE[0].replace('"type":"cap"', '"type":"conn"')]
    t0 = datetime.datetime(2025, 3, 1, tzinfo=datetime.timezone.utc)
    msgs = spark.createDataFrame(
        [("k", '{"source":"s","data":[' + l + "]}", "t", 0, i, t0 + datetime.timedelta(seconds=i))
         for i, l in enumerate(lines)],
        "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")
    os.makedirs(f"{work}/topic")
    msgs.write.parquet(f"{work}/topic/part")
    I.run_ingest(spark, f"{work}/topic/part", f"{work}/ingest")
    I.compact(spark, f"{work}/ingest")
    streamed = sorted((r.row_key, r.bucket, r.qualifier, r.value)
                      for r in T.cells_view(I.current_table(spark, f"{work}/ingest")).collect())
    loaded = flows.load_flow_lines(lines_df(spark, lines), f"{work}/load")
    batch = sorted((r.row_key, r.bucket, r.qualifier, r.value)
                   for r in T.cells_view(T.read_table(spark, loaded.table_path)).collect())
    assert streamed == batch


def test_only_repeated_keys_are_merged_cell_by_cell(spark, tmp_path, monkeypatch):
    merged, merge = [], T.merge_cells
    monkeypatch.setattr(T, "merge_cells", lambda cells, *a, **k: merged.append(cells) or merge(cells, *a, **k))
    lines = [f'{{"id":{i % 50},"ts":1,"a":"{i}"{extra}}}' for i, extra in enumerate([',"b":"x"'] * 50 + [""] * 3)]
    loaded = flows.load_flow_lines(lines_df(spark, lines), f"{tmp_path}/load", with_changes=True)
    assert {r.row_key for r in merged[0].select("row_key").collect()} == {f"31{i}".ljust(19, "x") for i in range(3)}
    cells = T.cells_view(T.read_table(spark, loaded.table_path)).collect()
    got = {(r.row_key.rstrip("x")[2:], r.qualifier): (r.value, r.version.line_no) for r in cells}
    at = [r.line_no for r in lines_df(spark, lines).orderBy("line_no").collect()]
    assert got == {(str(i), q): (v, at[n]) for i in range(50) for last in [i + 50 if i < 3 else i]
                   for q, v, n in (("id", str(i), last), ("ts", "1", last), ("a", str(last), last), ("b", "x", i))}


def test_import_merges_only_repeated_keys(spark, monkeypatch):
    from eventlake.plans import families
    merged, merge = [], T.merge_cells
    monkeypatch.setattr(T, "merge_cells", lambda cells, *a, **k: merged.append(cells) or merge(cells, *a, **k))
    lines = ['{"id":1,"ts":1,"a":"x","b":"y"}', '{"id":2,"ts":1,"a":"x"}', '{"id":1,"ts":1,"a":"z"}']
    rows = families.import_rows(R.valid_records(families.keyed_fields(lines_df(spark, lines)))).collect()
    assert {r.row_key for r in merged[0].select("row_key").collect()} == {"11"}
    assert {r.row_key: {f: q["1"] for f, q in r.cells.items()} for r in rows} == {
        "11": {"id": "1", "ts": "1", "a": "z", "b": "y"}, "12": {"id": "2", "ts": "1", "a": "x"}}


def test_rows_are_sorted_before_their_versions_are_built(spark, tmp_path, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def spied(writer, path, *args, **options):
        if path.endswith("/table"):
            with redirect_stdout(StringIO()) as plan:
                writer._df.explain()
            plans.append(plan.getvalue())
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spied)
    loaded = flows.load_flow_lines(lines_df(spark, SAMPLE), str(tmp_path / "sorted"), range_partitions=2)
    plan, = plans
    assert plan.index("transform_values") < plan.index("+- Sort [bucket") < plan.index("Exchange rangepartitioning")
    rows = T.read_table(spark, loaded.table_path).withColumn("file", F.input_file_name())
    for file in rows.select("file").distinct().collect():
        keys = [r.row_key for r in spark.read.parquet(file[0]).collect()]
        assert keys == sorted(keys)
