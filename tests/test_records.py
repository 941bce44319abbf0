"""Record-level jobs over flow lines, checked against the plain-Python model on whole tables."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import flow_model as M
from eventlake.operators import records as R
from eventlake.plans import families, flows


@pytest.fixture(scope="module")
def parsed(data_dir):
    t = pq.read_table(f"{data_dir}/flow_lines.parquet").to_pylist()
    out = []
    for r in t:
        st, rec = M.classify(r["line"])
        out.append((r["file_path"], r["line_no"], r["line"], st, rec))
    return out


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_flow_cells(spark, data_dir, parsed):
    exp = sorted((fp, ln, q, v) for fp, ln, _, st, rec in parsed if rec is not None
                 for q, v in M.cells(rec).items())
    assert rows_of(flows.flow_cells(spark, data_dir), "file_path", "line_no", "qualifier", "value") == exp


def test_fields_as_json(spark, data_dir, parsed):
    exp = sorted((fp, ln, k, M.json_text(v)) for fp, ln, _, st, rec in parsed if rec is not None
                 for k, v in rec)
    assert rows_of(flows.fields_as_json(spark, data_dir), "file_path", "line_no", "field", "json") == exp


def test_extract_nested_field(spark, data_dir, parsed):
    exp = []
    for fp, ln, _, st, rec in parsed:
        if rec is None:
            continue
        d = dict(rec)
        dst = d.get("dst")
        city = None
        if M.is_obj(dst) and dict(dst).get("city") is not None:
            city = M.plain(dict(dst)["city"])
        exp.append((fp, ln, M.plain(d["id"]), city))
    assert rows_of(flows.extract_nested_field(spark, data_dir), "file_path", "line_no", "id", "city") == sorted(exp)


def test_validate_json_lines(spark, data_dir, parsed):
    got = {(r.file_path, r.line_no): (r.is_valid, r.json) for r in flows.validate_json_lines(spark, data_dir).collect()}
    assert len(got) == len(parsed)
    for fp, ln, line, st, rec in parsed:
        try:
            v = M.loads_obj(line)
            ok = bool(line.strip())
        except ValueError:
            ok = False
        assert got[(fp, ln)][0] == ok, line
        if ok:
            import json
            assert json.loads(got[(fp, ln)][1]) == json.loads(line)
        else:
            assert got[(fp, ln)][1] is None


def test_schema_profile(spark, data_dir):
    def values(v, path="$"):
        members = [(f"{path}.{k}", x) for k, x in v] if M.is_obj(v) else [(f"{path}[]", x) for x in v]
        for p, x in members:
            yield p, M.value_kind(x)
            if isinstance(x, list):
                yield from values(x, p)

    seen = {}
    for r in pq.read_table(f"{data_dir}/flow_lines.parquet").to_pylist():
        status, rec = M.classify(r["line"])
        if status == "ok":
            for entry, n in Counter(values(rec)).items():
                seen.setdefault(entry, []).append((n, r["file_path"]))
    expected = sorted((*entry, sum(n for n, _ in f), len(f), min(p for _, p in f), max(p for _, p in f))
                      for entry, f in seen.items())
    assert sorted(map(tuple, flows.schema_profile(spark, data_dir).collect())) == expected


def test_flatten_json_leaves(spark, data_dir, parsed):
    exp = sorted((fp, ln, p, j) for fp, ln, _, st, rec in parsed if rec is not None
                 for p, j in M.leaves(rec))
    assert rows_of(flows.flatten_json_leaves(spark, data_dir), "file_path", "line_no", "path", "json") == exp


def test_sql_like_order(spark, data_dir, parsed):
    picked = []
    for fp, ln, _, st, rec in parsed:
        if rec is None:
            continue
        d = dict(rec)
        t = d.get("type")
        if M.value_kind(t) == "string" and t.startswith("c"):
            url = d.get("url") if M.value_kind(d.get("url")) == "string" else None
            picked.append((M.plain(d["ts"]).encode(), fp, ln, url, M.plain(d["ts"])))
    picked.sort()
    exp = [(i + 1, u, ts) for i, (_, _, _, u, ts) in enumerate(picked)]
    assert rows_of(flows.sql_like_order(spark, data_dir), "pos", "url", "ts") == exp


def test_key_reports(spark, data_dir, parsed):
    recs = [(M.row_key(rec), line, M.time_part(rec)) for _, _, line, _, rec in parsed if rec is not None]
    keys = sorted({k for k, _, _ in recs})
    assert rows_of(flows.bucket_by_hash(spark, data_dir), "row_key", "bucket") == \
        sorted((k, M.hash_bucket(k)) for k in keys)
    tp = {k: t for k, _, t in recs}
    assert rows_of(flows.bucket_by_modulo(spark, data_dir), "row_key", "bucket") == \
        sorted((k, int(tp[k]) % 4) for k in keys if re.fullmatch("[0-9]+", tp[k]))
    rr = rows_of(flows.bucket_round_robin(spark, data_dir), "row_key", "bucket")
    assert sorted(k for k, _ in rr) == keys
    sizes = [sum(1 for _, b in rr if b == i) for i in range(10)]
    assert max(sizes) - min(sizes) <= 1 and all(0 <= b <= 9 for _, b in rr)
    writes, variants = {}, {}
    for k, line, _ in recs:
        writes[k] = writes.get(k, 0) + 1
        variants.setdefault(k, set()).add(line)
    exp = sorted((k, n, len(variants[k])) for k, n in writes.items() if n >= 2)
    assert rows_of(flows.duplicate_key_report(spark, data_dir), "row_key", "writes", "variants") == exp
    est = flows.approx_distinct_row_keys(spark, data_dir).collect()[0].approx_keys
    assert abs(est - len(keys)) <= 0.02 * len(keys)
    uns = rows_of(flows.unsalt_keys(spark, data_dir), "bucket", "row_key", "display_key")
    assert uns == sorted((M.hash_bucket(k), k, re.sub("x+$", "", k)) for k in keys)
    bal = {(r.salt, r.bucket): (r.keys, r.share) for r in flows.bucket_balance(spark, data_dir).collect()}
    hb = [M.hash_bucket(k) for k in keys]
    for b in set(hb):
        assert bal[("hash", b)][0] == hb.count(b)
        assert bal[("hash", b)][1] == pytest.approx(hb.count(b) / len(keys))


def test_count_by_city(spark, data_dir, parsed):
    exp = {}
    for fp, ln, line, st, rec in parsed:
        if st in ("blank", "malformed", "not_object"):
            continue
        key, ok = M.city_key(M.loads_obj(line))
        if ok:
            exp[key] = exp.get(key, 0) + 1
    got = {r.key: r.n for r in flows.count_by_city(spark, data_dir).collect()}
    assert got == exp


def test_discover_new_families(spark, data_dir, parsed):
    known = [r["family"] for r in pq.read_table(f"{data_dir}/known_families.parquet").to_pylist()
             if r["table_name"] == "flows_wide"]
    lowered_known = {f.lower() for f in known}
    names = {}
    for *_, rec in parsed:
        if rec is not None:
            for k, _ in rec:
                names.setdefault(k.lower(), set()).add(k)
    exp = sorted(min(v) for l, v in names.items() if l not in lowered_known)
    assert sorted(r.family for r in families.discover_new_families(spark, data_dir).collect()) == exp


def test_import_family_per_field(spark, data_dir, parsed):
    table = {}
    for fp, ln, _, st, rec in sorted(parsed, key=lambda r: (r[0], r[1])):
        if rec is None:
            continue
        d = dict(rec)
        ts_cell = M.cells([("ts", d["ts"])])["ts"]
        key = ts_cell + M.plain(d["id"])
        table.setdefault(key, {}).update(M.cells(rec))
    got = families.import_family_per_field(spark, data_dir).collect()
    assert sorted((r.row_key, r.family, r.qualifier, r.value) for r in got) == \
        sorted((k, f, "1", v) for k, c in table.items() for f, v in c.items())
    buckets = {}
    for r in got:
        buckets.setdefault(r.row_key, set()).add(r.bucket)
    assert all(len(b) == 1 for b in buckets.values())
    sizes = [sum(1 for b in buckets.values() if i in b) for i in range(10)]
    assert max(sizes) - min(sizes) <= 1


def test_max_threat_per_city(spark, data_dir):
    t = pq.read_table(f"{data_dir}/flow_lines.parquet").to_pylist()
    table = M.load([(r["file_path"], r["line_no"], r["line"]) for r in t])
    exp = {}
    for c in table.values():
        dst, tl = c.get("dst"), c.get("threat_level")
        if dst is None or tl is None or not re.fullmatch(r"-?[0-9]+", tl):
            continue
        try:
            d = M.loads_obj(dst)
        except ValueError:
            continue
        if not M.is_obj(d) or M.value_kind(dict(d).get("city")) != "string":
            continue
        city = dict(d)["city"]
        m, n = exp.get(city, (None, 0))
        exp[city] = (int(tl) if m is None else max(m, int(tl)), n + 1)
    got = {r.city: (r.max_threat, r.rows) for r in flows.max_threat_per_city(spark, data_dir).collect()}
    assert got == exp


def test_landing_reports(spark, data_dir, parsed):
    import datetime
    exp = {}
    for fp, ln, line, st, rec in parsed:
        if st in ("ok", "blank"):
            continue
        day = re.search(r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", fp)
        col = re.search(r"/dt=[^/]+/([^/]+)/", fp)
        k = (day.group(1) if day else "", col.group(1) if col else "", st)
        exp[k] = exp.get(k, 0) + 1
    got = {(r.day, r.collector, r.reason): r.lines for r in flows.reject_summary(spark, data_dir).collect()}
    assert got == exp
    late = {}
    for fp, ln, line, st, rec in parsed:
        if rec is None:
            continue
        d = dict(rec)
        ts, sensor = d["ts"], d.get("sensor")
        if not M.is_obj(ts) or M.value_kind(sensor) != "string":
            continue
        land = re.search(r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", fp)
        try:
            end = datetime.date.fromisoformat(dict(ts)["end"][:10])
        except ValueError:
            continue
        if not land:
            continue
        days = (datetime.date.fromisoformat(land.group(1)) - end).days
        if days >= 1:
            late[(sensor, days)] = late.get((sensor, days), 0) + 1
    got = {(r.sensor, r.days_late): r.records for r in flows.late_records_by_sensor(spark, data_dir).collect()}
    assert got == late


@pytest.mark.parametrize("path", ["id", "dst.city", "ts.end", "src.port", "cp", "dst", "Geo.lat", "tags"])
def test_extract_field_paths(spark, data_dir, parsed, path):
    from eventlake.operators import records as R
    exp = []
    for fp, ln, _, st, rec in parsed:
        if rec is None:
            continue
        v, ok = rec, True
        for p in path.split("."):
            if not M.is_obj(v) or p not in dict(v):
                ok = False
                break
            v = dict(v)[p]
        exp.append((fp, ln, M.plain(v) if ok and v is not None else None))
    recs = R.valid_records(R.parse_lines(spark.read.parquet(f"{data_dir}/flow_lines.parquet")))
    got = rows_of(R.extract_field(recs, path, ["file_path", "line_no"]), "file_path", "line_no", "value")
    key = lambda r: (r[0], r[1])
    assert sorted(got, key=key) == sorted(exp, key=key)


def test_types_are_only_looked_up_for_brackets_in_strings(spark):
    """Made-up records: arrays and objects alone need no types, strings with a bracket do."""
    texts = ['{"id":1,"ts":2,"a":[1,"x"],"b":{"c":[]},"d":[]}', '{"id":1,"ts":2,"a":"[1]"}', '{"id":1,"ts":2,"a":"q\\"{"}',
             '{"id":1,"ts":2,"a":"\\u005b"}']
    df = spark.createDataFrame(list(enumerate(texts)), "n int, line string")
    parsed = R.with_stored_fields(R.parse_lines(df))
    got = {r.n: (r.typed, r.stored) for r in parsed.selectExpr("n", "_bracket_types IS NOT NULL AS typed", "stored").collect()}
    own = {"id": "1", "ts": "2"}
    assert got == {0: (False, own | {"a": '[1,"x"]', "b": '{"c":[]}'}), 1: (True, own | {"a": '"[1]"'}),
                   2: (True, own | {"a": '"q\\"{"'}), 3: (True, own | {"a": '"["'})}
