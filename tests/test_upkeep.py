"""Load audit, export and address index of the flow table: whole tables against plain Python, and odd rows."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

import flow_model as M
from eventlake import session
from eventlake.operators import table as T
from eventlake.plans import flows, upkeep

LINES = "file_path string, line_no long, line string"


@pytest.fixture(scope="module")
def lines(data_dir):
    return [(r["file_path"], r["line_no"], r["line"]) for r in pq.read_table(f"{data_dir}/flow_lines.parquet").to_pylist()]


def loaded_rows(spark, tmp_path, records):
    df = spark.createDataFrame([("/dt=2025-03-01/f", i, r if isinstance(r, str) else json.dumps(r, ensure_ascii=False))
                                for i, r in enumerate(records)], LINES)
    return T.read_table(spark, flows.load_flow_lines(df, f"{tmp_path}/t").table_path)


def record(i, **fields):
    return {"id": i, "ts": {"end": "2025-03-01 00:00:00"}} | fields


def test_every_line_is_accounted_for(spark, data_dir, lines):
    counts, last = {}, {}
    for path, number, line in sorted(lines):
        status, rec = M.classify(line)
        kind = status if status in ("ok", "blank") else "rejected"
        counts.setdefault(path, Counter())[kind] += 1
        if status == "ok":
            last[M.row_key(rec)] = path
    current = Counter(last.values())
    expected = sorted((p, sum(c.values()), c["blank"], c["rejected"], c["ok"] - current[p], current[p])
                      for p, c in counts.items())
    assert sorted(tuple(r) for r in upkeep.load_audit(spark, data_dir).collect()) == expected


def test_audit_notices_a_lost_row(spark, tmp_path):
    rows = loaded_rows(spark, tmp_path, [record(1), record(2), record(1)])
    audit = spark.createDataFrame([("f", 2), ("g", 0)], "file_path string, current long")
    upkeep.check_load(audit, rows)
    upkeep.check_load(audit.limit(0), rows.limit(0))
    with pytest.raises(upkeep.TableMismatch):
        upkeep.check_load(audit, rows.limit(1))


def exported_line(cells):
    """One object in byte order of the names, JSON cells as they are and all others as strings."""
    def value(v):
        is_json = v[:1] in ("[", "{") or v[:1] == '"' and ("[" in v or "{" in v)
        return v if is_json else M.quote(v)
    return "{" + ",".join(f"{M.quote(k)}:{value(v)}" for k, v in sorted(cells.items(), key=lambda c: c[0].encode())) + "}"


def test_export_of_whole_tables(spark, data_dir, lines):
    expected = {key: exported_line(cells) for key, cells in M.load(lines).items()}
    assert {r.row_key: r.json for r in upkeep.export_flow_table(spark, data_dir).collect()} == expected


def test_odd_cells_load_back(spark, tmp_path):
    texts = ['"', '"quoted"', '"with [bracket', "tab\tline\nfeed\rend ", "\\", "\x01\x7f", "😀 é ", "", " ", "[]", "{}", "5", "true", "a [b] \"c\""]
    records = [record(i, note=t, **{"Ключ \"x\"": t, "URL": 1.50, "url": [t, {"k": None}], "b": True}) for i, t in enumerate(texts)]
    records += [{"id": "x{", "ts": 1740787200}, {"id": True, "ts": "[1"}, {"id": "", "ts": {"end": ""}}]
    rows = loaded_rows(spark, tmp_path, records)
    assert rows.count() == len(records)
    exported = upkeep.export_rows(rows, f"{tmp_path}/export")
    cells = {r.row_key: r.cells["value"] for r in rows.select("row_key", "cells").collect()}
    assert {r.row_key: r.json for r in exported.collect()} == {k: exported_line(c) for k, c in cells.items()}


def test_export_reports_a_row_that_no_line_gives_back(spark, tmp_path):
    rows = loaded_rows(spark, tmp_path, [record(1), {"id": 2, "ts": []}])
    with pytest.raises(upkeep.TableMismatch):
        upkeep.export_rows(rows, f"{tmp_path}/export")


def addresses(cells):
    def text(v):
        return v if isinstance(v, str) and not isinstance(v, M.Num) else None

    def parsed(name):
        return M.loads_obj(cells[name]) if cells.get(name, "")[:1] in ("{", "[") else None

    found = {(text(dict(parsed(role)).get("ip")), role) for role in ("src", "dst") if M.is_obj(parsed(role))}
    hops = parsed("cp")
    if isinstance(hops, list) and not M.is_obj(hops):
        found |= {(text(dict(hop).get("ip")), "cp") for hop in hops if M.is_obj(hop)}
    return {f for f in found if f[0] is not None}


def test_index_of_whole_tables(spark, data_dir, lines):
    expected = sorted((ip, role, key) for key, cells in M.load(lines).items() for ip, role in addresses(cells))
    assert sorted(tuple(r) for r in upkeep.ip_index(spark, data_dir).collect()) == expected


def test_index_of_odd_cells(spark, tmp_path):
    rows = loaded_rows(spark, tmp_path, [
        record(1, src={"ip": "a"}, dst={"ip": "a"}, cp=[{"ip": "b"}, {"ip": "b"}, {"ip": 5}, {"ip": None}, "c", ["d"], None, {}]),
        record(2, src={"ip": 5}, dst=[{"ip": "a"}], cp={"ip": "b"}), record(3, src="{\"ip\":\"a\"}", dst={}, cp=[]),
        record(4, src={"ip": ""}), record(5, src={"ip": "old"}), record(5, src={"ip": "new"}), record(6)])
    got = sorted((r.ip, r.role, r.row_key[14]) for r in upkeep.recorded_addresses(rows).collect())
    assert got == [("", "src", "4"), ("a", "dst", "1"), ("a", "src", "1"), ("b", "cp", "1"), ("new", "src", "5")]


def test_lookup_reads_few_files_and_a_hot_address_has_many(spark, tmp_path):
    # A third of all records touch one address; the others have one each.
    rows = loaded_rows(spark, tmp_path, [record(i, src={"ip": "hot" if i % 3 == 0 else f"10.0.0.{i}"}) for i in range(1200)])
    upkeep.write_address_index(rows, f"{tmp_path}/index", 12)
    index = spark.read.parquet(f"{tmp_path}/index").selectExpr("ip", "_metadata.file_name AS file")
    files = {}
    for r in index.collect():
        files.setdefault(r.ip, set()).add(r.file)
    assert len(files["hot"]) >= 3
    assert all(len(f) == 1 for ip, f in files.items() if ip != "hot")


def test_ranges_follow_the_text_and_not_the_compressed_files(spark, tmp_path, monkeypatch):
    # 1,200 short records lie in one small file, but are much more than a task may sort here.
    monkeypatch.setattr(session, "SORTED_BYTES", 1500)
    records = [(f"/dt=2025-03-01/f{i}", i, json.dumps(record(i, src={"ip": f"10.0.0.{i}"}))) for i in range(1200)]
    spark.createDataFrame(records, LINES).coalesce(1).write.parquet(f"{tmp_path}/lines")
    loaded = flows.load_flow_lines(spark.read.parquet(f"{tmp_path}/lines"), f"{tmp_path}/t")
    rows = T.read_table(spark, loaded.table_path)
    upkeep.write_address_index(rows, f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    for table in (rows, index):
        sizes = [r["count"] for r in table.groupBy("_metadata.file_path").count().collect()]
        assert sum(sizes) == 1200 and max(sizes) <= 60
