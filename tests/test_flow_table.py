"""The keyed flow table and its queries, checked against the plain-Python model on whole tables."""

import re

import pyarrow.parquet as pq
import pytest

import flow_model as M
from eventlake.functions import keys as K
from eventlake.plans import flows


@pytest.fixture(scope="module")
def model(data_dir):
    t = pq.read_table(f"{data_dir}/flow_lines.parquet").to_pylist()
    lines = [(r["file_path"], r["line_no"], r["line"]) for r in t]
    return lines, M.load(lines)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rejects_and_keys(spark, data_dir, model):
    lines, _ = model
    exp_rej, exp_keys = [], []
    for fp, ln, line in lines:
        st, rec = M.classify(line)
        if st not in ("ok", "blank"):
            exp_rej.append((fp, ln, st))
        if rec is not None:
            exp_keys.append((fp, ln, M.time_part(rec), M.row_key(rec)))
    assert rows_of(flows.flow_rejects(spark, data_dir), "file_path", "line_no", "reason") == sorted(exp_rej)
    assert rows_of(flows.assign_row_keys(spark, data_dir),
                   "file_path", "line_no", "time_part", "row_key") == sorted(exp_keys)


def test_loaded_table_matches_model(spark, data_dir, model):
    _, table = model
    exp = sorted((k, M.hash_bucket(k), "value", q, v) for k, c in table.items() for q, v in c.items())
    got = rows_of(flows.load_flow_files(spark, data_dir), "row_key", "bucket", "family", "qualifier", "value")
    assert got == exp


def test_flagship(spark, data_dir, model):
    _, table = model
    exp = []
    for k, c in table.items():
        if not ("202503050900" <= k < "202503201003"):
            continue
        if "proto" in c and c["proto"] != '["HTTP","TCP"]':
            continue
        if "dst" in c and not re.search('"中国"', c["dst"], re.S):
            continue
        exp.append((k, re.sub("x+$", "", k), c.get("dst")))
    got = rows_of(flows.flagship_filtered_range(spark, data_dir), "row_key", "display_key", "value")
    assert got == sorted(exp)


def test_row_filters(spark, data_dir, model):
    _, table = model
    tl = {k: c.get("threat_level") for k, c in table.items()}
    exp = sorted((k, v) for k, v in tl.items() if v is None or v.encode() >= b"7")
    assert rows_of(flows.rows_where_column_compares(spark, data_dir), "row_key", "threat_level") == exp
    exp = sorted((k, c["type"]) for k, c in table.items() if c.get("type") == "cap")
    assert rows_of(flows.cell_equals(spark, data_dir), "row_key", "value") == exp
    exp = sorted((k, c.get("dst")) for k, c in table.items()
                 if c.get("dst") is None or "Velmora" in c["dst"])
    assert rows_of(flows.rows_where_column_matches(spark, data_dir), "row_key", "dst") == exp
    exp = sorted((k, c.get("type"), c.get("threat_level")) for k, c in table.items()
                 if c.get("type") in (None, "dns") or c.get("threat_level") is None
                 or c["threat_level"].encode() >= b"9")
    assert rows_of(flows.any_of_filters(spark, data_dir), "row_key", "type", "threat_level") == exp


def test_cell_filters(spark, data_dir, model):
    _, table = model
    exp = sorted((k, q, v) for k, c in table.items() for q, v in c.items() if v == "12")
    assert rows_of(flows.filter_cells_by_value(spark, data_dir), "row_key", "qualifier", "value") == exp
    exp = sorted((k, q, v) for k, c in table.items() for q, v in c.items()
                 if re.search("Vel.ora", v, re.S))
    assert rows_of(flows.filter_cells_by_regex(spark, data_dir), "row_key", "qualifier", "value") == exp


def test_ranges_and_limits(spark, data_dir, model):
    _, table = model
    exp = sorted((k, M.hash_bucket(k), q, v) for k, c in table.items() if "20250310" <= k < "20250311"
                 for q, v in c.items())
    assert rows_of(flows.range_scan(spark, data_dir), "row_key", "bucket", "qualifier", "value") == exp
    exp = sorted((k, c["url"]) for k, c in table.items() if "20250315" <= k < "20250316" and "url" in c)
    assert rows_of(flows.column_range_hash(spark, data_dir), "row_key", "value") == exp
    keys = sorted(k.encode() for k, c in table.items() if "20250320" <= k < "20250321"
                  and c.get("type") in (None, "cap"))[:100]
    exp = [(i + 1, k.decode()) for i, k in enumerate(keys)]
    assert rows_of(flows.first_n_in_range(spark, data_dir), "pos", "row_key") == exp
    chosen = sorted(k.encode() for k, c in table.items() if "20250310" <= k < "20250311"
                    and (c.get("threat_level") is None or c["threat_level"].encode() > b"3"))[:500]
    exp = sorted((k.decode(), q, v) for k in chosen for q, v in table[k.decode()].items())
    assert rows_of(flows.rows_where_family(spark, data_dir), "row_key", "qualifier", "value") == exp


def test_ordered_merge(spark, data_dir, model):
    _, table = model
    keys = sorted(table, key=lambda k: k.encode())
    exp = [(i + 1, k, M.hash_bucket(k)) for i, k in enumerate(keys)]
    got = sorted((r.pos, r.row_key, r.bucket) for r in flows.ordered_key_merge(spark, data_dir).collect())
    assert got == exp


def test_counts(spark, data_dir, model):
    _, table = model
    r = flows.count_rows_with_column(spark, data_dir).collect()[0]
    assert (r.total_rows, r.with_url) == (len(table), sum("url" in c for c in table.values()))
    exp = {}
    for k, c in table.items():
        if k.startswith("20"):
            exp[(k[:8], c.get("type"))] = exp.get((k[:8], c.get("type")), 0) + 1
    got = {(r.day, r.type): r.rows for r in flows.records_per_day_and_type(spark, data_dir).collect()}
    assert got == exp


def test_hash_bucket_example(spark):
    df = spark.createDataFrame([("201806170900051001xxxxxxxxxxxxx",)], "k string")
    assert df.select(K.hash_bucket("k").alias("b")).collect()[0].b == 4


def test_modulo_table_and_value_filter(spark, data_dir, model):
    lines, _ = model
    table, buckets = {}, {}
    for fp, ln, line in sorted(lines):
        st, rec = M.classify(line)
        if st != "ok" or not re.fullmatch("[0-9]+", M.time_part(rec)):
            continue
        k = M.row_key(rec)
        table.setdefault(k, {}).update(M.cells(rec))
        buckets[k] = int(M.time_part(rec)) % 4
    exp = sorted((k, buckets[k], "value", q, v) for k, c in table.items() for q, v in c.items())
    got = rows_of(flows.load_flow_files_modulo(spark, data_dir), "row_key", "bucket", "family", "qualifier", "value")
    assert got == exp
    exp = sorted((k, re.sub("x+$", "", k), c["dst"]) for k, c in table.items()
                 if "202503050900" <= k < "202503201003" and "dst" in c and re.search('"中国"', c["dst"]))
    assert rows_of(flows.column_range_value_filter(spark, data_dir), "row_key", "display_key", "value") == exp


def test_bulk_load_matches_load_and_sorts_files(spark, data_dir, model):
    _, table = model
    bulk = flows.bulk_load_sorted(spark, data_dir)
    got = rows_of(bulk, "row_key", "bucket", "family", "qualifier", "value")
    assert got == sorted((k, M.hash_bucket(k), "value", q, v) for k, c in table.items() for q, v in c.items())
    from pyspark.sql import functions as F
    per_file = (bulk.select(F.input_file_name().alias("f"), "row_key", "bucket").groupBy("f")
                .agg(F.min("row_key").alias("lo"), F.max("row_key").alias("hi"),
                     F.countDistinct("bucket").alias("nb")).collect())
    assert all(r.nb == 1 for r in per_file)
    by_bucket = {}
    for r in per_file:
        by_bucket.setdefault(r.f.split("bucket=")[1].split("/")[0], []).append((r.lo, r.hi))
    for ranges in by_bucket.values():
        ranges.sort()
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
