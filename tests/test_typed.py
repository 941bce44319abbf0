"""The typed flow table: each text form of a field, and whole tables against plain Python."""

import json
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

import flow_model as M
from eventlake.operators import table as T
from eventlake.plans import flows, typed


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def typed_record(spark, tmp_path, record):
    line = record if isinstance(record, str) else json.dumps({"id": 1, "ts": {"end": "2025-03-01 00:00:00"}} | record)
    df = spark.createDataFrame([("/dt=2025-03-01/f", 1, line)], "file_path string, line_no long, line string")
    loaded = flows.load_flow_lines(df, f"{tmp_path}/t")
    row = typed.typed_rows(T.read_table(spark, loaded.table_path)).selectExpr(
        "*", "unix_seconds(start_time) AS s", "unix_seconds(end_time) AS e").first().asDict()
    return row | {"start_time": row["s"], "end_time": row["e"]}


END = int(utc("2025-03-01 00:00:00").timestamp())


@pytest.mark.parametrize("record,expected", [
    ({"ts": {"start": "2024-02-29 23:59:59", "end": "2025-03-01 00:00:00"}},
     {"start_time": int(utc("2024-02-29 23:59:59").timestamp()), "end_time": END}),
    ({"ts": {"start": "2025-02-29 00:00:00", "end": "2025-03-01"}}, {"start_time": None, "end_time": None}),
    ({"ts": {"start": 5, "end": "2025-03-01 24:00:00"}}, {"start_time": None, "end_time": None}),
    ({"ts": 1740787200}, {"start_time": None, "end_time": END}),
    ({"ts": "1740787200"}, {"end_time": END}),
    ({"ts": "2025-03-01 00:00:00"}, {"end_time": END}),
    ({"ts": 17407872000}, {"end_time": None}),
    ({"ts": 1.5}, {"end_time": None}),
    ({"type": " CAP ", "url": "http://h/a[1]?q={\"x\"}", "sensor": "[]"},
     {"type": " CAP ", "url": "http://h/a[1]?q={\"x\"}", "sensor": "[]"}),
    ({"type": 5, "url": ["u"], "sensor": {"a": 1}}, {"type": "5", "url": None, "sensor": None}),
    ({"type": "", "url": None}, {"type": "", "url": None}),
    ({"proto": ["TCP", "HTTP", "TCP"]}, {"proto": ["TCP", "HTTP", "TCP"]}),
    ({"proto": ["TCP", 1]}, {"proto": None}),
    ({"proto": ["TCP", None]}, {"proto": None}),
    ({"proto": "[]"}, {"proto": None}),
    ({"proto": []}, {"proto": None}),
    ({"proto": "TCP"}, {"proto": None}),
    ({"threat_level": "-7", "bytes": 9223372036854775807}, {"threat_level": -7, "bytes": 9223372036854775807}),
    ({"threat_level": 2147483648, "bytes": "+5"}, {"threat_level": None, "bytes": None}),
    ({"threat_level": 1.0, "bytes": " 5"}, {"threat_level": None, "bytes": None}),
    ({"src": {"ip": "1.2.3.4", "port": "443"}, "dst": {"ip": 5, "country": "NO ", "city": "Ås"}},
     {"src_ip": "1.2.3.4", "src_port": 443, "dst_ip": None, "dst_country": "NO ", "dst_city": "Ås"}),
    ({"src": {"port": 443.0}, "dst": {"city": None}}, {"src_port": None, "dst_city": None}),
    ({"src": "1.2.3.4", "dst": [{"ip": "1"}]}, {"src_ip": None, "src_port": None, "dst_ip": None}),
])
def test_forms_of_a_field(spark, tmp_path, record, expected):
    row = typed_record(spark, tmp_path, record)
    assert {k: row[k] for k in expected} == expected


def test_whole_table(spark, data_dir):
    lines = [(r["file_path"], r["line_no"], r["line"]) for r in pq.read_table(f"{data_dir}/flow_lines.parquet").to_pylist()]
    table = M.load(lines)
    got = {r["row_key"]: r for r in typed.typed_flow_table(spark, data_dir).collect()}
    assert got.keys() == table.keys()
    for key, row in table.items():
        dst = M.loads_obj(row["dst"]) if row.get("dst", "")[:1] == "{" else None
        city = dict(dst).get("city") if dst else None
        assert got[key]["dst_city"] == (city if isinstance(city, str) and not isinstance(city, M.Num) else None)
        number = row.get("bytes", "")
        assert got[key]["bytes"] == (int(number) if number.lstrip("-").isdigit() else None)


def test_hosts(spark, data_dir):
    urls = {"HTTP://User@Host.Example:80/a://b": "user@host.example:80", "x://É.com?q": "É.com", "http:///a": None,
            "no-scheme.example/a": None, None: None, "a\nb://c#d": "c"}
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.host for r in df.withColumn("host", typed.url_host(df.url)).collect()} == urls
    rows = typed.typed_flow_table(spark, data_dir).select("url", "sensor", "threat_level").collect()
    seen = {}
    for r in rows:
        if r.url and "://" in r.url:
            host = r.url.split("://", 1)[1]
            for end in "/?#":
                host = host.split(end)[0]
            if host:
                host = "".join(c.lower() if c.isascii() else c for c in host)
                seen.setdefault(host, []).append((r.sensor, r.threat_level))
    expected = {h: (len(s), len({x for x, _ in s} - {None}), max((t for _, t in s if t is not None), default=None))
                for h, s in seen.items()}
    assert {r.host: (r.records, r.sensors, r.max_threat) for r in typed.host_sightings(spark, data_dir).collect()} == expected


def test_nested_cells_are_parsed_once(spark, data_dir):
    rows = typed.typed_rows(flows.flow_table(spark, data_dir), columns=["start_time", "end_time", "src_ip", "dst_city"])
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") + plan.count("parse_json") == 3  # ts, src and dst
