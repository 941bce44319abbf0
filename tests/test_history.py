"""Change feed and cell history: against plain Python on whole tables, and on small rows built here."""

import re

import pyarrow.parquet as pq

import flow_model as M
from eventlake.operators import history as H
from eventlake.operators import table as T
from eventlake.plans import cells, flows

PUTS = "row_key string, family string, qualifier string, value string, version long"


def days_of(lines):
    return sorted({re.search("dt=([^/]*)/", fp)[1] for fp, _, _ in lines})


def expected_changes(lines):
    """Loads one day more at a time and compares the tables."""
    before, out = {}, []
    for day in days_of(lines):
        table = M.load([x for x in lines if re.search("dt=([^/]*)/", x[0])[1] <= day])
        now = {(k, q): v for k, row in table.items() for q, v in row.items()}
        out += [(day, *c, "update" if c in before else "insert", before.get(c), v)
                for c, v in now.items() if before.get(c) != v]
        before = now
    return out


def test_change_feed_matches_day_by_day_loads(spark, data_dir):
    lines = [(r["file_path"], r["line_no"], r["line"]) for r in pq.read_table(f"{data_dir}/flow_lines.parquet").to_pylist()]
    got = [tuple(r) for r in flows.daily_change_feed(spark, data_dir).select(
        "day", "row_key", "qualifier", "change", "old_value", "new_value").collect()]
    assert sorted(got, key=str) == sorted(expected_changes(lines), key=str)


def test_loading_the_last_day_again_changes_nothing(spark, data_dir, tmp_path):
    lines = spark.read.parquet(f"{data_dir}/flow_lines.parquet")
    first = flows.load_flow_lines(lines, f"{tmp_path}/all", with_changes=True)
    last_day = lines.selectExpr("max(regexp_extract(file_path, 'dt=([^/]*)/', 1))").first()[0]
    again = flows.load_flow_lines(lines.where(lines.file_path.contains(f"dt={last_day}/")), f"{tmp_path}/again",
                                  base_path=first.table_path, with_changes=True)
    assert spark.read.parquet(again.changes_path).count() == 0
    tables = [T.cells_view(T.read_table(spark, x.table_path)).drop("version") for x in (first, again)]
    assert tables[0].exceptAll(tables[1]).count() == 0 == tables[1].exceptAll(tables[0]).count()


def history_of(puts):
    """Periods of each cell in plain Python."""
    latest = {}
    for k, f, q, v, at in puts:
        if v is not None:
            cell = latest.setdefault((k, f, q), {})
            cell[at] = max(cell.get(at, ""), v, key=str.encode)
    out = []
    for cell, versions in latest.items():
        runs = []
        for at in sorted(versions):
            if not runs or runs[-1][0] != versions[at]:
                runs.append((versions[at], at))
        ends = [at for _, at in runs[1:]] + [None]
        out += [(*cell, v, at, end) for (v, at), end in zip(runs, ends, strict=True)]
    return out


def test_history_spreads_a_hot_cell(spark):
    # Cell a is written 400 times and holds most rows, in runs of 1 to 7 equal values; the others are written rarely.
    puts = [("a", "f", "q", "xyz"[i * i // 7 % 3], i) for i in range(400)]
    puts += [("a", "f", "q", "x", 5), ("a", "f", "q", None, 6)]
    puts += [(f"b{i % 40}", "f", "q", str(i % 3), i // 2) for i in range(120)] + [("c", "f", "q", "", 1)]
    df = spark.createDataFrame(puts, PUTS)
    expected = sorted(history_of(puts), key=str)
    assert sorted(map(tuple, H.value_periods(df, 4).collect()), key=str) == expected
    assert sorted(map(tuple, H.value_periods(df, 1).collect()), key=str) == expected  # no cell counts as hot
    assert H.value_periods(df.limit(0), 4).count() == 0


def test_open_periods_are_the_current_cells(spark, data_dir):
    history = cells.cell_history(spark, data_dir)
    now = history.where("valid_to IS NULL").select("row_key", "family", "qualifier", "value")
    table = cells.upsert_cells(spark, data_dir).select(*now.columns)
    assert now.exceptAll(table).count() == 0 == table.exceptAll(now).count()


def test_keys_written_once_are_inserted_without_a_comparison(spark, data_root, tmp_path, monkeypatch):
    compared, compare = [], flows.daily_changes
    monkeypatch.setattr(flows, "daily_changes", lambda writes, base: compared.append(writes) or compare(writes, base))
    lines = spark.createDataFrame([(f"/t/dt={d}/c/f", i, f'{{"id":{i},"ts":1,"a":{d}}}') for d, ids in ((1, (1, 2)), (2, (2, 3)))
                                   for i in ids], "file_path string, line_no long, line string")
    loaded = flows.load_flow_lines(lines, f"{tmp_path}/t", with_changes=True)
    assert [r.row_key for r in compared[0].select("row_key").distinct().collect()] == ["31" + "2".ljust(17, "x")]
    changes = spark.read.parquet(loaded.changes_path).where("qualifier = 'a'").selectExpr(
        "day", "substr(row_key, 3, 1)", "change", "old_value", "new_value")
    assert sorted(map(tuple, changes.collect())) == [
        ("1", "1", "insert", None, "1"), ("1", "2", "insert", None, "1"), ("2", "2", "update", "1", "2"), ("2", "3", "insert", None, "2")]
