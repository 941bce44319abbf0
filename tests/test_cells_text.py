"""Cell-write table, readings and word counts, checked against plain-Python models."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from eventlake.plans import cells, files, text


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def cell_model(data_dir):
    puts = pq.read_table(f"{data_dir}/cell_puts.parquet").to_pylist()
    best = {}
    for p in puts:
        if p["value"] is None:
            continue
        k = (p["row_key"], p["family"], p["qualifier"])
        cand = (p["version"], p["value"].encode())
        if k not in best or cand > best[k]:
            best[k] = cand
    return {k: (v.decode(), ver) for k, (ver, v) in best.items()}


def test_upsert_cells(spark, data_dir, cell_model):
    exp = sorted((*k, v, ver) for k, (v, ver) in cell_model.items())
    got = rows_of(cells.upsert_cells(spark, data_dir), "row_key", "family", "qualifier", "value", "version")
    assert got == exp


def test_cell_lookups(spark, data_dir, cell_model):
    fams = sorted({k[1] for k in cell_model})
    assert rows_of(cells.list_families(spark, data_dir), "family") == [(f,) for f in fams]
    r = cells.family_exists(spark, data_dir).collect()[0]
    assert (r.name, r.exists) == ("GEO", any(f.lower() == "geo" for f in fams))
    exp = sorted((f, q, v, ver) for (k, f, q), (v, ver) in cell_model.items() if k == "10000000000")
    assert rows_of(cells.get_row(spark, data_dir), "family", "qualifier", "value", "version") == exp
    keys = {k for k, _, _ in cell_model}
    wanted = {str(i) for i in range(10000000000, 10000001000)}
    exp = sorted((k, cell_model.get((k, "v", "score"), (None,))[0]) for k in keys & wanted)
    assert rows_of(cells.multi_get_numeric(spark, data_dir), "row_key", "value") == exp
    exp = sorted((k, v, f"{k}:{v}") for (k, f, q), (v, _) in cell_model.items() if (f, q) == ("v", "label"))
    assert rows_of(cells.project_column_lines(spark, data_dir), "row_key", "value", "line") == exp


def _reading(line):
    toks = re.sub(" +$", "", line).split(" ")
    if len(toks) < 2:
        return None
    out = []
    for t in toks[:2]:
        if not re.fullmatch(r"[+-]?[0-9]+", t) or not -2**31 <= int(t) < 2**31:
            return None
        out.append(int(t))
    return None if toks[1] == "999" else tuple(out)


def test_readings(spark, data_dir):
    lines = pq.read_table(f"{data_dir}/reading_lines.parquet").to_pylist()
    kept = [(r["file_path"], r["line_no"], *_reading(r["line"])) for r in lines if _reading(r["line"])]
    assert rows_of(text.clean_readings(spark, data_dir), "file_path", "line_no", "year", "value") == sorted(kept)
    best = {}
    for _, _, y, v in kept:
        best[y] = max(best.get(y, v), v)
    assert rows_of(text.max_reading_per_year(spark, data_dir), "year", "max_value") == sorted(best.items())


def test_word_counts(spark, data_dir):
    vals = [r["value"] for r in pq.read_table(f"{data_dir}/text_log.parquet").to_pylist() if r["value"] is not None]
    exp = Counter(w for v in vals for w in re.split("[ \t\n\r\f]+", v) if w)
    assert dict(rows_of(text.word_count_batch(spark, data_dir), "word", "n")) == dict(exp)


def space_tokens(line):
    body = re.sub(" +$", "", line)
    if line != "" and body == "":
        return []
    return body.split(" ")


def test_heavy_words(spark, data_dir):
    vals = [r["value"] for r in pq.read_table(f"{data_dir}/text_log.parquet").to_pylist() if r["value"] is not None]
    counts = Counter(w for v in vals for w in space_tokens(v.lower()))
    total = sum(counts.values())
    got = dict(rows_of(text.approx_heavy_words(spark, data_dir), "word", "est_n"))
    for w, n in counts.items():
        if n >= 0.005 * total:
            assert w in got
        if n < 0.004 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.0005 * total


def test_pack_small_files(spark, data_dir):
    src = pq.read_table(f"{data_dir}/small_files.parquet").to_pylist()
    exp = sorted(((r["path"].encode(), r["path"], r["content"]) for r in src))
    got = sorted((r.pos, r.path, r.length, bytes(r.content)) for r in files.pack_small_files(spark, data_dir).collect())
    assert got == [(i + 1, p, len(c), c) for i, (_, p, c) in enumerate(exp)]


def test_a_changed_container_is_noticed(spark):
    kept = [("a", b"x"), ("a", b"x"), ("_b", b""), ("c", b"\x00\xff")]

    def packed(rows):
        return spark.createDataFrame(rows, "path string, content binary")

    files.verify_same_files(packed(kept), packed(kept[::-1]))
    files.verify_same_files(packed([]), packed([]))
    for other in (kept[1:], [*kept, kept[2]], [*kept[:3], ("c", b"\x00\xfe")], [*kept[:3], ("d", b"\x00\xff")]):
        with pytest.raises(files.PackMismatch):
            files.verify_same_files(packed(kept), packed(other))
