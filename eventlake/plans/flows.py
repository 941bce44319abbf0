"""Loading flow records into the keyed table, and the standard queries over it.

The loader is one Spark job per table::

    lines -> parse and validate -> row keys -> of repeated keys: cells -> merge per cell (last line wins)
          -> rows -> salt bucket -> Parquet partitioned by bucket, sorted by row_key

Rejected lines go to a ``rejects`` table beside the keyed table. Re-running on the same files writes the
same table: the merge order is (file_path, line_no), never the order in which Spark read the lines.

Functions taking ``(spark, data_dir)`` run a job on the ``flow_lines`` table of that folder with the
parameters of the standard report they implement.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions import filters as FL
from ..functions import jsontext as J
from ..functions import keys as K
from ..operators import query as Q
from ..operators import records as R
from ..operators import table as T
from ..operators.history import daily_changes
from ..operators.positions import round_robin
from ..session import new_work_path, partitions_for
from ..sources.tables import files_version, read_table, table_path

LINE_KEYS = ["file_path", "line_no"]
# Landing files are named /landing/flows/dt=<yyyy-MM-dd>/<collector>/<file>.
LANDING_DAY = r"dt=([^/]*)/"
DEFAULT_FAMILY = "value"
HASH_BUCKETS = 10
MODULO_BUCKETS = 4
# Cells the standard queries test or project; the loader also stores them as top-level columns.
HOT_CELLS = [(DEFAULT_FAMILY, q) for q in ("type", "threat_level", "dst", "proto", "url")]


def spread_for_parse(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spread lines over all cores when the scan yields fewer tasks than the cluster has slots.

    JSON parsing is CPU-bound. Many input files already give many tasks and this is a no-op; a few big
    row groups would otherwise parse on a few cores only. Lines are hashed on their key columns, which
    needs no sort and sends every retry of a task the same rows.
    """
    slots = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= slots:
        return lines
    keys = [k for k in (keys or LINE_KEYS) if k in lines.columns] or lines.columns
    return lines.repartition(slots, *keys)


@dataclass
class LoadResult:
    table_path: str
    rejects_path: str
    changes_path: str | None = None


def salt_function(salt: str):
    if salt == "hash":
        return lambda key: K.hash_bucket(key, HASH_BUCKETS)
    if salt == "modulo":
        return None
    raise ValueError(f"unknown salt {salt!r}; use 'hash' or 'modulo'")


def keyed_lines(lines: DataFrame, salt: str = "hash") -> DataFrame:
    """What a load needs of every line: its position, ``status``, ``row_key`` and ``stored`` cells.

    With the modulo salt there is a ``bucket`` too, and a record whose time part is not all ASCII digits
    cannot be salted: its status is ``bad_time``.
    """
    salt_function(salt)
    parsed = R.with_stored_fields(R.parse_lines(spread_for_parse(lines)))
    if salt == "modulo":
        return R.salt_by_time(parsed, MODULO_BUCKETS).select(*LINE_KEYS, "status", "row_key", "stored", "bucket")
    return parsed.select(*LINE_KEYS, "status", "row_key", "stored")


def record_writes(records: DataFrame, family: str = DEFAULT_FAMILY, carry: list[str] | None = None) -> DataFrame:
    """The cells that records write, each with its source line, also as ``version``: later lines win."""
    return (R.record_cells(records, ["row_key", *LINE_KEYS, *(carry or [])])
            .withColumn("family", F.lit(family)).withColumn("version", F.struct(*LINE_KEYS)))


def merged_rows(records: DataFrame, family: str = DEFAULT_FAMILY, salt: str = "hash",
                base: DataFrame | None = None, ranges: int | None = None) -> DataFrame:
    """Rows of the keyed table from keyed records: cells merged, the last line winning.

    With ``base`` (a stored flow table), its cells take part in the merge with the lines they came
    from, so loading new files onto a table gives the table of all files loaded together. ``ranges`` is the
    number of key ranges that the rows are dealt into.
    """
    if salt == "hash":  # once for each record, not for each cell
        records = records.withColumn("bucket", salt_function(salt)(F.col("row_key")))
    cells = record_writes(records, family, ["bucket"])
    if base is not None:
        cells = T.cells_view(base).select("row_key", "family", "qualifier", "value", "version",
                                          "bucket").unionByName(cells, allowMissingColumns=True)
    # Each cell keeps the line it came from as its version, so later loads merge by the same rule.
    merged = T.merge_cells(cells, F.col("version"), keep_version=F.col("version"), carry=["bucket"])
    # A modulo bucket comes from each record's time part, so cells of one key may differ in it.
    return T.assemble_rows(merged, with_versions=True, carry=["bucket"], ranges=ranges, bucket_by_key=salt == "hash")


def table_rows(records: DataFrame, take, family: str, salt: str, base: DataFrame | None, ranges: int) -> DataFrame:
    """:func:`merged_rows` of keyed records with their ``bucket``, in the order of the table.

    ``take`` comes from :func:`table.key_splitter`. Only cells of repeated keys are merged one by one. Rows are dealt
    into ranges and sorted before their maps of versions are built, which are much larger than the records.
    """
    rows = take(records, True).select("bucket", "row_key", "stored", F.struct(*LINE_KEYS).alias("line")).unionByName(
        merged_rows(take(records, False), family, salt, base and take(base, False)), allowMissingColumns=True)
    if base is not None:
        rows = rows.unionByName(take(base, True).select("bucket", "row_key", "cells", "versions"), allowMissingColumns=True)
    rows = rows.repartitionByRange(ranges, "bucket", "row_key").sortWithinPartitions("bucket", "row_key")
    versions = F.transform_values("stored", lambda _, value: F.col("line"))
    return rows.select("bucket", "row_key", *[
        F.when(F.col("stored").isNull(), F.col(name)).otherwise(F.create_map(F.lit(family), own)).alias(name)
        for name, own in (("cells", F.col("stored")), ("versions", versions))])


def text_size(cells: str) -> Column:
    """Bytes of text in a column of cells, summed over all rows."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(cells))), F.lit(0)).alias("text")


def table_changes(records: DataFrame, take, family: str, base: DataFrame | None) -> DataFrame:
    """What the lines of each landing day change in the table. All cells of a key that is written once are new."""
    day = F.regexp_extract("file_path", LANDING_DAY, 1)
    new = record_writes(take(records, True), family).select(
        day.alias("day"), "row_key", "family", "qualifier", F.lit("insert").alias("change"),
        F.lit(None).cast("string").alias("old_value"), F.col("value").alias("new_value"))
    return new.unionByName(daily_changes(record_writes(take(records, False), family).withColumn("day", day),
                                         base and T.cells_view(take(base, False)).drop("bucket")))


def load_flow_lines(lines: DataFrame, out_path: str, salt: str = "hash",
                    family: str = DEFAULT_FAMILY, strict: bool = False,
                    range_partitions: int | None = None, base_path: str | None = None,
                    with_changes: bool = False) -> LoadResult:
    """Load flow lines into a keyed table at ``out_path/table``; rejects go to ``out_path/rejects``.

    Each line is parsed once: the parsed lines are written to the shared folder. ``strict`` stops at a rejected
    line before anything is written to ``out_path``. Every file of the table holds one key range, in
    ``range_partitions`` ranges (by default as many as the input has partitions, or more if a task could not sort
    its share of the cells in memory). With ``base_path``
    (a table written by an earlier load with the same salt), the new lines are merged onto it and the
    result goes to the new location; the base table is left as it is. ``with_changes`` also writes what the
    lines of each landing day change in the table, to ``out_path/changes``.
    """
    if base_path is not None and base_path.rstrip("/") == f"{out_path}/table":
        raise ValueError("write the merged table to a new location, not over the one being read")
    result = LoadResult(f"{out_path}/table", f"{out_path}/rejects")
    base = T.read_table(lines.sparkSession, base_path) if base_path is not None else None
    parsed = keyed_lines(lines, salt)
    if salt == "hash":
        parsed = parsed.withColumn("bucket", salt_function(salt)(F.col("row_key")))
    staged, stored = new_work_path(lines.sparkSession, "keyed-lines"), Observation()
    parsed.observe(stored, text_size("stored")).write.option("compression", "zstd").parquet(staged)
    parsed = lines.sparkSession.read.parquet(staged)
    if strict:
        R.check_strict(parsed, LINE_KEYS)
    R.rejects(parsed, LINE_KEYS).write.mode("errorifexists").parquet(result.rejects_path)
    records = R.valid_records(parsed)
    take = T.key_splitter(*[df for df in (records, base) if df is not None])
    if with_changes:
        result.changes_path = f"{out_path}/changes"
        table_changes(records, take, family, base).write.parquet(result.changes_path)
    if range_partitions is None:
        text = stored.get["text"] + (base.agg(text_size("cells")).first()[0] if base is not None else 0)
        range_partitions = partitions_for(lines, text)
    rows = table_rows(records, take, family, salt, base, range_partitions)
    T.write_table(T.with_hot_cells(rows, [(family, q) for _, q in HOT_CELLS]), result.table_path, in_order=True)
    return result


def load_flow_path(spark: SparkSession, src: str, out_path: str, salt: str = "hash",
                   family: str = DEFAULT_FAMILY, strict: bool = False) -> LoadResult:
    """Load every JSON-lines file below ``src`` (recursively) into a keyed table at ``out_path``."""
    from ..sources.files import read_lines
    return load_flow_lines(read_lines(spark, src, recursive=True), out_path, salt, family, strict)


_BUILT: dict[tuple, str] = {}


def flow_table(spark: SparkSession, data_dir: str, salt: str = "hash") -> DataFrame:
    """The keyed table loaded from ``data_dir``'s flow lines, built again whenever their files change."""
    key = (spark.sparkContext.applicationId, files_version(spark, table_path(data_dir, "flow_lines")), salt)
    if key not in _BUILT:
        out = new_work_path(spark, f"flows-{salt}")
        load_flow_lines(read_table(spark, data_dir, "flow_lines"), out, salt=salt)
        _BUILT[key] = f"{out}/table"
    return T.read_table(spark, _BUILT[key])


def _cells_out(rows: DataFrame) -> DataFrame:
    return T.cells_view(rows).select(*T.CELL_COLUMNS)


# Record-level jobs ------------------------------------------------------------------------------


def flow_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report: one row per rejected flow line with the first failing reason."""
    parsed = R.parse_lines(spread_for_parse(read_table(spark, data_dir, "flow_lines")))
    return R.rejects(parsed, LINE_KEYS)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.valid_records(R.parse_lines(spread_for_parse(read_table(spark, data_dir, "flow_lines"))))


def flow_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid record unpivoted into its stored cells, with the loader's text encoding."""
    return R.record_cells(_records(spark, data_dir), LINE_KEYS)


def assign_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time part and row key of every valid record."""
    return _records(spark, data_dir).select(*LINE_KEYS, "time_part", "row_key")


def fields_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level field of every valid record as JSON text, for inspection."""
    return R.fields_as_json(_records(spark, data_dir), LINE_KEYS)


def extract_nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The destination city (``dst.city``) of every valid record; NULL where the path is missing."""
    recs = _records(spark, data_dir)
    return J.compute_once(recs, city=R.nested_text(recs, "dst", "city")) \
        .select(*LINE_KEYS, F.col("id_text").alias("id"), "city")


def _distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir).select("row_key").distinct()


def bucket_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash salt (10 buckets) of every distinct row key."""
    return _distinct_keys(spark, data_dir).withColumn("bucket", K.hash_bucket("row_key", HASH_BUCKETS))


def bucket_by_modulo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modulo salt (4 buckets) of every distinct row key whose time part is all digits."""
    recs = _records(spark, data_dir).select("row_key", "time_part").distinct()
    return (recs.withColumn("bucket", K.modulo_bucket("time_part", MODULO_BUCKETS))
            .filter(F.col("bucket").isNotNull()).select("row_key", "bucket").distinct())


def bucket_round_robin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct row keys spread over 10 buckets, sizes differing by at most one."""
    partitions = partitions_for(read_table(spark, data_dir, "flow_lines"))
    return round_robin(_distinct_keys(spark, data_dir), "row_key", HASH_BUCKETS, partitions=partitions) \
        .select("row_key", "bucket")


def unsalt_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salted binary keys (bucket byte + key) split back into bucket, key and display key."""
    salted = bucket_by_hash(spark, data_dir).select(
        K.salted_key("bucket", "row_key").alias("salted_key"))
    return salted.select("salted_key", K.salt_prefix("salted_key").alias("bucket"),
                         K.unsalted_key("salted_key").alias("row_key"),
                         K.display_key(K.unsalted_key("salted_key")).alias("display_key"))


def bucket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys per bucket and share of all keys under the hash and the modulo salt, to choose a salt."""
    keys = _records(spark, data_dir).select("row_key", "time_part").distinct()
    salted = keys.select(
        "row_key",
        F.explode(F.array(
            F.struct(F.lit("hash").alias("salt"), K.hash_bucket("row_key", HASH_BUCKETS).alias("bucket")),
            F.struct(F.lit("modulo").alias("salt"),
                     K.modulo_bucket("time_part", MODULO_BUCKETS).alias("bucket")))).alias("s"))
    placed = salted.select("row_key", "s.salt", "s.bucket").filter(F.col("bucket").isNotNull()) \
        .distinct()
    per_bucket = placed.groupBy("salt", "bucket").agg(F.count(F.lit(1)).alias("keys"))
    from pyspark.sql import Window
    # One row per (salt, bucket): at most 14 rows, so the window over each salt is tiny.
    total = F.sum("keys").over(Window.partitionBy("salt"))
    return per_bucket.select("salt", "bucket", "keys", (F.col("keys") / total).alias("share"))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys written by two or more valid lines, with the number of distinct line texts."""
    recs = _records(spark, data_dir).select("row_key", F.sha2(F.col("line"), 256).alias("h"))
    return (recs.groupBy("row_key")
            .agg(F.count(F.lit(1)).alias("writes"), F.countDistinct("h").alias("variants"))
            .filter(F.col("writes") >= 2))


def approx_distinct_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct row keys (HyperLogLog++, about 0.5% standard error)."""
    return _records(spark, data_dir).agg(
        F.approx_count_distinct("row_key", 0.005).cast("double").alias("approx_keys"))


def count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per destination city, keyed by the JSON text of ``dst.city``.

    Written as gzip-compressed ``key<TAB>count`` lines with the rejected lines beside them; the
    result is read back from the written text.
    """
    from ..operators import sinks
    from ..operators.aggregate import count_by_path
    counts, rejects = count_by_path(spread_for_parse(read_table(spark, data_dir, "flow_lines")),
                                    "dst", "city")
    out = new_work_path(spark, "city-counts")
    rejects.write.parquet(f"{out}/rejects")
    sinks.write_tsv(counts, "key", "n", f"{out}/counts", gzip=True)
    back = sinks.read_tsv(spark, f"{out}/counts")
    return back.select("key", F.col("value").cast("bigint").alias("n"))


# Loaders ----------------------------------------------------------------------------------------


def load_flow_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flow lines into the hash-salted keyed table and read its cells back."""
    return _cells_out(flow_table(spark, data_dir, "hash"))


def load_flow_files_modulo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flow lines into a table salted by time modulo 4 and read its cells back."""
    return _cells_out(flow_table(spark, data_dir, "modulo"))


def bulk_load_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load: range-partitioned, key-sorted table files in one job, read back."""
    out = new_work_path(spark, "flows-bulk")
    res = load_flow_lines(read_table(spark, data_dir, "flow_lines"), out)
    return _cells_out(T.read_table(spark, res.table_path))


def daily_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells that each landing day inserts or updates in the flow table, for systems that follow it.

    Leaves the table loaded with all days.
    """
    loaded = load_flow_lines(read_table(spark, data_dir, "flow_lines"), new_work_path(spark, "flows-daily"),
                             with_changes=True)
    return spark.read.parquet(loaded.changes_path).drop("family")


# Queries on the loaded table --------------------------------------------------------------------

FLAGSHIP_START = "202503050900"
FLAGSHIP_STOP = "202503201003"


def flagship_query(rows: DataFrame, family: str = DEFAULT_FAMILY, column: str = "dst",
                   start: str = FLAGSHIP_START, stop: str = FLAGSHIP_STOP,
                   filters: list | None = None, limit: int | None = None) -> DataFrame:
    """In a key range, the ``column`` of rows passing all ``filters`` (missing cells pass)."""
    if filters is None:
        filters = [FL.column_compare(family, "proto", "=", '["HTTP","TCP"]', rows=rows),
                   FL.column_regex(family, "dst", '"中国"', rows=rows)]
    return Q.column_where(rows, family, column, start, stop, FL.all_of(*filters), limit)


def flagship_filtered_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample query: destinations of rows in a time range whose proto and dst pass both tests."""
    return flagship_query(flow_table(spark, data_dir))


def range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every row keyed on 10 March 2025, from all buckets."""
    rows = Q.range_scan(flow_table(spark, data_dir), "20250310", "20250311")
    return T.cells_view(rows).select("row_key", "bucket", "qualifier", "value")


def column_range_value_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dst`` over a key range of the modulo-salted table, values containing ``"中国"``."""
    return Q.column_where(flow_table(spark, data_dir, "modulo"), DEFAULT_FAMILY, "dst",
                          FLAGSHIP_START, FLAGSHIP_STOP,
                          value_test=FL.value_regex("=", '"中国"'))


def column_range_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """``url`` of rows keyed on 15 March 2025 in the hash-salted table, padding kept."""
    out = Q.column_where(flow_table(spark, data_dir), DEFAULT_FAMILY, "url", "20250315", "20250316",
                         require_cell=True)
    return out.select("row_key", "value")


def rows_where_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cells of the first 500 rows of 10 March 2025 whose threat_level is above ``3`` as text."""
    rows = flow_table(spark, data_dir)
    test = FL.column_compare(DEFAULT_FAMILY, "threat_level", ">", "3", rows=rows)
    return Q.rows_where(rows, DEFAULT_FAMILY, "20250310", "20250311", test, 500)


def first_n_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 row keys of 20 March 2025 whose ``type`` is exactly ``cap`` (missing passes)."""
    table = flow_table(spark, data_dir)
    rows = Q.range_scan(table, "20250320", "20250321") \
        .filter(FL.column_compare(DEFAULT_FAMILY, "type", "=", "cap", rows=table))
    return Q.first_n_positions(rows.select("row_key"), 100)


def ordered_key_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table as one sequence in key order across buckets, numbered from 1."""
    return Q.ordered_rows(flow_table(spark, data_dir)).select("pos", "row_key", "bucket")


def filter_cells_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of any column whose value is exactly ``12``."""
    kept = FL.filter_cells(flow_table(spark, data_dir), FL.value_compare("=", "12"))
    return T.cells_view(kept).select("row_key", "qualifier", "value")


def filter_cells_by_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose value contains a match of ``Vel.ora``."""
    kept = FL.filter_cells(flow_table(spark, data_dir), FL.value_regex("=", "Vel.ora"))
    return T.cells_view(kept).select("row_key", "qualifier", "value")


def rows_where_column_compares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose threat_level is at least ``7`` as text, or that have none."""
    table = flow_table(spark, data_dir)
    rows = table.filter(FL.column_compare(DEFAULT_FAMILY, "threat_level", ">=", "7", rows=table))
    return rows.select("row_key", T.cell(DEFAULT_FAMILY, "threat_level", table).alias("threat_level"))


def cell_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the ``type`` cell of rows whose type is exactly ``cap``."""
    table = flow_table(spark, data_dir)
    rows = table.filter(FL.cell_equals(DEFAULT_FAMILY, "type", "cap", rows=table))
    return rows.select("row_key", T.cell(DEFAULT_FAMILY, "type", table).alias("value"))


def rows_where_column_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose dst contains ``Velmora``, or that have no dst."""
    table = flow_table(spark, data_dir)
    rows = table.filter(FL.column_regex(DEFAULT_FAMILY, "dst", "Velmora", rows=table))
    return rows.select("row_key", T.cell(DEFAULT_FAMILY, "dst", table).alias("dst"))


def any_of_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with type ``dns`` or threat_level at least ``9`` as text, missing cells passing."""
    table = flow_table(spark, data_dir)
    test = FL.any_of(FL.column_compare(DEFAULT_FAMILY, "type", "=", "dns", rows=table),
                     FL.column_compare(DEFAULT_FAMILY, "threat_level", ">=", "9", rows=table))
    return table.filter(test).select(
        "row_key", T.cell(DEFAULT_FAMILY, "type", table).alias("type"),
        T.cell(DEFAULT_FAMILY, "threat_level", table).alias("threat_level"))


def count_rows_with_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows and number of rows with a ``url`` cell."""
    rows = flow_table(spark, data_dir)
    return rows.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count(T.cell(DEFAULT_FAMILY, "url", rows)).alias("with_url"))


def records_per_day_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per key day (yyyyMMdd) and record type, for dated keys."""
    table = flow_table(spark, data_dir)
    rows = table.filter(F.col("row_key").startswith("20"))
    return (rows.select(F.substring("row_key", 1, 8).alias("day"),
                        T.cell(DEFAULT_FAMILY, "type", table).alias("type"))
            .groupBy("day", "type").agg(F.count(F.lit(1)).alias("rows")))


def max_threat_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest threat level and number of counted rows per destination city.

    Levels beyond the range of an INT count as rows but are never the highest.
    """
    rows = flow_table(spark, data_dir)
    dst = T.cell(DEFAULT_FAMILY, "dst", rows)
    level = T.cell(DEFAULT_FAMILY, "threat_level", rows)
    city_var = F.try_variant_get(F.try_parse_json(dst), "$.city", "variant")
    city = F.when(F.schema_of_variant(city_var) == "STRING",
                  F.try_variant_get(city_var, "$", "string"))
    is_object = F.startswith(F.coalesce(F.schema_of_variant(F.try_parse_json(dst)), F.lit("")),
                             F.lit("OBJECT"))
    counted = rows.select(F.when(is_object, city).alias("city"), level.alias("level")).filter(
        F.col("city").isNotNull() & F.regexp_like("level", F.lit(r"^-?[0-9]+\z")))
    return counted.groupBy("city").agg(
        F.max(F.col("level").try_cast("int")).alias("max_threat"),
        F.count(F.lit(1)).alias("rows"))


# Inspection jobs --------------------------------------------------------------------------------


def validate_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line checked for being exactly one JSON value; valid ones re-emitted compactly."""
    from ..functions import jsontext as J
    lines = spread_for_parse(read_table(spark, data_dir, "flow_lines"))
    parsed = J.compute_once(lines, _v=J.parse_single_json(F.col("line")))
    return parsed.select(*LINE_KEYS, F.col("_v").isNotNull().alias("is_valid"),
                         J.unmark(F.to_json("_v")).alias("json"))


def flatten_json_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scalar leaf of every valid record with its ``$.a[0].b`` path."""
    from ..operators.leaves import json_leaves
    return json_leaves(_records(spark, data_dir), LINE_KEYS)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which paths occur in the valid records, with which JSON types, how often and in which files."""
    from ..operators.leaves import value_profile
    return value_profile(_records(spark, data_dir), "file_path")


FLOW_VIEW = "flow_records"
# The one SQL statement of the flow tools: url and ts of records whose type starts with "c", by ts.
SQL_LIKE_ORDER = """
SELECT url, ts, file_path, line_no
FROM flow_records
WHERE type LIKE 'c%'
"""


def flow_records_view(records: DataFrame, name: str = FLOW_VIEW) -> DataFrame:
    """Register the valid records as a SQL view with typed top-level columns.

    ``type`` and ``url`` are strings (NULL when absent, null or not a string); ``ts`` is its text: a
    string as is, a number as written, an object as compact JSON.
    """
    from ..functions import jsontext as J

    def string_field(name: str):
        return F.when(J.is_string(F.col("_types")[name]), F.col("_fields")[name])

    view = records.select(*LINE_KEYS, string_field("type").alias("type"),
                          string_field("url").alias("url"),
                          J.scalar_text(F.col("_fields")["ts"], F.col("_types")["ts"]).alias("ts"))
    view.createOrReplaceTempView(name)
    return view


def sql_like_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over the valid records: url and ts where type starts with ``c``, ranked by ts."""
    from ..operators.positions import dense_positions
    flow_records_view(_records(spark, data_dir))
    picked = spark.sql(SQL_LIKE_ORDER)
    partitions = partitions_for(read_table(spark, data_dir, "flow_lines"))
    return dense_positions(picked, ["ts", "file_path", "line_no"], partitions=partitions) \
        .select("pos", "url", "ts")


# Landing reports ---------------------------------------------------------------------------------

COLLECTOR = r"/dt=[^/]+/([^/]+)/"


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per landing day, collector and reason, to spot collectors sending broken lines."""
    rej = flow_rejects(spark, data_dir)
    return (rej.select(F.regexp_extract("file_path", LANDING_DAY, 1).alias("day"),
                       F.regexp_extract("file_path", COLLECTOR, 1).alias("collector"), "reason")
            .groupBy("day", "collector", "reason").agg(F.count(F.lit(1)).alias("lines")))


def late_records_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records that landed on a later day than their end time, per sensor and days late.

    The landing day comes from the file's ``dt=`` folder; the end day from ``ts.end``. Records with a
    scalar ts or no sensor text are left out.
    """
    recs = _records(spark, data_dir)
    def day(text):
        return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    end_day = day(F.substring(F.try_variant_get("_v", "$.ts.end", "string"), 1, 10))
    land_day = day(F.regexp_extract("file_path", LANDING_DAY, 1))
    sensor = F.when(J.is_string(F.col("_types")["sensor"]), F.col("_fields")["sensor"])
    late = recs.select(sensor.alias("sensor"), F.datediff(land_day, end_day).alias("days_late")) \
        .filter(F.col("sensor").isNotNull() & F.coalesce(F.col("days_late") >= 1, F.lit(False)))
    return late.groupBy("sensor", "days_late").agg(F.count(F.lit(1)).alias("records"))
