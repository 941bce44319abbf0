"""Physical plans: key bounds and salts reach the Parquet scan, and hot paths stay in the JVM."""

from pyspark.sql import functions as F

from eventlake.operators import query as Q
from eventlake.operators import records as R
from eventlake.plans import cells, flows


def plan_of(df):
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_pushes_key_range_and_stays_in_jvm(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    plan = plan_of(flows.flagship_filtered_range(spark, data_dir))
    assert "GreaterThanOrEqual(row_key,202503050900)" in plan
    assert "LessThan(row_key,202503201003)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    read_schema = plan.split("ReadSchema: ")[-1].split("\n")[0]
    # The tested cells are read from their own columns, not from the whole cell map.
    assert "cells" not in read_schema
    assert "hot__value__proto" in read_schema and "hot__value__dst" in read_schema
    assert 'EqualTo(hot__value__proto,["HTTP","TCP"])' in plan


def test_point_lookup_prunes_bucket(spark, data_root):
    plan = plan_of(cells.get_row(spark, f"{data_root}/sf0.01"))
    assert "PartitionFilters: [isnotnull(bucket" in plan and "(bucket#" in plan and " = 2)]" in plan
    assert "EqualTo(row_key,10000000000)" in plan


def test_loader_parses_once_per_line(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/flow_lines.parquet")
    plan = plan_of(R.valid_records(R.parse_lines(lines)).select("row_key"))
    # One parse per line, and none copied into the scan's filters.
    assert plan.count("parseJson(") == 1


def test_merge_combines_before_shuffle(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/flow_lines.parquet")
    plan = plan_of(flows.merged_rows(R.valid_records(R.parse_lines(lines))))
    assert "partial_max_by" in plan


def test_ingest_batch_parses_each_record_once(spark, data_root):
    from eventlake.streaming import ingest as I
    plan = plan_of(I.keyed_batch(spark.read.parquet(f"{data_root}/sf0.01/flow_messages.parquet")))
    # One parse for the envelope and one for the records in it.
    assert plan.count("parseJson(") == 2


def test_walks_over_json_stay_in_the_jvm(spark, data_root):
    for job in (flows.schema_profile, flows.flatten_json_leaves):
        plan = plan_of(job(spark, f"{data_root}/sf0.01"))
        assert "Python" not in plan and "Pandas" not in plan


def test_batched_lookup_reads_only_files_that_can_hold_its_keys(spark, tmp_path):
    puts = spark.range(200_000).selectExpr("cast(id AS string) AS row_key", "'v' AS family", "'score' AS qualifier",
                                           "'1' AS value", "id AS version")
    cells.apply_puts(spark, puts.repartition(40), f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    found = Q.multi_get_numeric(table, 99_500, 100_500)
    assert found.count() == 1_000
    assert {int(r.row_key) for r in found.select("row_key").collect()} == set(range(99_500, 100_500))
    assert "Or(And(GreaterThanOrEqual(row_key,99500),LessThanOrEqual(row_key,99999))" in plan_of(found)
    files = table.selectExpr("_metadata.file_path AS file", "row_key").groupBy("file").agg(
        F.min("row_key").alias("first"), F.max("row_key").alias("last"))
    able = files.where("(first <= '99999' AND last >= '99500') OR (first <= '100499' AND last >= '100000')").count()
    assert able <= files.count() / 2 and files.count() >= 40


def test_decimal_ranges():
    assert Q.decimal_ranges(0, 1) == [("0", "0")] and Q.decimal_ranges(5, 5) == [] == Q.decimal_ranges(-5, 0)
    assert Q.decimal_ranges(-3, 12) == [("0", "9"), ("10", "11")]
    assert Q.decimal_ranges(99, 1001) == [("99", "99"), ("100", "999"), ("1000", "1000")]


def test_rows_are_built_after_the_last_shuffle(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/flow_lines.parquet")
    plan = plan_of(flows.merged_rows(R.valid_records(flows.keyed_lines(lines)), ranges=4))
    # One shuffle merges the cells and one deals them into key ranges; rows are gathered without another.
    assert plan.count("rangepartitioning(") == 1 and plan.count("ENSURE_REQUIREMENTS") == 1


def test_profile_counts_values_without_sorting_them(spark, data_root):
    plan = plan_of(flows.schema_profile(spark, f"{data_root}/sf0.01"))
    partial = plan[plan.index("Generate"):]
    assert "partial_count(1)" in partial and "partial_min(file" in partial
    assert partial.index("partial_count(1)") < partial.index("partial_min(file")
