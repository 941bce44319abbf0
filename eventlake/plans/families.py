"""Field names versus declared families: finding fields that a per-field table has not declared.

Names compare ignoring case (Unicode lower-casing); a new name is reported by its smallest spelling in
code-point order. Families are declared by appending rows to a families table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import records as R
from ..operators import table as T
from ..operators.positions import round_robin
from ..session import new_work_path, partitions_for
from ..sources.tables import read_table
from .flows import LINE_KEYS, spread_for_parse

WIDE_TABLE = "flows_wide"


def new_names(names: DataFrame, declared: DataFrame) -> DataFrame:
    """Case-insensitive names in ``names.name`` that match no ``declared.family``, smallest spelling.

    Names are reduced to one row per lower-cased name before the anti join, so the join input is
    bounded by the number of distinct field names, not by the number of records.
    """
    folded = names.groupBy(F.lower("name").alias("_l")).agg(F.min("name").alias("family"))
    known = declared.select(F.lower("family").alias("_l")).distinct()
    return folded.join(known, "_l", "left_anti").select("family")


def record_field_names(records: DataFrame) -> DataFrame:
    return records.select(F.explode(F.map_keys("_fields")).alias("name"))


def declare_families(spark: SparkSession, families: DataFrame, table_name: str, path: str) -> None:
    """Append newly found families to a families table at ``path``."""
    (families.select(F.lit(table_name).alias("table_name"), "family",
                     F.current_timestamp().alias("created"))
     .write.mode("append").parquet(path))


def discover_new_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level field names of the flow files that the per-field table has not declared."""
    lines = spread_for_parse(read_table(spark, data_dir, "flow_lines"))
    names = record_field_names(R.valid_records(R.parse_lines(lines)))
    declared = read_table(spark, data_dir, "known_families").filter(F.col("table_name") == WIDE_TABLE)
    found = new_names(names, declared)
    out = new_work_path(spark, "families")
    declare_families(spark, found, WIDE_TABLE, out)
    return spark.read.parquet(out).select("family")


def keyed_fields(lines: DataFrame) -> DataFrame:
    """What a per-field import needs of every line: its position, ``status``, ``row_key``, ``stored`` cells and ``names``.

    The row key is the stored text of ``ts`` followed by the id text, without padding or prefix.
    """
    return R.with_stored_fields(R.parse_lines(lines)).select(
        *LINE_KEYS, "status", F.concat(F.col("stored")["ts"], "id_text").alias("row_key"), "stored",
        F.map_keys("_fields").alias("names"))


def import_rows(records: DataFrame, buckets: int = 10, partitions: int | None = None) -> DataFrame:
    """Rows of a per-field table from :func:`keyed_fields`: every field is a family with qualifier ``1``.

    Records sharing a key merge per family, the last line winning; keys are spread round-robin. Records whose key no
    other has need no merge, and get their maps of families after the last shuffle.
    """
    take = T.key_splitter(records)
    cells = R.record_cells(take(records, False), ["row_key", *LINE_KEYS]).select(
        "row_key", *LINE_KEYS, F.col("qualifier").alias("family"), F.lit("1").alias("qualifier"), "value")
    merged = T.assemble_rows(T.merge_cells(cells, F.struct(*LINE_KEYS)))
    rows = take(records, True).select("row_key", "stored").unionByName(merged, allowMissingColumns=True)
    families = F.transform_values("stored", lambda _, value: F.create_map(F.lit("1"), value))
    return round_robin(rows, "row_key", buckets, partitions=partitions).select(
        "row_key", F.when(F.col("stored").isNull(), F.col("cells")).otherwise(families).alias("cells"), "bucket")


def import_lines(lines: DataFrame, declared: DataFrame, out_path: str) -> None:
    """Import flow lines into ``out_path/table``, one family per field, after declaring new ones in ``out_path/families``.

    Rejected lines go to ``out_path/rejects``. Each line is parsed once: the parsed lines are written to the shared folder.
    """
    staged = new_work_path(lines.sparkSession, "keyed-fields")
    keyed_fields(spread_for_parse(lines)).write.option("compression", "zstd").parquet(staged)
    parsed = lines.sparkSession.read.parquet(staged)
    R.rejects(parsed, LINE_KEYS).write.parquet(f"{out_path}/rejects")
    records = R.valid_records(parsed)
    found = new_names(records.select(F.explode("names").alias("name")), declared)
    declare_families(lines.sparkSession, found, WIDE_TABLE, f"{out_path}/families")
    T.write_table(import_rows(records, partitions=partitions_for(lines)), f"{out_path}/table")


def import_family_per_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the flow files into a table with one family per field, declaring new families first."""
    out = new_work_path(spark, "flows-wide")
    declared = read_table(spark, data_dir, "known_families").filter(F.col("table_name") == WIDE_TABLE)
    import_lines(read_table(spark, data_dir, "flow_lines"), declared, out)
    return T.cells_view(T.read_table(spark, f"{out}/table")).select(*T.CELL_COLUMNS)
