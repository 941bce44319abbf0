"""The keyed table built from raw cell writes (puts), and the lookups served from it.

Put semantics: for each (row_key, family, qualifier) the write with the largest version wins; a tie on
the version goes to the larger value in byte order, so the result never depends on arrival order.
Puts with a null value are ignored, and cells that no put touches stay as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys as K
from ..operators import query as Q
from ..operators import table as T
from ..operators.history import value_periods
from ..session import new_work_path, partitions_for
from ..sources.tables import files_version, read_table, table_path

BUCKETS = 10
PUT_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
# Cells read by the standard lookups; also stored as top-level columns.
HOT_CELLS = [("v", "score"), ("v", "label")]


def upsert(puts: DataFrame, existing: DataFrame | None = None, ranges: int | None = None) -> DataFrame:
    """Rows of the table after applying ``puts`` to ``existing`` rows (or to an empty table).

    Stored cells compete with the puts on their stored version. The merge pre-aggregates per cell
    before shuffling, so a hot row receiving a large share of the puts is combined on the map side. ``ranges`` is
    the number of key ranges that the rows are dealt into.
    """
    writes = puts.select(*PUT_COLUMNS)
    if existing is not None:
        writes = T.cells_view(existing).select(*PUT_COLUMNS).unionByName(writes)
    merged = T.merge_cells(writes, F.struct("version", "value"), keep_version=F.col("version"))
    merged = T.with_bucket(merged, lambda k: K.hash_bucket(k, BUCKETS))
    return T.with_hot_cells(T.assemble_rows(merged, True, ["bucket"], ranges), HOT_CELLS)


def apply_puts(spark: SparkSession, puts: DataFrame, out_path: str,
               existing_path: str | None = None) -> str:
    """Write the merged table to a new location, never over the table being read."""
    if existing_path is not None and existing_path.rstrip("/") == out_path.rstrip("/"):
        raise ValueError("write the merged table to a new location, not over the one being read")
    existing = T.read_table(spark, existing_path) if existing_path else None
    T.write_table(upsert(puts, existing, partitions_for(puts)), out_path)
    return out_path


_BUILT: dict[tuple, str] = {}


def cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of all of ``data_dir``'s cell writes, built again whenever their files change."""
    key = (spark.sparkContext.applicationId, files_version(spark, table_path(data_dir, "cell_puts")))
    if key not in _BUILT:
        path = new_work_path(spark, "cells")
        _BUILT[key] = apply_puts(spark, read_table(spark, data_dir, "cell_puts"), path)
    return T.read_table(spark, _BUILT[key])


def upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cell writes applied with put semantics; one row per surviving cell with its version."""
    return T.cells_view(cell_table(spark, data_dir)).select(*PUT_COLUMNS)


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value each cell held from when until when, from all cell writes."""
    return value_periods(read_table(spark, data_dir, "cell_puts"))


def list_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families holding at least one cell; case matters."""
    rows = cell_table(spark, data_dir)
    return rows.select(F.explode(F.map_keys("cells")).alias("family")).distinct()


def family_exists(spark: SparkSession, data_dir: str, name: str = "GEO") -> DataFrame:
    """Whether some family equals ``name`` ignoring case."""
    fams = list_families(spark, data_dir)
    hit = fams.agg(F.max(F.lower("family") == F.lower(F.lit(name))).alias("e"))
    return hit.select(F.lit(name).alias("name"), F.coalesce("e", F.lit(False)).alias("exists"))


def get_row(spark: SparkSession, data_dir: str, key: str = "10000000000") -> DataFrame:
    """Point lookup of one row; the bucket follows from the key, so only its partition is read."""
    rows = Q.get_row(cell_table(spark, data_dir), key, K.hash_bucket_of(key, BUCKETS))
    return T.cells_view(rows).select("family", "qualifier", "value", "version")


def multi_get_numeric(spark: SparkSession, data_dir: str, lo: int = 10000000000,
                      hi: int = 10000001000, family: str = "v",
                      qualifier: str = "score") -> DataFrame:
    """Rows keyed by the decimal text of each integer in ``[lo, hi)``, with one column each."""
    table = cell_table(spark, data_dir)
    found = Q.multi_get_numeric(table, lo, hi)
    return found.select("row_key", T.cell(family, qualifier, table).alias("value"))


def project_column_lines(spark: SparkSession, data_dir: str, family: str = "v",
                         qualifier: str = "label") -> DataFrame:
    """One column of the whole table as ``key:value`` lines."""
    return Q.project_column(cell_table(spark, data_dir), family, qualifier)


# SQL (DuckDB) stating the expected results over the raw ``cell_puts`` table, to check the jobs above.

# The winning put of every cell: largest version, then larger value.
LATEST_CELLS_SQL = """
SELECT row_key, family, qualifier, value, version
FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, value DESC) AS rn
  FROM cell_puts WHERE value IS NOT NULL
) WHERE rn = 1
"""

# Families holding at least one cell.
FAMILIES_SQL = "SELECT DISTINCT family FROM cell_puts WHERE value IS NOT NULL"

# Whether family GEO exists, ignoring case.
FAMILY_GEO_EXISTS_SQL = """
SELECT 'GEO' AS name, coalesce(bool_or(lower(family) = lower('GEO')), false) AS "exists"
FROM cell_puts WHERE value IS NOT NULL
"""

# The cells of row 10000000000.
ROW_10000000000_SQL = f"""
SELECT family, qualifier, value, version FROM ({LATEST_CELLS_SQL}) WHERE row_key = '10000000000'
"""

# Rows keyed 10000000000..10000000999 with their v:score cell.
SCORES_OF_NUMERIC_KEYS_SQL = f"""
WITH t AS ({LATEST_CELLS_SQL}),
     k AS (SELECT CAST(i AS VARCHAR) AS row_key FROM range(10000000000, 10000001000) r(i))
SELECT k.row_key, max(CASE WHEN t.family = 'v' AND t.qualifier = 'score' THEN t.value END) AS value
FROM k JOIN t ON t.row_key = k.row_key
GROUP BY k.row_key
"""

# The v:label column as key:value lines.
LABEL_LINES_SQL = f"""
SELECT row_key, value, row_key || ':' || value AS line
FROM ({LATEST_CELLS_SQL}) WHERE family = 'v' AND qualifier = 'label'
"""

# The periods for which each value held.
CELL_HISTORY_SQL = """
WITH versions AS (
  SELECT row_key, family, qualifier, version, max(value) AS value
  FROM cell_puts WHERE value IS NOT NULL GROUP BY ALL),
starts AS (
  SELECT * FROM versions
  QUALIFY lag(value) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) IS DISTINCT FROM value)
SELECT row_key, family, qualifier, value, version AS valid_from,
       lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS valid_to
FROM starts
"""
