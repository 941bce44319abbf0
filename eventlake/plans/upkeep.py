"""Looking after a loaded flow table: auditing the load, exporting the table and indexing it by address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsontext as J
from ..functions.cells import cell
from ..operators import records as R
from ..operators import table as T
from ..session import new_work_path, partitions_for
from ..sources.tables import read_table
from .flows import DEFAULT_FAMILY, LINE_KEYS, flow_table, load_flow_path, spread_for_parse
from .typed import string_at


class TableMismatch(RuntimeError):
    """Raised when a table doesn't hold what it was made from."""


# Audit ------------------------------------------------------------------------------------------


def line_outcomes(lines: DataFrame) -> DataFrame:
    """``status`` and ``row_key`` of every line, with its position."""
    return R.parse_lines(spread_for_parse(lines)).select(*LINE_KEYS, "status", "row_key")


def audit_files(outcomes: DataFrame) -> DataFrame:
    """What became of the lines of each file: blank, rejected, superseded by a later line, or current.

    A row key's current line is its last one over all files. Both groupings combine before they shuffle, so a key
    or a file with a large share of all lines is no burden for one task.
    """
    valid = F.col("status") == R.OK
    per_file = outcomes.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") == R.BLANK).alias("blank"),
        F.count_if(valid).alias("valid"))
    last = outcomes.where(valid).groupBy("row_key").agg(F.max(F.struct(*LINE_KEYS)).alias("last"))
    current = last.groupBy("last.file_path").agg(F.count(F.lit(1)).alias("current"))
    n_current = F.coalesce("current", F.lit(0))
    return per_file.join(current, "file_path", "left").select(
        "file_path", "lines", "blank", (F.col("lines") - F.col("blank") - F.col("valid")).alias("rejected"),
        (F.col("valid") - n_current).alias("superseded"), n_current.alias("current"))


def check_load(audit: DataFrame, rows: DataFrame) -> None:
    """Raise unless the table has one row for each current line."""
    expected = audit.agg(F.coalesce(F.sum("current"), F.lit(0))).first()[0]
    found = rows.count()
    if found != expected:
        raise TableMismatch(f"{expected} current lines, but {found} rows in the table")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts for every line of every landing file, and fails if the loaded table lacks or adds a row.

    The lines are read and judged anew, not taken from the load.
    """
    out = new_work_path(spark, "load-audit")
    line_outcomes(read_table(spark, data_dir, "flow_lines")).write.parquet(f"{out}/outcomes")
    audit_files(spark.read.parquet(f"{out}/outcomes")).write.parquet(f"{out}/files")
    audit = spark.read.parquet(f"{out}/files")
    check_load(audit, flow_table(spark, data_dir))
    return audit


# Export -----------------------------------------------------------------------------------------

# Cells that hold JSON text: an object, an array, or a quoted string with a bracket in it.
JSON_CELL = r'\A(?:[\[{]|"[^\[{]*[\[{])'


def json_string(text: Column) -> Column:
    return F.to_json(text.cast("variant"))


def rows_as_json(rows: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """``row_key`` and ``json``, one object on one line with a field for each cell, in byte order of their names.

    Cells that hold JSON text stay as they are and all others become strings, as the table holds only text. A loader
    gives such a line the key and the cells that it was made from.
    """
    def member(entry: Column) -> Column:
        value = F.when(F.regexp_like(entry["value"], F.lit(JSON_CELL)), entry["value"]) \
            .otherwise(json_string(entry["value"]))
        return F.concat(json_string(entry["key"]), F.lit(":"), value)

    members = F.transform(F.array_sort(F.map_entries(F.col("cells")[family])), member)
    return rows.select("row_key", F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")).alias("json"))


def table_digest(rows: DataFrame, family: str = DEFAULT_FAMILY) -> tuple:
    """Number of rows and a sum over their hashes: equal for equal tables, in whatever order and files they lie."""
    cells = F.array_sort(F.map_entries(F.col("cells")[family]))
    row_hash = F.xxhash64("row_key", "bucket", cells).cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(row_hash)).first())


def export_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write a flow table as JSON-lines files to ``path/lines``, load them into ``path/copy`` and compare the two.

    Raises :class:`TableMismatch` if they differ. That is so for a row whose ``ts`` was an empty array: it has a key
    but no such cell, so no line can give it back.
    """
    exported = rows_as_json(rows)
    exported.select("json").write.text(f"{path}/lines")
    copy = load_flow_path(rows.sparkSession, f"{path}/lines", f"{path}/copy")
    before, after = table_digest(rows), table_digest(T.read_table(rows.sparkSession, copy.table_path))
    if before != after:
        raise TableMismatch(f"the exported lines load to another table: {before[0]} rows before, {after[0]} after")
    return exported


def export_flow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow table as JSON lines that load back to the same table, for backups and moves to another store."""
    return export_rows(flow_table(spark, data_dir), new_work_path(spark, "flows-export"))


# Address index ----------------------------------------------------------------------------------


def recorded_addresses(rows: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """``ip, role, row_key`` for each address in a row's ``src``, ``dst`` and ``cp`` cells, once for each role."""
    def text(name: str, opening: str) -> Column:
        value = cell(family, name, rows)
        return F.when(F.startswith(value, F.lit(opening)), value)

    cells = J.parse_cells(rows, _src=text("src", "{"), _dst=text("dst", "{"), _cp=text("cp", "["))

    def found(role: str, ips: Column) -> Column:
        return F.transform(F.array_distinct(F.array_compact(ips)), lambda ip: F.struct(ip.alias("ip"), F.lit(role).alias("role")))

    hops = F.coalesce(F.try_variant_get("_cp", "$", "array<variant>"), F.array().cast("array<variant>"))
    return cells.select("row_key", F.inline(F.concat(
        found("src", F.array(string_at(F.col("_src"), "ip"))), found("dst", F.array(string_at(F.col("_dst"), "ip"))),
        found("cp", F.transform(hops, lambda hop: string_at(hop, "ip")))))).select("ip", "role", "row_key")


def write_address_index(rows: DataFrame, path: str, files: int | None = None) -> None:
    """Store the addresses of a flow table in order, each file holding one range of them.

    A filter on ``ip`` then skips all files and row groups but those with the address. An address with a large share
    of all rows spreads over several files. Cells are parsed once: the ranges are drawn from the kept addresses, as
    many as it takes for a task to sort one in memory unless ``files`` says how many.
    """
    found = recorded_addresses(rows).persist()
    try:
        order = ["ip", "role", "row_key"]
        if files is None:
            text = found.agg(F.sum(F.octet_length(F.concat(*order)))).first()[0]
            files = partitions_for(rows, text or 0)
        found.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(path)
    finally:
        found.unpersist()


def ip_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the flow table by IP address, to find all records that touch one without scanning the table."""
    path = new_work_path(spark, "ip-index")
    write_address_index(flow_table(spark, data_dir), path)
    return spark.read.parquet(path)
