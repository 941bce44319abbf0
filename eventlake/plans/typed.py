"""The keyed flow table with one typed column per known field, and reports on it.

Cells are text. Each column takes one form of text only; a value that is missing, has another form or doesn't
fit its type is null, and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsontext as J
from ..functions.cells import cell
from ..session import new_work_path
from .flows import DEFAULT_FAMILY, flow_table

DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
EPOCH_SECONDS = r"^[0-9]{1,10}\z"
WHOLE_NUMBER = r"^-?[0-9]+\z"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def utc_time(text: Column) -> Column:
    """The instant of a ``yyyy-MM-dd HH:mm:ss`` text in UTC, whatever the session's time zone."""
    return F.when(F.regexp_like(text, F.lit(DATE_TIME)), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def whole_number(text: Column, kind: str) -> Column:
    return F.when(F.regexp_like(text, F.lit(WHOLE_NUMBER)), text.try_cast(kind))


def recorded_text(stored: Column) -> Column:
    """The text that a cell was recorded as. Cells with a bracket are JSON: a quoted string, or no text at all."""
    quoted = J.variant_text(J.parse_single_json(stored))
    return (F.when(~F.regexp_like(stored, F.lit(J.JSON_LOOKING)), stored)
            .when(F.startswith(stored, F.lit('"')), quoted))


def string_at(parsed: Column, name: str) -> Column:
    """The member ``name`` of a parsed object if it is a string."""
    return J.string_at(parsed, f"$.{name}")


def string_array(parsed: Column) -> Column:
    """A parsed array as ``array<string>`` if it holds nothing but strings."""
    items = F.try_variant_get(parsed, "$", "array<string>")
    strings = F.forall(items, lambda x: F.coalesce(~F.regexp_like(x, F.lit(f"^{J.NUMBER_MARK}[-0-9]")), F.lit(False)))
    # A null among strings doesn't show in the type.
    return F.when(F.schema_of_variant(parsed).isin("ARRAY<STRING>", "ARRAY<VOID>") & strings, F.transform(items, J.unmark))


# How the JSON text of the cells that hold several values begins.
NESTED_CELLS = {"ts": "{", "src": "{", "dst": "{", "proto": "["}


def typed_rows(rows: DataFrame, family: str = DEFAULT_FAMILY, columns: list[str] | None = None) -> DataFrame:
    """One row per key of a keyed flow table, its known fields as typed columns.

    With ``columns``, only these and the cells that they come from are read and parsed.
    """
    def text(name: str) -> Column:
        return cell(family, name, rows)

    def member(name: str, key: str) -> Column:
        return string_at(F.col(f"_{name}"), key)

    def end_time(recorded: Column) -> Column:
        seconds = F.timestamp_seconds(text("ts").try_cast("long"))
        return F.when(F.regexp_like(text("ts"), F.lit(EPOCH_SECONDS)), seconds).otherwise(utc_time(recorded))

    def as_is(value: Column) -> Column:
        return value

    port = J.variant_text(F.try_variant_get("_src", "$.port", "variant"))
    scalar_ts = F.when(~F.startswith(text("ts"), F.lit("{")), text("ts"))
    # Each column with the cell that has to be parsed for it, if any, its text and how that becomes typed.
    known = {
        "start_time": ("ts", member("ts", "start"), utc_time),
        "end_time": ("ts", F.coalesce(member("ts", "end"), scalar_ts), end_time),
        "type": (None, recorded_text(text("type")), as_is),
        "url": (None, recorded_text(text("url")), as_is),
        "proto": ("proto", string_array(F.col("_proto")), as_is),
        "threat_level": (None, text("threat_level"), lambda t: whole_number(t, "int")),
        "bytes": (None, text("bytes"), lambda t: whole_number(t, "bigint")),
        "sensor": (None, recorded_text(text("sensor")), as_is),
        "src_ip": ("src", member("src", "ip"), as_is),
        "src_port": ("src", port, lambda t: whole_number(t, "int")),
        "dst_ip": ("dst", member("dst", "ip"), as_is),
        "dst_country": ("dst", member("dst", "country"), as_is),
        "dst_city": ("dst", member("dst", "city"), as_is),
    }
    wanted = columns or list(known)
    nested = dict.fromkeys(known[name][0] for name in wanted if known[name][0])
    cells = {f"_{name}": F.when(F.startswith(text(name), F.lit(NESTED_CELLS[name])), text(name)) for name in nested}
    flat = J.parse_cells(rows, **cells) if cells else rows
    # Texts first: typing one refers to it several times.
    texts = J.compute_once(flat, **{f"_text_{name}": known[name][1] for name in wanted})
    return texts.select("row_key", *[known[name][2](F.col(f"_text_{name}")).alias(name) for name in wanted])


def typed_flow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded flow table written with one typed column per field, for SQL and reports."""
    path = new_work_path(spark, "flows-typed")
    typed_rows(flow_table(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; null if there is nothing.

    ASCII letters are lower-cased, as their case doesn't matter in host names.
    """
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(F.when(host != "", host), UPPER, LOWER)


def host_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web host in the flow table with its first and last sighting, reach and highest threat level."""
    rows = typed_rows(flow_table(spark, data_dir), columns=["url", "sensor", "end_time", "threat_level"])
    seen = rows.withColumn("host", url_host(F.col("url")))
    return seen.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("sensor").alias("sensors"),
        F.min("end_time").alias("first_seen"), F.max("end_time").alias("last_seen"),
        F.max("threat_level").alias("max_threat"))
