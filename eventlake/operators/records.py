"""Flow records: validating JSON lines, keying them and unpivoting them into cells.

A line is *blank* (skipped), *rejected* with one reason, or a *valid record*. The first failing reason is
reported, in this order:

- ``malformed``: not exactly one JSON value (surrounding white space allowed), or an object repeats a key;
- ``not_object``: JSON, but not an object;
- ``missing_id``: top-level ``id`` absent, null, an object or an array;
- ``missing_ts``: top-level ``ts`` absent or null, or an object without a string ``end``.

Every job that reads flow records uses :func:`parse_lines`, so they all agree on what a record is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsontext as J
from ..functions import keys as K

OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
MISSING_ID = "missing_id"
MISSING_TS = "missing_ts"
BAD_TIME = "bad_time"


class RejectedInput(ValueError):
    """Raised in strict mode when an input line cannot be loaded."""


def parse_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Add ``status``, ``id_text``, ``time_part``, ``row_key``, ``_fields`` and ``_types`` to each line.

    ``status`` is ``ok`` for a valid record, ``blank`` for a skipped line, else the reject reason.
    ``_fields`` maps field names to text (see :func:`jsontext.field_texts`) and ``_types`` to variants;
    both are NULL unless the line is one JSON object. ``_bracket_types`` is ``_types`` where a string of the line
    may hold a bracket, else NULL. Each line is parsed once into a variant and once
    into the text map; unused columns are pruned by the optimizer.
    """
    text = F.col(text_col)
    step = J.compute_once(lines, _marked=J.mark_numbers(text), _first=J.first_char(text))
    step = J.compute_once(step, _w=J.single_json_parts("_marked"))
    step = J.compute_once(step, _v=J.single_json_value(F.col("_w"))).drop("_w")
    # Looked up once, as several of the tests below need them.
    step = J.compute_once(step, _id=F.try_variant_get("_v", "$.id", "variant"), _ts=F.try_variant_get("_v", "$.ts", "variant"))
    step = J.compute_once(step, _id_type=F.schema_of_variant("_id"), _ts_type=F.schema_of_variant("_ts"),
                          _end=F.try_variant_get("_ts", "$.end", "variant"))
    is_object = F.col("_v").isNotNull() & (F.col("_first") == "{")
    # The text and type maps are only built by the jobs that read them (see materialize_fields).
    types = J.field_variants(F.col("_v"), "_marked")
    step = step.withColumn("_fields", F.when(is_object, F.transform_values(
        J.marked_field_texts("_marked"), lambda _, t: J.unmark(t)))) \
        .withColumn("_types", F.when(is_object, types)) \
        .withColumn("_bracket_types", F.when(is_object & J.has_bracket_in_string(text), types)).drop("_marked")
    id_var, id_type, ts_var, ts_type, end_var = map(F.col, ("_id", "_id_type", "_ts", "_ts_type", "_end"))
    end_is_string = J.is_string(end_var)
    status = (
        F.when(J.is_blank(text), F.lit(BLANK))
        .when(F.col("_v").isNull(), F.lit(MALFORMED))
        .when(F.col("_first") != "{", F.lit(NOT_OBJECT))
        .when(id_type.isNull() | (id_type == "VOID") | id_type.startswith("OBJECT")
              | id_type.startswith("ARRAY"), F.lit(MISSING_ID))
        .when(ts_type.isNull() | (ts_type == "VOID")
              | (ts_type.startswith("OBJECT") & ~F.coalesce(end_is_string, F.lit(False))),
              F.lit(MISSING_TS))
        .otherwise(F.lit(OK))
    )
    time_part = (
        F.when(ts_type.startswith("OBJECT"),
               K.end_time_digits(J.variant_text(end_var)))
        .otherwise(K.scalar_time_part(J.variant_text(ts_var)))
    )
    out = step.withColumn("status", status)
    ok = F.col("status") == OK
    out = out.withColumn("id_text", F.when(ok, J.variant_text(id_var))) \
             .withColumn("time_part", F.when(ok, time_part))
    return out.withColumn("row_key", K.row_key(F.col("time_part"), F.col("id_text"))) \
        .drop("_id", "_id_type", "_ts", "_ts_type", "_end")


def materialize_fields(records: DataFrame) -> DataFrame:
    """Build the text and type maps of each record exactly once, for jobs that read them.

    A filter above a projection may otherwise be moved below it with the map-building expressions
    copied in; computed inside a generator, each map is built once per row.
    """
    return J.compute_once(records.withColumnRenamed("_fields", "_f0").withColumnRenamed("_types", "_t0"),
                          _fields=F.col("_f0"), _types=F.col("_t0")).drop("_f0", "_t0")


def salt_by_time(parsed: DataFrame, buckets: int) -> DataFrame:
    """Add ``bucket``, the time part modulo ``buckets``; records without a numeric one become ``bad_time``."""
    salted = parsed.withColumn("bucket", K.modulo_bucket("time_part", buckets))
    unsalted = (F.col("status") == OK) & F.col("bucket").isNull()
    return salted.withColumn("status", F.when(unsalted, F.lit(BAD_TIME)).otherwise(F.col("status")))


def rejects(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Rejected lines of :func:`parse_lines`: the key columns and ``reason``."""
    return (parsed.filter(~F.col("status").isin(OK, BLANK))
            .select(*keys, F.col("status").alias("reason")))


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == OK)


def check_strict(parsed: DataFrame, keys: list[str]) -> None:
    """Strict mode: raise on the first rejected line instead of quarantining it."""
    bad = rejects(parsed, keys).limit(1).collect()
    if bad:
        raise RejectedInput(f"rejected input line: {bad[0].asDict()}")


def with_stored_fields(parsed: DataFrame) -> DataFrame:
    """Add ``stored``: the cells of each valid record as ``map<qualifier, value>``, else NULL.

    Null values and empty arrays store nothing; strings that look like JSON keep their quotes.
    """
    fields, types = F.col("_f0"), F.col("_t0")
    # Types only matter to strings with a bracket, and most records have none.
    encoded = (F.when(types.isNull(), F.transform_values(fields, lambda _, t: J.encode_plain_cell(t)))
               .otherwise(F.map_zip_with(fields, types, lambda _, t, v: J.encode_cell(t, v))))
    return J.compute_once(parsed, _f0=F.col("_fields"), _t0=F.col("_bracket_types")).withColumn(
        "stored", F.when(F.col("status") == OK, F.map_filter(encoded, lambda _, v: v.isNotNull()))).drop("_f0", "_t0")


def record_cells(records: DataFrame, keys: list[str]) -> DataFrame:
    """One row per stored cell of each valid record: the key columns, ``qualifier`` and ``value``.

    Records that already carry their cells (see :func:`with_stored_fields`) are not encoded again.
    """
    if "stored" not in records.columns:
        records = with_stored_fields(records)
    return records.select(*keys, F.explode("stored").alias("qualifier", "value"))


def fields_as_json(records: DataFrame, keys: list[str]) -> DataFrame:
    """Every top-level field of every record as JSON text, nulls and empty arrays included."""
    records = materialize_fields(records)
    js = F.map_zip_with(F.col("_fields"), F.col("_types"), lambda k, t, v: J.json_text(t, v))
    return records.select(*keys, F.explode(js).alias("field", "json"))


def _child(parent: str, child: str) -> tuple[Column, Column, Column]:
    """(parent is an object, child variant, child kind) read by path from the parsed record."""
    parent_var = F.try_variant_get("_v", f"$.{parent}", "variant")
    parent_is_object = F.coalesce(F.schema_of_variant(parent_var).startswith("OBJECT"), F.lit(False))
    child_var = F.try_variant_get(parent_var, f"$.{child}", "variant")
    return parent_is_object, child_var, F.schema_of_variant(child_var)


def _container_text(parent: str, child: str) -> Column:
    # Objects and arrays keep their source key order, which the variant does not; read them as text.
    return J.unescape_surrogates(J.child_text(F.col("_fields")[parent], child))


def _variant_path(parts: list[str]) -> str:
    return "$" + "".join(f"['{p}']" for p in parts)


def path_text(path: str) -> Column:
    """Plain text of the value at a dotted path such as ``dst.city`` of the current record.

    A string comes back unquoted, a number or boolean as written, an object or array as compact JSON
    in source key order. NULL when a step along the path is not an object, the name is missing, or the
    value is JSON null.
    """
    parts = path.split(".")
    parents_ok = F.lit(True)
    for i in range(1, len(parts)):
        step = F.try_variant_get("_v", _variant_path(parts[:i]), "variant")
        parents_ok = parents_ok & F.coalesce(F.schema_of_variant(step).startswith("OBJECT"), F.lit(False))
    leaf = F.try_variant_get("_v", _variant_path(parts), "variant")
    kind = F.schema_of_variant(leaf)
    text = F.col("_fields")[parts[0]]
    for p in parts[1:]:
        text = J.child_text(text, p)
    is_container = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return (F.when(~parents_ok | leaf.isNull() | (kind == "VOID"), F.lit(None))
            .when(is_container, J.unescape_surrogates(text))
            .otherwise(J.variant_text(leaf)))


def extract_field(records: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """The key columns and ``value``, the plain text at ``path`` of every record (see :func:`path_text`)."""
    return J.compute_once(records, value=path_text(path)).select(*keys, "value")


def nested_text(records: DataFrame, parent: str, child: str) -> Column:
    """Plain text at ``parent.child`` (string unquoted, else compact JSON); NULL when missing or null."""
    return path_text(f"{parent}.{child}")


def nested_json_key(parent: str, child: str) -> tuple[Column, Column]:
    """JSON text of ``parent.child`` and whether that path exists (parent an object holding child).

    Strings keep their quotes, JSON null is ``null`` and numbers are as written.
    """
    parent_is_object, child_var, kind = _child(parent, child)
    is_container = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    key = (F.when(kind == "VOID", F.lit("null"))
           .when(is_container, _container_text(parent, child))
           .otherwise(J.unmark(F.to_json(child_var))))
    exists = parent_is_object & child_var.isNotNull()
    return key, exists
