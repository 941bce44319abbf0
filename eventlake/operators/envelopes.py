"""Topic envelopes: messages whose JSON value carries flow records under ``data``.

A message value that is one JSON object (no repeated keys) is an envelope. Its ``data`` gives the
elements: an array's elements in order, or an object's values in source order. Positions count elements
from 0; elements that are not objects are dropped but keep their position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsontext as J
from . import records as R

MESSAGE_KEYS = ["topic", "partition", "offset"]
NULL_VALUE = "null_value"
NO_DATA = "no_data"


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add ``env_status`` (``ok`` or the message-level reject reason) and ``elements``.

    ``elements`` is an array of ``struct<pos INT, is_object BOOLEAN, record STRING>`` where ``record``
    is the element's compact JSON text.
    """
    value = F.col("value")
    env = J.compute_once(messages, _emarked=J.mark_numbers(value), _efirst=J.first_char(value))
    env = J.compute_once(env, _ew=J.single_json_parts("_emarked"))
    env = env.withColumn("_ev", J.single_json_value(F.col("_ew"))).drop("_ew")
    is_object = F.col("_ev").isNotNull() & (F.col("_efirst") == "{")
    env = J.compute_once(env, _etexts=F.when(is_object, J.marked_field_texts("_emarked")))
    env = env.withColumn("_etypes", F.when(is_object, J.field_variants(F.col("_ev"), "_emarked")))
    data_var = F.col("_etypes")["data"]
    data_kind = F.schema_of_variant(data_var)
    data_text = F.col("_etexts")["data"]
    status = (F.when(value.isNull(), F.lit(NULL_VALUE))
              .when(F.col("_ev").isNull(), F.lit(R.MALFORMED))
              .when(F.col("_etypes").isNull(), F.lit(R.NOT_OBJECT))
              .when(F.col("_etexts").isNull(), F.lit(R.MALFORMED))
              .when(~(F.coalesce(data_kind.startswith("ARRAY"), F.lit(False))
                      | F.coalesce(data_kind.startswith("OBJECT"), F.lit(False))), F.lit(NO_DATA))
              .otherwise(F.lit(R.OK)))
    env = env.withColumn("env_status", status)
    is_array = (F.col("env_status") == R.OK) & data_kind.startswith("ARRAY")
    is_obj = (F.col("env_status") == R.OK) & data_kind.startswith("OBJECT")
    env = J.compute_once(env,
                         _arr=F.when(is_array, F.from_json(data_text, "array<string>")),
                         _obj=F.when(is_obj, F.from_json(data_text, "map<string,string>")))
    arr_texts, obj_texts = F.col("_arr"), F.col("_obj")
    arr_vars = F.try_variant_get(data_var, "$", "array<variant>")
    from_array = F.transform(
        F.sequence(F.lit(0), F.size(arr_texts) - 1),
        lambda i: F.struct(i.alias("pos"),
                           F.schema_of_variant(arr_vars[i]).startswith("OBJECT").alias("is_object"),
                           J.unescape_surrogates(J.unmark(arr_texts[i])).alias("record")))
    obj_vars = F.try_variant_get(data_var, "$", "map<string,variant>")
    obj_keys = F.map_keys(obj_texts)
    from_object = F.transform(
        F.sequence(F.lit(0), F.size(obj_keys) - 1),
        lambda i: F.struct(i.alias("pos"),
                           F.schema_of_variant(obj_vars[obj_keys[i]]).startswith("OBJECT")
                           .alias("is_object"),
                           J.unescape_surrogates(J.unmark(obj_texts[obj_keys[i]])).alias("record")))
    elements = (F.when(arr_texts.isNotNull() & (F.size(arr_texts) > 0), from_array)
                .when(obj_texts.isNotNull() & (F.size(obj_keys) > 0), from_object))
    return env.withColumn("elements", elements) \
        .drop("_ev", "_emarked", "_etypes", "_etexts", "_efirst", "_arr", "_obj")


def unpack(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per carried element: message columns ``keep``, ``pos``, ``is_object`` and ``record``."""
    keep = keep if keep is not None else MESSAGE_KEYS
    parsed = parse_envelopes(messages)
    return parsed.select(*keep, F.explode("elements").alias("e")).select(
        *keep, F.col("e.pos").cast("int").alias("pos"), "e.is_object", "e.record")


def unpack_records(messages: DataFrame) -> DataFrame:
    """The object elements of every envelope as compact JSON: topic, partition, offset, pos, record."""
    return unpack(messages).filter("is_object").select(*MESSAGE_KEYS, "pos", "record")


def parse_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every carried element parsed as a record, with the message columns ``keep`` and its ``pos``.

    ``status`` and the other columns are those of :func:`records.parse_lines`. A message that carries no
    element gives one row with a NULL ``pos``: its status is the reject reason, or ``blank`` if ``data`` is
    just empty.
    """
    keep = keep if keep is not None else MESSAGE_KEYS
    elems = parse_envelopes(messages).select(*keep, "env_status", F.explode_outer("elements").alias("e"))
    lines = elems.select(*keep, "env_status", F.col("e.pos").cast("int").alias("pos"), "e.is_object",
                         F.when(F.col("e.is_object"), F.col("e.record")).alias("line"))
    status = (F.when(F.col("env_status") != R.OK, F.col("env_status"))
              .when(F.col("pos").isNull(), F.lit(R.BLANK))
              .when(~F.col("is_object"), F.lit(R.NOT_OBJECT))
              .otherwise(F.col("status")))
    return R.parse_lines(lines).withColumn("status", status).drop("env_status", "is_object")


def envelope_rejects(messages: DataFrame) -> DataFrame:
    """Message- and element-level rejects: topic, partition, offset, pos (NULL for a message), reason."""
    return R.rejects(parse_messages(messages), MESSAGE_KEYS + ["pos"])
