"""Every value inside JSON records, at any depth, with its path.

A record is walked level by level inside one expression: each step replaces the objects and arrays found last by
what they hold, until none is left. So records of any depth take one pass, in the JVM and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsontext as J

#: How the schemas of objects and arrays begin.
OBJECT, ARRAY = "OBJ", "ARR"


def json_kind(node: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``, for an entry of :func:`json_values`."""
    marked = F.regexp_like(F.try_variant_get(node["v"], "$", "string"), F.lit(f"^{J.NUMBER_MARK}[-0-9]"))
    return (F.when(node["schema"] == OBJECT, "object").when(node["schema"] == ARRAY, "array")
            .when(node["schema"] == "VOI", "null").when(node["schema"] == "BOO", "boolean")
            .when(marked, "number").otherwise("string"))


def _members(node: Column, numbered: bool) -> Column:
    """What an object or array holds: each member's path, value and the beginning of its schema."""
    def entry(path: Column, v: Column) -> Column:
        return F.struct(path.alias("path"), F.substring(F.schema_of_variant(v), 1, 3).alias("schema"), v.alias("v"))

    fields = F.map_entries(F.try_variant_get(node["v"], "$", "map<string,variant>"))
    items = F.try_variant_get(node["v"], "$", "array<variant>")
    return F.when(node["schema"] == OBJECT, F.transform(
        fields, lambda e: entry(F.concat(node["path"], F.lit("."), J.unmark(e["key"])), e["value"]))).otherwise(
        F.transform(items, lambda v, i: entry(
            F.concat(node["path"], F.lit("["), i.cast("string") if numbered else F.lit(""), F.lit("]")), v)))


def json_values(parsed: Column, text: Column, numbered: bool = True) -> Column:
    """All values inside a parsed object, as an array of ``path``, ``schema`` and ``v``.

    A path is ``$``, then ``.name`` for an object's field and ``[i]`` for an array's element, or ``[]`` if they
    aren't ``numbered``. The record itself isn't among them. ``text`` is what was parsed: no value lies deeper
    than it has opening brackets.
    """
    entry = "array<struct<path:string,schema:string,v:variant>>"
    root = F.struct(F.lit("$").alias("path"), F.lit(OBJECT).alias("schema"), parsed.alias("v"))
    start = F.struct(F.array().cast(entry).alias("found"), F.array(root).cast(entry).alias("level"))
    brackets = F.length(F.regexp_replace(text, r"[^\[{]+", ""))

    def deeper(walk: Column, _: Column) -> Column:
        open_ones = F.filter(walk["level"], lambda n: n["schema"].isin(OBJECT, ARRAY))
        inside = F.flatten(F.transform(open_ones, lambda n: _members(n, numbered)))
        return F.when(F.size(walk["level"]) == 0, walk).otherwise(
            F.struct(F.concat(walk["found"], walk["level"]).cast(entry).alias("found"),
                     inside.cast(entry).alias("level")))

    walked = F.aggregate(F.sequence(F.lit(0), brackets), start, deeper, lambda w: F.concat(w["found"], w["level"]))
    return F.slice(walked, 2, F.greatest(F.size(walked) - 1, F.lit(0)))


def json_leaves(records: DataFrame, keys: list[str], text_col: str = "line") -> DataFrame:
    """One row per scalar leaf of parsed records: the key columns, ``path`` and ``json``, its JSON text.

    Empty objects and arrays give none.
    """
    values = records.select(*keys, F.explode(json_values(F.col("_v"), F.col(text_col))).alias("n"))
    leaf = F.col("n")
    number = F.substring(F.try_variant_get("n.v", "$", "string"), 2, 2 ** 31 - 1)
    text = F.when(json_kind(leaf) == "number", number).otherwise(J.unescape_surrogates(J.unmark(F.to_json("n.v"))))
    return values.where(~F.col("n.schema").isin(OBJECT, ARRAY)).select(*keys, "n.path", text.alias("json"))


def value_profile(records: DataFrame, file: str, text_col: str = "line") -> DataFrame:
    """Which paths and kinds of value occur in parsed records, how often and in which files.

    Returns ``path, json_type``, ``occurrences`` of such values, ``records`` with one at least, and the smallest
    and largest ``file`` among those. A record marks the first of its equal entries, so counting records takes no
    shuffle of its own. Entries are counted for each file first: counts are kept by hash, while the smallest and
    largest file of all entries would have every task sort them.
    """
    found = F.transform(json_values(F.col("_v"), F.col(text_col), numbered=False),
                        lambda n: F.struct(n["path"].alias("path"), json_kind(n).alias("json_type")))
    sorted_values = J.compute_once(records.select(file, text_col, "_v"), found=F.array_sort(found))
    marked = F.transform("found", lambda n, i: F.struct(
        n["path"].alias("path"), n["json_type"].alias("json_type"),
        ((i == 0) | (F.get("found", i - 1) != n)).cast("long").alias("first")))
    per_file = sorted_values.select(F.col(file).alias("file"), F.inline(marked)).groupBy("path", "json_type", "file").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("first").alias("records"))
    return per_file.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("records").alias("records"),
        F.min("file").alias("first_file"), F.max("file").alias("last_file"))
