"""Grouped counts and maxima, word counts and approximate aggregates.

Every aggregation here is a ``groupBy`` whose partial aggregate runs before the shuffle, so a hot key
(a city or a word holding a large share of the rows) is combined on the map side and reaches the
final aggregate as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsontext as J
from ..session import new_work_path
from . import records as R

OBJECT_STATUSES = (R.OK, R.MISSING_ID, R.MISSING_TS)

# Characters that separate words in a batch word count: space, tab, newline, carriage return, form feed.
WORD_SEPARATORS = "[ \\t\\n\\r\\f]+"


def count_by_path(lines: DataFrame, parent: str, child: str, text_col: str = "line",
                  keys: tuple[str, ...] = ("file_path", "line_no")) -> tuple[DataFrame, DataFrame]:
    """Lines per JSON value at ``parent.child``: (counts ``key, n``, rejects ``keys..., reason``).

    Every line that is one JSON object counts, whether or not it is a loadable record. The key is the
    JSON text of the value: strings keep their quotes, JSON null is ``null``. Lines whose ``parent`` is
    not an object holding ``child`` are rejected as ``missing_<child>``; so are lines that are not one
    JSON object, with their parse reason. Each line is parsed once: its key or reason is written to the
    shared folder, and both results are read from there.
    """
    parsed = R.parse_lines(lines, text_col).filter(F.col("status") != R.BLANK)
    key, exists = R.nested_json_key(parent, child)
    is_object = F.col("status").isin(*OBJECT_STATUSES)
    keyed = J.compute_once(parsed.select(*keys, "status", "_v", "_fields"), key=F.when(is_object, key),
                           _has=is_object & F.coalesce(exists, F.lit(False)))
    reason = F.when(~is_object, F.col("status")).when(~F.col("_has"), F.lit(f"missing_{child}"))
    path = new_work_path(lines.sparkSession, "keyed-lines")
    keyed.select(*keys, "key", reason.alias("reason")).write.parquet(path)
    kept = lines.sparkSession.read.parquet(path)
    counts = kept.filter("reason IS NULL").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return counts, kept.filter("reason IS NOT NULL").select(*keys, "reason")


def words(line: Column) -> Column:
    """Words of a line: maximal runs of characters other than ASCII white space."""
    return F.filter(F.split(line, WORD_SEPARATORS), lambda w: w != "")


def space_tokens(line: Column) -> Column:
    """Tokens of a line split at every single space; a trailing run of empty tokens is dropped.

    An empty line gives one empty token and a line of spaces gives none; inner and leading empty tokens
    count as the empty word.
    """
    body = F.regexp_replace(line, r" +\z", "")
    return F.when((line != "") & (body == ""), F.array().cast("array<string>")) \
        .otherwise(F.split(body, " "))


def word_count(lines: DataFrame, tokens) -> DataFrame:
    """Occurrences per word of ``tokens(line)`` over the non-null ``value`` lines."""
    return (lines.filter(F.col("value").isNotNull())
            .select(F.explode(tokens(F.col("value"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def lower_full(text: Column) -> Column:
    """Locale-independent Unicode lower-casing with the full mapping (``İ`` gives ``i`` + dot above)."""
    return F.lower(text)
