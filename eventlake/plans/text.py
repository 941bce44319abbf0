"""Jobs over text: readings files (year and value per line) and the text topic (word counts).

Readings lines are ``YEAR VALUE``. A line is split at every single space (a trailing run of empty tokens
is dropped); it is kept when its first two tokens are integers (optional sign, ASCII digits, 32-bit) and
the second is not the missing-value sentinel ``999``. The sentinel test is on text, so ``0999`` is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregate as A
from ..operators import heavy
from ..operators import sinks
from ..session import new_work_path
from ..sources.tables import read_table

MISSING = "999"
LINE_KEYS = ["file_path", "line_no"]
INT_TOKEN = r"^[+-]?[0-9]+\z"


def parse_readings(lines: DataFrame, missing: str = MISSING) -> tuple[DataFrame, DataFrame]:
    """(kept ``file_path, line_no, year, value``, rejects ``file_path, line_no, reason``).

    Sentinel lines are dropped without being rejected.
    """
    body = F.regexp_replace("line", r" +\z", "")
    toks = F.split(body, " ")
    first, second = F.get(toks, 0), F.get(toks, 1)
    year = F.when(F.regexp_like(first, F.lit(INT_TOKEN)), first.try_cast("int"))
    value = F.when(F.regexp_like(second, F.lit(INT_TOKEN)), second.try_cast("int"))
    reason = (F.when(F.size(toks) < 2, F.lit("too_few_tokens"))
              .when(year.isNull(), F.lit("bad_year"))
              .when(value.isNull(), F.lit("bad_value")))
    parsed = lines.select(*LINE_KEYS, year.alias("year"), value.alias("value"),
                          reason.alias("reason"), (second == F.lit(missing)).alias("_missing"))
    kept = parsed.filter(F.col("reason").isNull() & ~F.col("_missing")).select(
        *LINE_KEYS, "year", "value")
    rejects = parsed.filter(F.col("reason").isNotNull()).select(*LINE_KEYS, "reason")
    return kept, rejects


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer (year, value) pairs of the readings lines, sentinel and bad lines left out."""
    return parse_readings(read_table(spark, data_dir, "reading_lines"))[0]


def max_by_year(kept: DataFrame) -> DataFrame:
    return kept.groupBy("year").agg(F.max("value").alias("max_value"))


def max_reading_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest reading per year, written as ``(year,max_value)`` lines and read back.

    Rejected lines are written beside the result.
    """
    kept, rejects = parse_readings(read_table(spark, data_dir, "reading_lines"))
    out = new_work_path(spark, "max-reading")
    rejects.write.parquet(f"{out}/rejects")
    sinks.write_text_pairs(max_by_year(kept), "year", "max_value", f"{out}/pairs")
    back = sinks.read_text_pairs(spark, f"{out}/pairs")
    return back.select(F.col("key").cast("int").alias("year"), F.col("value").cast("int").alias("max_value"))


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each white-space separated word over all lines of the text topic, case kept."""
    return A.word_count(read_table(spark, data_dir, "text_log"), A.words)


def lowered_tokens(lines: DataFrame) -> DataFrame:
    """Lower-cased single-space tokens of every non-null line, one row per token."""
    return (lines.filter(F.col("value").isNotNull())
            .select(F.explode(A.space_tokens(A.lower_full(F.col("value")))).alias("word")))


def approx_heavy_words(spark: SparkSession, data_dir: str, support: float = 0.005) -> DataFrame:
    """Words holding at least ``support`` of all tokens, without a count for every word.

    See :func:`eventlake.operators.heavy.heavy_hitters`.
    """
    return heavy.heavy_hitters(lowered_tokens(read_table(spark, data_dir, "text_log")), "word",
                               support)


# SQL (DuckDB) stating the expected results over the raw text tables, to check the jobs above.

# Kept readings: two integer tokens split at single spaces, the second not the sentinel 999.
READINGS_SQL = r"""
WITH t AS (
  SELECT file_path, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS toks FROM reading_lines
)
SELECT file_path, line_no, CAST(toks[1] AS INTEGER) AS year, CAST(toks[2] AS INTEGER) AS value
FROM t
WHERE len(toks) >= 2
  AND regexp_full_match(toks[1], '[+-]?[0-9]+') AND TRY_CAST(toks[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(toks[2], '[+-]?[0-9]+') AND TRY_CAST(toks[2] AS INTEGER) IS NOT NULL
  AND toks[2] <> '999'
"""

# Largest kept reading per year.
MAX_READING_PER_YEAR_SQL = f"SELECT year, max(value) AS max_value FROM ({READINGS_SQL}) GROUP BY year"

# Words of all text lines split on ASCII white space, case kept.
WORDS_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM text_log
  WHERE value IS NOT NULL
) WHERE word <> '' GROUP BY word
"""
