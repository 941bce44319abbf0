"""Filters over keyed-table rows, built as Column expressions.

Values are bytes stored as text, so every comparison is on UTF-8 byte order: ``"10" < "9"``. Operators are
``=``, ``!=``, ``>``, ``<``, ``>=``, ``<=`` and ``no`` (matches no value). Two kinds of test exist:

- a *row test* is a boolean Column over a row (``column_compare``, ``column_regex``, ``all_of``, ...);
  a row that lacks the tested cell passes unless ``keep_missing=False``;
- a *cell test* is a function from a value Column to a boolean Column (``value_compare``,
  ``value_regex``) and keeps individual cells of any column via :func:`filter_cells`.

Unknown operators raise ``ValueError`` instead of silently filtering nothing.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cells import cell

CellTest = Callable[[Column], Column]

_COMPARE = {
    "=": operator.eq,
    "!=": operator.ne,
    ">": operator.gt,
    "<": operator.lt,
    ">=": operator.ge,
    "<=": operator.le,
}
OPERATORS = tuple(_COMPARE) + ("no",)


def _value(family: str, qualifier: str, rows: DataFrame | None = None) -> Column:
    return cell(family, qualifier, rows)


def compare(value: Column, op: str, operand: str) -> Column:
    """``value <op> operand`` on UTF-8 bytes; ``no`` is false for every value."""
    if op == "no":
        return F.lit(False)
    if op not in _COMPARE:
        raise ValueError(f"unknown comparison operator {op!r}; use one of {OPERATORS}")
    return _COMPARE[op](value, F.lit(operand))


def contains_match(value: Column, pattern: str) -> Column:
    """True when the value contains a match of ``pattern`` anywhere; ``.`` also matches a newline."""
    return F.regexp_like(value, F.lit("(?s)" + pattern))


def regex_test(value: Column, op: str, pattern: str) -> Column:
    """``=`` keeps values containing a match, ``!=`` values without one."""
    if op == "=":
        return contains_match(value, pattern)
    if op == "!=":
        return ~contains_match(value, pattern)
    raise ValueError(f"a regular-expression test takes '=' or '!=', not {op!r}")


# Row tests -------------------------------------------------------------------------------------


def _missing_rule(v: Column, test: Column, keep_missing: bool) -> Column:
    # Written as IS NULL / IS NOT NULL with the test, which Parquet accepts as pushed filters on a
    # top-level column, rather than as a coalesce, which it does not.
    return (v.isNull() | test) if keep_missing else (v.isNotNull() & test)


def column_compare(family: str, qualifier: str, op: str, operand: str,
                   keep_missing: bool = True, rows: DataFrame | None = None) -> Column:
    """Row test: the row's cell passes ``<op> operand``; a row without the cell passes by default.

    Pass the ``rows`` being queried to use a stored top-level copy of the cell.
    """
    v = _value(family, qualifier, rows)
    return _missing_rule(v, compare(v, op, operand), keep_missing)


def column_regex(family: str, qualifier: str, pattern: str, keep_missing: bool = True,
                 rows: DataFrame | None = None) -> Column:
    """Row test: the row's cell contains a match of ``pattern``; a row without it passes by default."""
    v = _value(family, qualifier, rows)
    return _missing_rule(v, contains_match(v, pattern), keep_missing)


def cell_equals(family: str, qualifier: str, operand: str, rows: DataFrame | None = None) -> Column:
    """Row test: the cell exists and equals ``operand`` exactly (rows without it fail)."""
    return _value(family, qualifier, rows) == F.lit(operand)


def all_of(*tests: Column) -> Column:
    """Conjunction of row tests; no tests keep every row."""
    return reduce(operator.and_, tests, F.lit(True))


def any_of(*tests: Column) -> Column:
    """Disjunction of row tests; no tests keep every row."""
    if not tests:
        return F.lit(True)
    return reduce(operator.or_, tests)


# Cell tests ------------------------------------------------------------------------------------


def value_compare(op: str, operand: str) -> CellTest:
    """Cell test keeping values that pass ``<op> operand``."""
    compare(F.lit(""), op, operand)  # validates the operator early
    return lambda v: compare(v, op, operand)


def value_regex(op: str, pattern: str) -> CellTest:
    """Cell test keeping values that contain (``=``) or lack (``!=``) a match of ``pattern``."""
    regex_test(F.lit(""), op, pattern)
    return lambda v: regex_test(v, op, pattern)


def filter_cells(rows: DataFrame, test: CellTest) -> DataFrame:
    """Keep only the cells that pass ``test``, in every family and column; drop rows left empty."""
    kept = F.map_filter(
        F.transform_values("cells", lambda fam, quals: F.map_filter(quals, lambda q, v: test(v))),
        lambda fam, quals: F.size(quals) > 0)
    return rows.withColumn("cells", kept).filter(F.size("cells") > 0)
