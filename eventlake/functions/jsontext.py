"""Column expressions for JSON text: strict validation, field maps and the cell text encoding.

Everything here returns a ``Column`` built from Spark's own JSON and variant functions, so the work runs
inside the JVM next to the scan and keeps whole-stage code generation where Spark offers it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make a string value look like JSON; such strings are stored with their quotes.
JSON_LOOKING = r"[\[{]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compute_once(df, **cols: Column):
    """Add columns whose expressions are evaluated exactly once per row.

    The optimizer may push a filter below a projection and inline the projected expression into the
    filter, which repeats an expensive parse for every reference. Expressions evaluated inside a
    generator (``inline`` of a one-element array) are computed once per row, and a filter on their
    output cannot move below the generator.
    """
    packed = F.struct(*[c.alias(name) for name, c in cols.items()])
    return df.select("*", F.inline(F.array(packed)))


def is_blank(text: Column | str) -> Column:
    """True for a line that is empty or holds only white space."""
    return F.regexp_like(F.coalesce(_col(text), F.lit("")), F.lit(r"(?U)^\s*$"))


# Spark's JSON functions rewrite numbers (1.50 becomes 1.5). So numbers are parsed as strings that start
# with this private-use character, which comes off again when their text is read. Where a text holds the
# character itself, a second one follows it until then, so that it can't pass for a mark.
NUMBER_MARK = "\ue000"
OWN_MARK = "\ue000\ue001"
# The character as an escape in JSON text: after an even number of backslashes, which belong to each other.
_ESCAPED_MARK = r"(?<!\\)((?:\\\\)*+)\\u[eE]000"
# What comes before the next number outside strings (any strings are passed over whole), then a number that
# is valid JSON and neither part of a longer word nor an object key.
_NEXT_NUMBER = (r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![\w.+-])(?!\s*+:)")


def mark_numbers(text: Column | str) -> Column:
    """JSON text with every number outside strings turned into a marked string."""
    text = _col(text)
    own = F.regexp_replace(F.replace(text, F.lit(NUMBER_MARK), F.lit(OWN_MARK)), _ESCAPED_MARK, f"$1{OWN_MARK}")
    text = F.when(F.regexp_like(text, F.lit(rf"{NUMBER_MARK}|\\u[eE]000")), own).otherwise(text)
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{NUMBER_MARK}$2"')


# A string with a bracket in it, after any strings without one. An escaped bracket counts too.
_BRACKET_IN_STRING = (r'\A[^"]*+(?:"[^"\\\[{]*+(?:\\.[^"\\\[{]*+)*+"[^"]*+)*+"[^"\\\[{]*+(?:\\.[^"\\\[{]*+)*+[\[{]'
                      r"|\\u00[57][bB]")


def has_bracket_in_string(text: Column | str) -> Column:
    """True if a string or name in a JSON text may hold ``[`` or ``{``.

    If none does, a field text with a bracket is that of an array or object, whatever its JSON type says.
    """
    return F.regexp_like(_col(text), F.lit(_BRACKET_IN_STRING))


def unmark(text: Column) -> Column:
    """Plain or JSON text with marked numbers as they were written."""
    bare = F.regexp_replace(F.regexp_replace(text, f'"{NUMBER_MARK}([-0-9][^"]*)"', "$1"),
                            f"^{NUMBER_MARK}(?=[-0-9])", "")
    return F.when(F.contains(text, F.lit(NUMBER_MARK)), F.replace(bare, F.lit(OWN_MARK), F.lit(NUMBER_MARK))) \
        .otherwise(text)


def is_number(v: Column) -> Column:
    """True for a variant that was a number in the source; it is a marked string now."""
    return (F.schema_of_variant(v) == "STRING") & F.regexp_like(F.try_variant_get(v, "$", "string"),
                                                                F.lit(f"^{NUMBER_MARK}[-0-9]"))


def is_string(v: Column) -> Column:
    """True for a variant that was a string in the source, not a marked number."""
    return (F.schema_of_variant(v) == "STRING") & ~is_number(v)


def single_json_parts(marked: Column | str) -> Column:
    """Wrapped parse of a text from which :func:`single_json_value` reads its one JSON value.

    ``marked`` comes from :func:`mark_numbers`. ``try_parse_json`` already rejects bad syntax and objects
    that repeat a key, but it stops reading after the first value. Wrapping the text as the first element of
    an array with a sentinel second element makes trailing content visible: ``[text<LF>,0]`` must hold
    exactly ``[value, 0]``. The text can't fake the sentinel, as its own numbers are marked. Select the part
    in one projection (or :func:`compute_once`) and derive the value from it, so the text is parsed once.
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(marked), F.lit("\n,0]")))


def single_json_value(wrapped: Column) -> Column:
    """Variant of the one JSON value of a text, or NULL when it is not exactly one value."""
    ok = ((F.to_json(F.try_variant_get(wrapped, "$[1]", "variant")) == "0")
          & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_single_json(text: Column | str) -> Column:
    """Variant (numbers marked) of the one JSON value in ``text``; NULL when it is not exactly one value."""
    return single_json_value(single_json_parts(mark_numbers(text)))


def parse_cells(df, **texts: Column):
    """Add a column with :func:`parse_single_json` of each text. Every text is marked and parsed once."""
    wrapped = compute_once(df, **{f"_w{name}": single_json_parts(mark_numbers(text)) for name, text in texts.items()})
    return compute_once(wrapped, **{name: single_json_value(F.col(f"_w{name}")) for name in texts}) \
        .drop(*[f"_w{name}" for name in texts])


def first_char(text: Column | str) -> Column:
    """First character after leading white space; for one valid JSON value it names the value's type:
    ``{`` object, ``[`` array, ``"`` string, ``t``/``f`` boolean, ``n`` null, else a number."""
    return F.regexp_extract(_col(text), r"^\s*(\S)", 1)


# An escaped UTF-16 surrogate pair (a character outside the Basic Multilingual Plane) after an even number of
# backslashes: after an odd number its own backslash would be escaped.
_SURROGATE_PAIR = r"(?<=(?<!\\)(?:\\\\){0,64})\\u(D[89ABab][0-9A-Fa-f]{2})\\u(D[C-Fc-f][0-9A-Fa-f]{2})"


def unescape_surrogates(text: Column) -> Column:
    """Write characters outside the Basic Multilingual Plane (such as emoji) as themselves.

    Spark's JSON writer re-emits them as escaped surrogate pairs (``\\uD83D\\uDE42``) when it
    regenerates nested JSON; stored text keeps every non-ASCII character unescaped. Only texts that
    contain such an escape are rewritten.
    """
    pairs = F.array_distinct(F.regexp_extract_all(text, F.lit(_SURROGATE_PAIR), 0))
    fixed = F.aggregate(pairs, text, lambda acc, m: F.replace(acc, m, F.decode(
        F.unhex(F.concat(F.substring(m, 3, 4), F.substring(m, 9, 4))), "UTF-16BE")))
    has_escape = F.regexp_like(text, F.lit(r"\\u[Dd][89ABab]"))
    return F.when(has_escape, fixed).otherwise(text)


def field_texts(text: Column | str) -> Column:
    """Top-level fields of a JSON object as ``map<string,string>``, in source order.

    Strings come back unquoted and unescaped; numbers and booleans as written; arrays and objects as
    compact JSON with keys in source order and non-ASCII characters unescaped; JSON null as NULL.
    """
    return F.transform_values(marked_field_texts(mark_numbers(text)), lambda _, t: unmark(t))


def _plain_keys(fields: Column, marked: Column) -> Column:
    """A map whose names may hold the mark character, with the names as written."""
    return F.when(F.contains(marked, F.lit(OWN_MARK)), F.transform_keys(fields, lambda k, _: unmark(k))) \
        .otherwise(fields)


def marked_field_texts(marked: Column | str) -> Column:
    """:func:`field_texts` of a text whose numbers are marked; the texts are still marked."""
    return _plain_keys(F.from_json(_col(marked), "map<string,string>"), _col(marked))


def child_text(text: Column, name: str) -> Column:
    """The entry ``name`` of :func:`field_texts` of a JSON object."""
    return unmark(marked_field_texts(mark_numbers(text))[name])


def field_variants(parsed: Column, marked: Column | str) -> Column:
    """Top-level fields of a parsed object as ``map<string,variant>`` (for their JSON types).

    ``marked`` is the text that ``parsed`` was read from.
    """
    return _plain_keys(F.try_variant_get(parsed, "$", "map<string,variant>"), _col(marked))


def quote_json_string(v: Column) -> Column:
    """JSON text of a variant string: quoted, with quote, backslash and control characters escaped."""
    return unmark(F.to_json(v))


def encode_cell(text: Column, v: Column) -> Column:
    """Stored text of one field value, or NULL when the field stores no cell.

    ``text`` is the field's entry in :func:`field_texts`, ``v`` its variant. Null values and empty arrays
    store nothing; a string that contains ``[`` or ``{`` is stored as its quoted JSON text; every other
    value is stored as :func:`field_texts` gives it. The JSON type is only looked up for texts that
    contain a bracket, the only ones whose type changes the stored text.
    """
    needs_type = F.regexp_like(text, F.lit(JSON_LOOKING))
    return (
        F.when(text.isNull(), F.lit(None))
        .when(needs_type & (F.schema_of_variant(v) == "STRING"), quote_json_string(v))
        .when(needs_type & (text == "[]"), F.lit(None))
        .when(needs_type, unescape_surrogates(text))
        .otherwise(text)
    )


def encode_plain_cell(text: Column) -> Column:
    """:func:`encode_cell` for a field of a record none of whose strings holds a bracket."""
    container = F.startswith(text, F.lit("{")) | F.startswith(text, F.lit("["))
    return F.when(container, F.when(text != "[]", unescape_surrogates(text))).otherwise(text)


def json_text(text: Column, v: Column) -> Column:
    """Field value as JSON text, strings always quoted and JSON null as the empty string."""
    return (
        F.when(F.schema_of_variant(v) == "VOID", F.lit(""))
        .when(is_string(v), quote_json_string(v))
        .otherwise(unescape_surrogates(text))
    )


def variant_text(v: Column) -> Column:
    """Plain text of a variant scalar: a string unquoted, a number or boolean as JSON text."""
    return unmark(F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
                  .otherwise(F.to_json(v)))


def string_at(v: Column, path: str) -> Column:
    """The text at a path of a variant if that is a string in the source, else NULL."""
    text = F.try_variant_get(v, path, "string")
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when((kind == "STRING") & ~F.regexp_like(text, F.lit(f"^{NUMBER_MARK}[-0-9]")), unmark(text))


def scalar_text(text: Column, v: Column) -> Column:
    """Field value as plain text: a string unquoted, anything else as compact JSON; JSON null is NULL."""
    s = F.schema_of_variant(v)
    return (F.when(s == "VOID", F.lit(None)).when(s == "STRING", text)
            .otherwise(unescape_surrogates(text)))
