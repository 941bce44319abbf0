"""Row-key and salt expressions.

A row key starts with the event time, so a key range is a time range. Salts spread sequential keys over
buckets; each salt here is a column expression, so a whole DataFrame is keyed in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Row keys pad the id with this character up to this many characters.
ID_PAD_CHAR = "x"
ID_PAD_WIDTH = 17
# Prefix that marks a time part taken from a scalar ts instead of an end date.
SCALAR_TS_PREFIX = "3"
# Characters removed from a ts end text to give the digits of the time part.
TIME_SEPARATORS = "- :"

_TWO_32 = 4294967296


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_id(id_text: Column | str) -> Column:
    """Id right-padded with ``x`` to at least 17 characters; longer ids stay whole."""
    i = _col(id_text)
    return F.rpad(i, F.greatest(F.lit(ID_PAD_WIDTH), F.char_length(i)), F.lit(ID_PAD_CHAR))


def row_key(time_part: Column | str, id_text: Column | str) -> Column:
    """Time-ordered row key: the time part followed by the padded id."""
    return F.concat(_col(time_part), pad_id(id_text))


def end_time_digits(end_text: Column | str) -> Column:
    """Time part of an end date such as ``2025-03-01 00:06:39``: the text without ``-``, space and ``:``."""
    return F.translate(_col(end_text), TIME_SEPARATORS, "")


def scalar_time_part(ts_text: Column | str) -> Column:
    """Time part of a scalar ts: the prefix ``3`` followed by the value's text."""
    return F.concat(F.lit(SCALAR_TS_PREFIX), _col(ts_text))


def display_key(key: Column | str) -> Column:
    """Row key without its trailing padding; an inner ``x`` stays."""
    return F.regexp_replace(_col(key), r"x+\z", "")


def hash_bucket(key: Column | str, n: int = 10) -> Column:
    """One-byte polynomial hash salt of a key.

    Starting from 1, every UTF-8 byte b of the key (signed, -128..127) folds in as ``h = 31 * h + b`` with
    32-bit two's-complement wrap-around. The bucket is ``|h| mod n`` with ``|-2^31| = 2^31``. The fold runs in
    BIGINT modulo 2^32, so no step overflows; ``min(h, 2^32 - h)`` is then the absolute value of the
    signed 32-bit number. Read as Latin-1, each byte is one character. Bytes from 128 on are negative; the 256 that
    each is too large by only matters for keys that have such bytes.
    """
    if not 1 <= n <= 256:
        raise ValueError("bucket count must lie in 1..256")
    key = _col(key)

    def folded(text: Column, byte) -> Column:
        return F.aggregate(F.split(text, ""), F.lit(1).cast("bigint"),
                           lambda acc, c: (acc * 31 + byte(F.ascii(c))).bitwiseAND(F.lit(_TWO_32 - 1)))

    wide = folded(F.decode(F.encode(key, "UTF-8"), "ISO-8859-1"), lambda b: b - F.when(b > 127, 256).otherwise(0))
    h = (F.when(key == "", F.lit(1).cast("bigint"))
         .when(F.octet_length(key) == F.char_length(key), folded(key, lambda b: b)).otherwise(wide))
    return (F.least(h, F.lit(_TWO_32) - h) % n).cast("int")


def is_digit_text(text: Column | str) -> Column:
    """True when the text is one or more ASCII digits."""
    return F.regexp_like(_col(text), F.lit(r"^[0-9]+\z"))


def modulo_bucket(time_part: Column | str, n: int = 4) -> Column:
    """Modulo salt: the time part read as a decimal integer, modulo ``n``; NULL unless all ASCII digits.

    The remainder is folded digit by digit, so time parts of any length are exact.
    """
    if n < 1:
        raise ValueError("bucket count must be positive")
    t = _col(time_part)
    digits = F.transform(F.split(t, ""), lambda c: F.ascii(c) - 48)
    folded = F.aggregate(digits, F.lit(0).cast("bigint"), lambda acc, d: (acc * 10 + d) % n)
    return F.when(is_digit_text(t), folded.cast("int"))


def salted_key(bucket: Column | str, key: Column | str) -> Column:
    """Binary key made of one prefix byte holding the bucket, followed by the key's UTF-8 bytes."""
    prefix = F.unhex(F.lpad(F.hex(_col(bucket).cast("int")), 2, "0"))
    return F.concat(prefix, F.encode(_col(key), "UTF-8"))


def salt_prefix(salted: Column | str) -> Column:
    """Bucket held in the first byte of a salted key, as an unsigned integer."""
    return F.conv(F.hex(F.substring(_col(salted), 1, 1)), 16, 10).cast("int")


def unsalted_key(salted: Column | str) -> Column:
    """Original key: the bytes after the one-byte prefix, decoded as UTF-8."""
    s = _col(salted)
    return F.decode(F.substring(s, 2, F.octet_length(s)), "UTF-8")


def hash_bucket_of(key: str, n: int = 10) -> int:
    """:func:`hash_bucket` of one literal key, for pruning a point lookup to its bucket."""
    h = 1
    for b in key.encode("utf-8"):
        h = (31 * h + (b - 256 if b >= 128 else b)) % _TWO_32
    return min(h, _TWO_32 - h) % n
