"""Splitting raw log lines and turning text tokens into typed values.

Tokens are converted the way the JVM's ``Integer.parseInt`` and
``Double.parseDouble`` read them, and anything those parsers reject becomes
0. Spark's own ``try_cast`` is more lenient (it trims integers and accepts
``nan`` or ``inf``), so every cast is guarded by a pattern that states the
accepted grammar. All of it stays inside JVM expressions.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.schema import LOG_FIELDS, LONGITUDE_INDEX, N_FIELDS

# Integer tokens: optional sign, then one or more Unicode decimal digits. The
# JVM parser reads UTF-16 units, so it knows only digits up to U+FFFF.
LAST_DIGIT = 0xFFFF
INT_TOKEN = r"\A[+-]?[\p{Nd}&&[\x{0}-\x{FFFF}]]+\z"
ASCII_INT_TOKEN = r"\A[+-]?[0-9]+\z"

# Double tokens after trimming: a decimal or hexadecimal floating literal with
# an optional f/F/d/D suffix, or NaN / Infinity with an optional sign.
DOUBLE_TOKEN = (
    r"\A[+-]?(NaN|Infinity"
    r"|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)\z"
)

# Characters up to U+0020 at either end are dropped before reading a double.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


@functools.cache
def _unicode_digits() -> tuple[str, str]:
    """Every non-ASCII decimal digit that the JVM parser knows and its ASCII equivalent."""
    src, dst = [], []
    for cp in range(0x80, LAST_DIGIT + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def split_fields(value: Column | str) -> Column:
    """Split a line at every comma, keeping empty and trailing fields."""
    col = F.col(value) if isinstance(value, str) else value
    return F.split(col, ",", -1)


def int_token_is_valid(token: Column) -> Column:
    """True where ``token`` reads as a 32-bit integer."""
    src, dst = _unicode_digits()
    return token.rlike(INT_TOKEN) & F.translate(token, src, dst).try_cast("int").isNotNull()


def double_token_is_valid(token: Column) -> Column:
    """True where ``token`` is a decimal or hexadecimal literal that reads as a double."""
    return F.regexp_replace(token, _EDGE_CONTROL, "").rlike(DOUBLE_TOKEN)


def coerce_int(token: Column) -> Column:
    """Read ``token`` as INT; empty, padded, fractional or overflowing text gives 0."""
    src, dst = _unicode_digits()
    parsed = (
        F.when(token.rlike(ASCII_INT_TOKEN), token.try_cast("int"))
        .when(token.rlike(INT_TOKEN), F.translate(token, src, dst).try_cast("int"))
    )
    return F.coalesce(parsed, F.lit(0))


def coerce_double(token: Column) -> Column:
    """Read ``token`` as DOUBLE; anything that is not a floating literal gives 0.0.

    Spark's cast agrees with the JVM parser on every token it reads as a
    finite number, so that common case costs one cast. Tokens it rejects or
    reads as NaN or infinity (it also accepts ``nan`` and ``inf``, and it
    rejects the f/F/d/D suffix) go through the full grammar check.
    """
    fast = token.try_cast("double")
    finite = fast.isNotNull() & ~F.isnan(fast) & (F.abs(fast) != F.lit(float("inf")))
    trimmed = F.regexp_replace(token, _EDGE_CONTROL, "")
    unsuffixed = F.regexp_replace(trimmed, r"(?<=[0-9.])[fFdD]\z", "")
    slow = F.when(trimmed.rlike(DOUBLE_TOKEN), unsuffixed.try_cast("double"))
    return F.coalesce(F.when(finite, fast).otherwise(slow), F.lit(0.0))


def typed_field(fields: Column, index: int) -> Column:
    """Field ``index`` of a split line, typed as the log schema says."""
    name, kind = LOG_FIELDS[index]
    token = F.get(fields, index)
    if kind == "int":
        return coerce_int(token)
    if kind == "double":
        return coerce_double(token)
    return token


def typed_columns(fields: Column, longitude_name: str = "longitude") -> list[Column]:
    """The 85 typed, named columns of a split line with at least 85 fields."""
    cols = []
    for i in range(N_FIELDS):
        name = longitude_name if i == LONGITUDE_INDEX else LOG_FIELDS[i][0]
        cols.append(typed_field(fields, i).alias(name))
    return cols


def coerce_int_columns(df, cols: list[str]):
    """Replace string columns ``cols`` of ``df`` with their INT readings."""
    return df.withColumns({c: coerce_int(F.col(c)) for c in cols})


def coerce_double_columns(df, cols: list[str]):
    """Replace string columns ``cols`` of ``df`` with their DOUBLE readings."""
    return df.withColumns({c: coerce_double(F.col(c)) for c in cols})
