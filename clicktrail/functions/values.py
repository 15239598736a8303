"""Parsing of request values sent as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Leading or trailing white space.
_EDGE_SPACE = r"\A\s+|\s+\z"
# A base-10 integer with an optional sign.
_INTEGER = r"\A[+-]?[0-9]+\z"
# A base-10 integer below zero ("-0" is zero).
_NEGATIVE_INTEGER = r"\A-0*[1-9][0-9]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text: Column | str) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def parse_int(text: Column | str) -> Column:
    """A base-10 integer within INT range, else null (``''``, ``NaN``, overflow)."""
    t = trimmed(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def is_negative_integer(text: Column | str) -> Column:
    """True when the trimmed text is an integer below zero, of any magnitude."""
    return F.coalesce(trimmed(text).rlike(_NEGATIVE_INTEGER), F.lit(False))


def identity_hashes(*columns: str) -> list[Column]:
    """Two 64-bit hashes that are both equal only for rows equal in all columns, null equal to null."""
    # Hashing skips nulls, so that their places are hashed too.
    exact = [c for name in columns for c in (F.col(name), F.col(name).isNull())]
    return [F.xxhash64(F.lit(i), *exact) for i in range(2)]
