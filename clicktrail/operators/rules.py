"""Ordered regular-expression rules compiled into one CASE expression.

A rule table is configuration: it is read once into the driver (its size is
checked) and turned into a ``CASE WHEN`` chain.  The first matching rule's
index is computed once per row and each output field picks its value by that
index, so every row is matched against the rules a single time, inside
generated code, with no join and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F


def whole_match(pattern: str) -> str:
    """Make ``pattern`` match the whole text only, like Java's ``matches()``.

    ``$`` inside the pattern may still match before a trailing newline, but
    the added ``\\z`` then fails, so a trailing newline never matches.
    """
    return r"\A(?:" + pattern + r")\z"


def first_match_index(text: Column, patterns: Sequence[str]) -> Column:
    """Index of the first pattern found in ``text`` (regex search), else null."""
    chain = None
    for i, p in enumerate(patterns):
        cond = text.rlike(p)
        chain = F.when(cond, F.lit(i)) if chain is None else chain.when(cond, F.lit(i))
    return chain if chain is not None else F.lit(None).cast("int")


def pick(index: Column, values: Sequence[Column | None]) -> Column:
    """The value of the rule at ``index``; null for no rule or a missing value."""
    chain = None
    for i, v in enumerate(values):
        if v is None:
            continue
        chain = F.when(index == i, v) if chain is None else chain.when(index == i, v)
    return chain if chain is not None else F.lit(None)
