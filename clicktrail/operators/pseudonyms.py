"""Event copies for outside analysts: visitors can be told apart but not recognised."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, functions as F

from ..schema import EVENT_COLUMNS

IDENTIFYING = ("partyId", "sessionId", "pageViewId", "remoteHost")
PAGE_URLS = ("referer", "location")
_HASH_BLOCK = 64  # bytes that SHA-256 takes at a time


def pseudonym(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text in hexadecimal; null stays null.

    Without the secret nobody can test whether a pseudonym stands for a given value.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > _HASH_BLOCK else secret).ljust(_HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def bare_url(url: Column) -> Column:
    """A URL without query, fragment, user name and password."""
    page = F.regexp_extract(url, r"\A[^?#]*", 0)
    return F.regexp_replace(page, r"\A([A-Za-z][A-Za-z0-9+.-]*://)[^/]*@", "$1")


def hide_identities(events: DataFrame, secret: bytes) -> DataFrame:
    """Events with pseudonyms for visitors, sessions, page views and hosts, and with bare URLs.

    A column's equal values share a pseudonym, also in later runs with the same
    secret.  Columns have pseudonyms of their own.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    hidden = {c: pseudonym(F.col(c), secret + c.encode()) for c in IDENTIFYING}
    hidden |= {c: bare_url(F.col(c)) for c in PAGE_URLS}
    return events.select(*[hidden.get(c, F.col(c)).alias(c) for c in EVENT_COLUMNS])
