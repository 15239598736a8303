"""Page URL checks and path extraction.

A URL has the form ``scheme://authority[path][?query][#fragment]``.  Its path
is the text between the authority and the first ``?`` or ``#``, with ``%XX``
escapes decoded as UTF-8 and ``+`` kept as a plus sign.  URLs that contain a
space, an ASCII control character or a ``%`` that does not start an escape
are damaged and have no path; so do escapes that do not decode to valid
UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Space or an ASCII control character.
DAMAGING_CHARS = r"[\x00-\x20\x7F]"
# A percent sign that does not start a two-digit hexadecimal escape.
BROKEN_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
# scheme "://" authority, then the path up to the first '?' or '#'.
URL_SHAPE = r"\A[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"

_HEX = "[0-9A-Fa-f]"
_CONT = "%[89ABab]" + _HEX
# Escaped byte sequences that form one valid UTF-8 character.
VALID_UTF8_ESCAPE = "(?:" + "|".join([
    "%[0-7]" + _HEX,
    "%(?:[Cc][2-9A-Fa-f]|[Dd]" + _HEX + ")" + _CONT,
    "%[Ee]0%[ABab]" + _HEX + _CONT,
    "%(?:[Ee][1-9A-Ca-c]|[Ee][EeFf])" + _CONT + _CONT,
    "%[Ee][Dd]%[89]" + _HEX + _CONT,
    "%[Ff]0%[9ABab]" + _HEX + _CONT + _CONT,
    "%[Ff][1-3]" + _CONT + _CONT + _CONT,
    "%[Ff]4%8" + _HEX + _CONT + _CONT,
]) + ")"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_is_damaged(url: Column | str) -> Column:
    """True for a non-null URL with a space, a control character or a bad escape."""
    url = _col(url)
    return url.isNotNull() & (url.rlike(DAMAGING_CHARS) | url.rlike(BROKEN_ESCAPE))


def raw_url_path(url: Column | str) -> Column:
    """The still-escaped path of a well-formed URL, else null."""
    url = _col(url)
    ok = url.rlike(URL_SHAPE) & ~url_is_damaged(url)
    return F.when(ok, F.regexp_extract(url, URL_SHAPE, 1))


def decode_path(raw: Column | str) -> Column:
    """Decode ``%XX`` escapes as UTF-8, keeping ``+``; null on invalid UTF-8."""
    raw = _col(raw)
    escapes_valid = ~F.regexp_replace(raw, VALID_UTF8_ESCAPE, "").contains("%")
    return F.when(escapes_valid, F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))))


def url_path(url: Column | str) -> Column:
    """The decoded path of a page URL, or null when the URL has none."""
    return decode_path(raw_url_path(url))
