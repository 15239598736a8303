"""Shareable event copies against Python's own HMAC and a plain reading of URLs."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from clicktrail.operators.pseudonyms import IDENTIFYING, PAGE_URLS, bare_url, hide_identities, pseudonym
from clicktrail.plans.event_log import shareable_event_log
from clicktrail.schema import EVENT_COLUMNS

from .helpers import rows_of


@pytest.mark.parametrize("secret", [b"short", b"x" * 64, b"long" * 40])  # made up for the test
def test_pseudonyms_are_keyed_hashes(spark, secret):
    values = ["", "a", "A", "é ", None]
    got = spark.createDataFrame([(v,) for v in values], "v string").select("v", pseudonym(F.col("v"), secret)).collect()
    assert dict(map(tuple, got)) == {
        v: None if v is None else hmac.new(secret, v.encode(), hashlib.sha256).hexdigest() for v in values}


def test_bare_urls(spark):
    # The user names and passwords are made up for the test.
    wanted = {"https://me:pw@wiki.example.org/a?q=b": "https://wiki.example.org/a", "http://a@b@c": "http://c",
              "http://c/x@y": "http://c/x@y", "me@c/x#?": "me@c/x", "?": "", "": "", None: None,
              "http://a?b@c/": "http://a", "x http://a@b": "x http://a@b"}
    rows = spark.createDataFrame([(u,) for u in wanted], "u string").select("u", bare_url(F.col("u"))).collect()
    assert dict(map(tuple, rows)) == wanted


def test_copy_tells_visitors_apart_and_keeps_the_rest(spark, odd):
    log = spark.read.parquet(f"{odd}/event_log.parquet")
    copy = shareable_event_log(spark, odd, secret=b"made up for the test")
    assert copy.columns == EVENT_COLUMNS
    kept = [c for c in EVENT_COLUMNS if c not in IDENTIFYING + PAGE_URLS]
    assert rows_of(copy.select(*kept)) == rows_of(log.select(*kept))
    for column in IDENTIFYING:
        sizes = [sorted(r["count"] for r in t.where(f"{column} IS NOT NULL").groupBy(column).count().collect())
                 for t in (log, copy)]
        assert sizes[0] == sizes[1]
        assert copy.join(log.select(column).distinct(), column).count() == 0
    assert rows_of(copy) == rows_of(hide_identities(log, b"made up for the test"))
