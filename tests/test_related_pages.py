"""Classes read in the same sessions, long sessions included."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from clicktrail.operators.related import related_pages

SCHEMA = "sessionId string, javaPackage string, javaType string, eventType string"


def test_long_sessions_are_split_and_count_in_full(spark):
    sessions = {"long": range(60), "odd": range(1, 60, 2), "short": [3, 4], "single": [5]}
    rows = [(s, "p", f"T{i:02}", "pageView") for s, pages in sessions.items() for i in pages] * 2
    rows += [(None, "p", "T01", "pageView"), ("short", None, "T01", "pageView"), ("short", "p", "T09", "click")]
    pairs = Counter(pair for pages in sessions.values() for pair in permutations(pages, 2))
    wanted = set()
    for page in range(60):
        others = sorted((-n, b) for (a, b), n in pairs.items() if a == page)[:10]
        wanted |= {(f"T{page:02}", rank, f"T{b:02}", -n) for rank, (n, b) in enumerate(others, 1)}
    events = spark.createDataFrame(rows, SCHEMA)
    for chunk_pages in (7, 1000):
        got = related_pages(events, chunk_pages=chunk_pages).collect()
        assert {(r["java_type"], r["rank"], r["related_type"], r["sessions"]) for r in got} == wanted
        assert len(got) == len(wanted)


def test_pairs_of_one_session_spread_over_tasks(spark):
    events = spark.range(3000).select(F.lit("s").alias("sessionId"), F.lit("p").alias("javaPackage"),
                                      F.col("id").cast("string").alias("javaType"),
                                      F.lit("pageView").alias("eventType"))
    got = related_pages(events)
    assert got.count() == 30_000
    assert got.where("sessions <> 1").count() == 0
