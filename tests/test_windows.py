"""Sliding windows: hand-made cases, brute force, and streams equal to batch."""

from __future__ import annotations

import datetime
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F
from clicktrail.streaming.windows import (SlidingCountStream)

SCHEMA = "partyId string, timestamp bigint"
ROWS = [("a", 1000), ("a", 1000), ("b", 5000)]


def _ms(ts: datetime.datetime) -> int:
    return int(ts.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)


def _brute_distinct(pdf: pd.DataFrame, size: int, slide: int) -> dict[int, int]:
    pdf = pdf.dropna(subset=["partyId"])
    first = (pdf.timestamp // slide).min() + 1
    last = (pdf.timestamp // slide).max() + size // slide
    out = {}
    for k in range(first, last + 1):
        end = k * slide
        win = pdf[(pdf.timestamp >= end - size) & (pdf.timestamp < end)]
        out[k * slide] = win.partyId.nunique()
    return out


def _chunks(spark, folder, scratch, parts=4):
    """The event log split by time into ``parts`` files, written for the test
    so that a stream sees several micro-batches in time order."""
    events = spark.read.parquet(f"{folder}/event_log.parquet")
    bounds = events.agg(F.min("timestamp"), F.max("timestamp")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo, hi = bounds[0] + i * step, bounds[0] + (i + 1) * step
        (events.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi)).coalesce(1)
         .write.mode("overwrite").parquet(f"{scratch}/src/part{i}"))
        src = [p for p in os.listdir(f"{scratch}/src/part{i}") if p.endswith(".parquet")]
        shutil.copy(f"{scratch}/src/part{i}/{src[0]}", f"{scratch}/in/event_log_{i}.parquet")
    return f"{scratch}/in"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


LATENESS = 3 * 24 * 3600 * 1000  # the log holds rows landing up to two days late


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, "ts_ms bigint, value string").coalesce(1).write.mode("append").parquet(folder)


def test_late_rows_count_in_open_windows_only(spark, scratch):
    kind = SlidingCountStream(f"{scratch}/work", size_ms=10_000, slide_ms=5_000,
                              allowed_lateness_ms=1_000, refresh_ms=5_000)
    for rows in ([], [(100_000, "/a")], [(2_000, "/late"), (99_500, "/b"), (100_500, "/b")]):
        _arrive(spark, f"{scratch}/in", rows)
        kind.start(spark.readStream.schema("ts_ms bigint, value string").parquet(f"{scratch}/in"))
    got = {(_ms(r["window_end"]), r["location"], r["views"]) for r in kind.results(spark, None).collect()}
    assert got == {(100_000, "/b", 1), (105_000, "/a", 1), (105_000, "/b", 2), (110_000, "/a", 1), (110_000, "/b", 1)}
