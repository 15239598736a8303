"""The lasting table of sessions: files in any order, twice, and after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicktrail.schema import EVENT_FIELDS
from clicktrail.streaming import session_table
from clicktrail.streaming.session_table import SessionTable, merge_summaries, summarize_sessions

from .helpers import rows_of
from .test_daily_table import landed


def _wanted(log):
    return rows_of(merge_summaries(summarize_sessions(log.distinct())))


def test_any_order_and_again(spark, landed, scratch):
    log, land, files = landed
    table = SessionTable(f"{scratch}/table")
    assert table.read_sessions(spark).count() == 0
    for part, name in ((2, "a"), (0, "b"), (2, "delivered_again"), (1, "c")):
        land(part, name)
        table.load(spark, files)
        table.load(spark, files)
    assert rows_of(table.read_sessions(spark)) == _wanted(log)


def test_stopped_load_is_done_again(spark, landed, scratch):
    log, land, files = landed
    land(0, "a")
    SessionTable(f"{scratch}/table").load(spark, files)
    land(1, "b")
    land(2, "c")

    class Stopped(SessionTable):
        def add(self, batch, load):
            super().add(batch.where("timestamp % 20 = 0"), load)
            raise RuntimeError("stopped")
    with pytest.raises(Exception, match="stopped"):
        Stopped(f"{scratch}/table").load(spark, files)
    table = SessionTable(f"{scratch}/table")
    table.load(spark, files)
    assert rows_of(table.read_sessions(spark)) == _wanted(log)


def test_tasks_sort_few_events(spark, scratch, monkeypatch):
    # Long texts that don't compress, so that one file holds several row groups.
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(24)), lambda i: F.sha2(F.concat("id", i), 256)), "")
    values = {"timestamp": F.col("id"), "sessionId": F.lit("s"), "userAgentString": text,
              "detectedDuplicate": F.lit(False)}
    spark.range(40_000, numPartitions=1).select(*[
        values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind, _ in EVENT_FIELDS
    ]).write.parquet(f"{scratch}/a.parquet")
    sizes = []

    def summarize(events):
        sizes.extend(r["count"] for r in events.groupBy(F.spark_partition_id()).count().collect())
        return summarize_sessions(events)
    monkeypatch.setattr(session_table, "summarize_sessions", summarize)
    table = SessionTable(f"{scratch}/table")
    table.load(spark, f"{scratch}/*.parquet")
    assert sum(sizes) == 40_000 and max(sizes) < 20_000
    assert table.read_sessions(spark).first()["events"] == 40_000
