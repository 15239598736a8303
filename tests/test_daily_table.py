"""Loading landed files into the daily table: in any order, again, and after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicktrail.schema import EVENT_COLUMNS, EVENT_FIELDS
from clicktrail.streaming import daily_table
from clicktrail.streaming.daily_table import DailyEventTable
from clicktrail.streaming.session_table import SessionTable

from .helpers import rows_of


@pytest.fixture
def landed(spark, odd, scratch):
    """Lands a third of a log with repeated rows, under a name of its own."""
    log = spark.read.parquet(f"{odd}/event_log.parquet").where("timestamp % 10 = 0")

    def land(part, name):
        some = F.pmod(F.xxhash64("timestamp"), F.lit(3)) == part
        log.where(some).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    return log, land, f"{scratch}/*.parquet"


def _wanted(log):
    day = F.to_date(F.timestamp_millis("timestamp"))
    return rows_of(log.select(day.alias("event_day"), *EVENT_COLUMNS).distinct())


def test_any_order_and_again(spark, landed, scratch):
    log, land, files = landed
    table = DailyEventTable(f"{scratch}/table")
    for part, name in ((2, "a"), (0, "b"), (2, "delivered_again"), (1, "c")):
        land(part, name)
        table.load(spark, files)
        table.load(spark, files)
    assert rows_of(table.read(spark)) == _wanted(log)


def test_stopped_load_is_done_again(spark, landed, scratch):
    log, land, files = landed
    table = DailyEventTable(f"{scratch}/table")
    land(0, "a")
    table.load(spark, files)
    land(1, "b")
    land(2, "c")

    class Stopped(DailyEventTable):
        def add(self, batch, load):
            super().add(batch.where("timestamp % 20 = 0"), load)
            raise RuntimeError("stopped")
    with pytest.raises(Exception, match="stopped"):
        Stopped(f"{scratch}/table").load(spark, files)
    table.load(spark, files)
    assert rows_of(table.read(spark)) == _wanted(log)


def test_many_repeated_rows(spark, landed, scratch, monkeypatch):
    monkeypatch.setattr(daily_table, "MOST_HASHES", 0)
    log, land, files = landed
    table = DailyEventTable(f"{scratch}/table")
    for part, name in ((0, "a"), (0, "delivered_again"), (1, "b"), (2, "c")):
        land(part, name)
        table.load(spark, files)
    assert rows_of(table.read(spark)) == _wanted(log)


@pytest.mark.parametrize("kind", [DailyEventTable, SessionTable])
def test_single_rows_stay_in_their_order(spark, scratch, kind):
    # Rows that were moved to be compared would come back in another order.
    events = spark.range(3_000, numPartitions=1).select(*[
        (F.col("id") if name == "timestamp" else F.lit(None)).cast(kind).alias(name) for name, kind, _ in EVENT_FIELDS])
    events.write.parquet(f"{scratch}/a.parquet")
    table = kind(f"{scratch}/table")
    table.load(spark, f"{scratch}/*.parquet")
    assert [r["timestamp"] for r in table.read(spark).collect()] == list(range(3_000))
