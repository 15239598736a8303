"""A lasting table of sessions, kept up to date as event files land.

Each load sums up the sessions of its new events and stores that as its own part.
Reading merges the parts, so late events reach sessions stored long before without
rewriting them.  A load that was stopped and is done again replaces its part.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .daily_table import ROW_GROUP_BYTES, DailyEventTable, setting

# Session column -> the event field whose earliest value it holds, and the events that count.
_FIRSTS = {"party_id": ("partyId", "true"), "entry_page": ("location", "eventType = 'pageView'"),
           "referer": ("referer", "firstInSession"), "browser": ("userAgentFamily", "true"),
           "device": ("userAgentDeviceCategory", "true")}
_SUMS = ["events", "page_views"]


def small_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task read about one row group of the stored events.

    Spark sorts a task's events by session to sum them up.  So few fit into memory.
    """
    return setting(spark, "spark.sql.files.maxPartitionBytes", ROW_GROUP_BYTES)


def _timed(field: str, condition: str) -> Column:
    """The time and value of a field: their order finds the earliest and latest value."""
    return F.when(F.expr(condition) & F.col(field).isNotNull(),
                  F.struct("timestamp", F.col(field).alias("value")))


def summarize_sessions(events: DataFrame) -> DataFrame:
    """One row per session, in a form that :func:`merge_summaries` can merge with others.

    Flagged duplicates and events without a session don't count.
    """
    return (events.where("NOT detectedDuplicate AND sessionId IS NOT NULL")
            .groupBy(F.col("sessionId").alias("session_id"))
            .agg(F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"),
                 F.count(F.lit(1)).alias("events"), F.count_if(F.col("eventType") == "pageView").alias("page_views"),
                 *[F.min(_timed(*source)).alias(c) for c, source in _FIRSTS.items()],
                 F.max(_timed(*_FIRSTS["entry_page"])).alias("exit_page")))


def merge_summaries(parts: DataFrame) -> DataFrame:
    """The sessions of several summaries, each session once."""
    merged = parts.groupBy("session_id").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), *[F.sum(c).alias(c) for c in _SUMS],
        *[F.min(c).alias(c) for c in _FIRSTS], F.max("exit_page").alias("exit_page"))
    return merged.select("session_id", "party_id.value", "started", "ended", *_SUMS, "entry_page.value",
                         "exit_page.value", "referer.value", "browser.value", "device.value").toDF(
        "session_id", "party_id", "started", "ended", *_SUMS, "entry_page", "exit_page", "referer", "browser",
        "device")


class SessionTable(DailyEventTable):
    """The daily event table with a table of its sessions beside it (``sessions``)."""

    def __init__(self, root: str):
        super().__init__(root)
        self.sessions = f"{root}/sessions"

    def add(self, landed: DataFrame, load: int) -> None:
        super().add(landed, load)
        spark = landed.sparkSession
        new = self._stored(spark).where(F.col("load") == load)
        with small_reads(spark):
            summarize_sessions(new).write.mode("overwrite").parquet(f"{self.sessions}/load={load}")

    def read_sessions(self, spark: SparkSession) -> DataFrame:
        try:
            parts = spark.read.parquet(self.sessions)
        except AnalysisException:  # nothing loaded yet
            parts = summarize_sessions(self._stored(spark))
        return merge_summaries(parts)
