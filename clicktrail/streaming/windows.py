"""Sliding-window results over streams, each window emitted once, when closed.

Spark's watermark and state store keep the counts.  Rows are counted by pane (one
slide long) and value, in blocks of time: a block covers every pane that the windows
ending in it need, so its panes are enough to compute them.  When the watermark
passes a block's end, Spark hands over all its panes in one micro-batch and drops
them from its state; ``foreachBatch`` then only ranks them or counts distinct
visitors, and writes the windows under the batch's ID, so that a retried batch
replaces its own output.

``refresh_ms`` is the time whose windows are emitted together.  A live display sets
it to the slide; each pane then belongs to ``size / slide`` blocks.  A replay of
stored rows uses an hour, which keeps the state near the size of the pane counts.

Rows that arrive more than the allowed lateness behind the newest event miss the
windows that have closed, and still count in those that are open.  A row without a
value counts nowhere but moves time on: :func:`with_heartbeats` adds such rows, so
that windows close while no messages arrive.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.times import floor_div, millis_to_timestamp
from ..operators import windows as W
from .runner import computed_once, start

HOUR_MS = 60 * W.MINUTE


def with_heartbeats(rows: DataFrame) -> DataFrame:
    """``rows`` (ts_ms, value), and one row without a value each second."""
    beats = rows.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    return rows.select("ts_ms", "value").unionByName(beats.select(
        F.unix_millis("timestamp").alias("ts_ms"), F.lit(None).cast("string").alias("value")))


class WindowStream:
    """Base of the window kinds; rows are (ts_ms, value).

    ``root`` holds the stream's checkpoint and the closed windows.
    """

    def __init__(self, root: str, size_ms: int, slide_ms: int, allowed_lateness_ms: int,
                 refresh_ms: int):
        W.panes_per_window(refresh_ms, slide_ms)  # a block holds whole slides
        self.root = root.rstrip("/")
        self.size_ms = size_ms
        self.slide_ms = slide_ms
        self.allowed_lateness_ms = allowed_lateness_ms
        self.refresh_ms = refresh_ms

    def windows(self, panes: DataFrame, first: int, last: int) -> DataFrame:
        """Result rows of the windows ending at ticks ``first`` to ``last``, from
        (pane, value, n)."""
        raise NotImplementedError

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def pane_counts(self, rows: DataFrame) -> DataFrame:
        """The stream of (begin, pane, value, n), each block handed over when closed."""
        covered = self.refresh_ms + self.size_ms - self.slide_ms
        # Rows without a value stay: a filter would be applied before the watermark.
        return (rows.select(F.timestamp_millis("ts_ms").alias("time"), "value",
                            floor_div("ts_ms", self.slide_ms).alias("pane"))
                .withWatermark("time", f"{self.allowed_lateness_ms} milliseconds")
                .groupBy(F.window("time", f"{covered} milliseconds", f"{self.refresh_ms} milliseconds")
                         .alias("block"), "pane", "value")
                .agg(F.count(F.lit(1)).alias("n"))
                # A batch that still has the block, by which Spark deals its state, is only
                # found in the cache by the first of several uses in a plan.
                .select(F.unix_millis("block.start").alias("begin"), "pane", "value", "n"))

    def _from_blocks(self, blocks: DataFrame) -> DataFrame | None:
        """The windows of whole blocks, given as (begin, pane, value, n); None without any block."""
        lo, hi = blocks.agg(F.min("begin"), F.max("begin")).first()
        if lo is None:
            return None
        # Neighbouring blocks share panes.
        panes = (blocks.where(F.col("value").isNotNull()).groupBy("pane", "value")
                 .agg(F.max("n").alias("n")))
        first = (lo + self.size_ms) // self.slide_ms
        last = (hi + self.size_ms + self.refresh_ms) // self.slide_ms - 1
        return self.windows(panes, first, last)

    def write_closed(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function."""
        batch.persist()  # evaluated several times
        try:
            closed = self._from_blocks(batch)
            if closed is not None:
                closed.write.mode("overwrite").parquet(f"{self.root}/closed/batch_id={batch_id}")
        finally:
            batch.unpersist()

    def start(self, rows: DataFrame, trigger: dict | None = None, wait: bool = True):
        """Run over a stream of (ts_ms, value); by default to the end of what is there."""
        writer = self.pane_counts(rows).writeStream.outputMode("append").foreachBatch(self.write_closed)
        return start(writer, self.checkpoint, trigger, wait)

    def closed_windows(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.root}/closed").drop("batch_id")
        except AnalysisException:  # no window has closed yet
            return None

    def open_windows(self, spark: SparkSession) -> DataFrame | None:
        """The windows still open when the stream stopped, as they stand, read from
        Spark's state.  The stream can go on later and emits them when they close."""
        try:
            state = spark.read.format("statestore").load(self.checkpoint)
        except AnalysisException:  # the stream has had no rows yet
            return None
        blocks = state.select("key.*", "value.*").toDF("block", "pane", "value", "n")
        return self._from_blocks(computed_once(
            blocks.select(F.unix_millis("block.start").alias("begin"), "pane", "value", "n"), "open-panes"))

    def results(self, spark: SparkSession, schema) -> DataFrame:
        """All windows of a stream that has stopped, closed and open."""
        found = [w for w in (self.closed_windows(spark), self.open_windows(spark)) if w is not None]
        if not found:
            return spark.createDataFrame([], schema)
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])


class SlidingCountStream(WindowStream):
    """Rows per (window_end, location)."""

    def __init__(self, root, size_ms=W.MINUTE, slide_ms=15 * W.SECOND, allowed_lateness_ms=0,
                 refresh_ms=HOUR_MS):
        super().__init__(root, size_ms, slide_ms, allowed_lateness_ms, refresh_ms)

    def windows(self, panes, first, last):
        n = W.panes_per_window(self.size_ms, self.slide_ms)
        counts = W.sliding_counts_from_panes(panes, n).where(F.col("tick").between(first, last))
        return counts.select(millis_to_timestamp(F.col("tick") * self.slide_ms).alias("window_end"),
                             F.col("value").alias("location"), F.col("n").cast("bigint").alias("views"))


class TrendingStream(WindowStream):
    """Top ``k`` locations per window for several sizes."""

    def __init__(self, root, sizes_minutes=(1, 5, 15), slide_ms=15 * W.SECOND, k=5,
                 allowed_lateness_ms=0, refresh_ms=HOUR_MS):
        super().__init__(root, max(sizes_minutes) * W.MINUTE, slide_ms, allowed_lateness_ms, refresh_ms)
        self.sizes = tuple(sizes_minutes)
        self.k = k

    def windows(self, panes, first, last):
        top = W.trending_from_panes(panes, self.sizes, self.slide_ms, self.k, first, last)
        return top.select("window_minutes",
                          millis_to_timestamp(F.col("tick") * self.slide_ms).alias("window_end"),
                          "rank", F.col("value").alias("location"), F.col("n").alias("views"))


class DistinctStream(WindowStream):
    """Exact distinct visitors per window; the values are the visitors.

    While heartbeats arrive, idle windows are emitted with 0.  ``results`` runs from
    the first to the last window with a visitor and has every window between.
    """

    def __init__(self, root, size_ms=30 * W.MINUTE, slide_ms=5 * W.SECOND, allowed_lateness_ms=0,
                 refresh_ms=HOUR_MS):
        super().__init__(root, size_ms, slide_ms, allowed_lateness_ms, refresh_ms)

    def windows(self, panes, first, last):
        n = W.panes_per_window(self.size_ms, self.slide_ms)
        visitor_panes = panes.select(F.col("value").alias("visitor"), "pane")
        counts = W.distinct_from_visitor_panes(visitor_panes, n, W.bucket_size(n, self.slide_ms), first, last)
        return counts.select(millis_to_timestamp(F.col("tick") * self.slide_ms).alias("window_end"),
                             F.col("value").alias("active_users"))

    def results(self, spark, schema):
        counts = super().results(spark, schema).where("active_users > 0").select(
            floor_div(F.unix_millis("window_end"), self.slide_ms).alias("tick"), "active_users")
        counts = computed_once(counts, "window-counts")
        every = W.ticks_between(counts, W.bucket_size(1, self.slide_ms)).join(counts, "tick", "left")
        return every.select(millis_to_timestamp(F.col("tick") * self.slide_ms).alias("window_end"),
                            F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"))
