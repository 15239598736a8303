"""The site's three live displays, run side by side over one message topic.

Active visitors, page URLs as they occur, and trending pages are three streaming
queries of one application, each with its own checkpoint.  They need no more of a
message than its topic, partition, offset, timestamp, key and value.  A site shows
them live with::

    topic = read_topic(spark, transport="kafka", servers=servers, starting="latest")
    LiveDisplays(work, live=True).start(topic, schema)
    spark.streams.awaitAnyTermination()

``starting`` is the position of a first run; later runs go on from the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import windows as W
from ..sources.messages import key_text
from ..sources.record_schema import RecordSchema
from .messages import decode_stream
from .runner import start
from .windows import HOUR_MS, DistinctStream, TrendingStream, with_heartbeats

# Brokers stamp messages on arrival, so they are hardly ever out of order.
LIVE_LATENESS_MS = 5 * W.SECOND


def visitor_rows(messages: DataFrame) -> DataFrame:
    """(ts_ms, value): broker time and visitor; payloads are not decoded."""
    return messages.select(F.unix_millis("timestamp").alias("ts_ms"), key_text("key").alias("value"))


def decoded_locations(messages: DataFrame, schema: RecordSchema) -> DataFrame:
    """(partition, offset, broker_time, location) of every message that can be decoded."""
    stream = messages.withColumnRenamed("timestamp", "broker_time")
    return (decode_stream(stream, schema, keep=("partition", "offset", "broker_time"), fields=["location"])
            .where("reject_reason IS NULL").select("partition", "offset", "broker_time", "location"))


def location_rows(messages: DataFrame, schema: RecordSchema) -> DataFrame:
    """(ts_ms, value): broker time and page URL."""
    return decoded_locations(messages, schema).select(
        F.unix_millis("broker_time").alias("ts_ms"), F.col("location").alias("value"))


class LiveDisplays:
    """``active`` and ``trending`` hold the windows, ``locations`` names the URLs' folder.

    For a live run set ``live``: windows are then emitted one by one, every 5 and 15
    seconds.  Without it they are emitted by the hour, which suits a stored topic.
    """

    def __init__(self, work: str, live: bool = False, active_size_ms: int = 30 * W.MINUTE,
                 allowed_lateness_ms: int = LIVE_LATENESS_MS):
        self.live = live
        self.active = DistinctStream(f"{work}/active", size_ms=active_size_ms,
                                     allowed_lateness_ms=allowed_lateness_ms,
                                     refresh_ms=5 * W.SECOND if live else HOUR_MS)
        self.trending = TrendingStream(f"{work}/trending", allowed_lateness_ms=allowed_lateness_ms,
                                       refresh_ms=15 * W.SECOND if live else HOUR_MS)
        self.locations = f"{work}/locations/urls"
        self._locations_checkpoint = f"{work}/locations/checkpoint"

    def start(self, messages: DataFrame, schema: RecordSchema,
              trigger: dict | None = None) -> list[StreamingQuery]:
        """Start the three queries; ``trigger`` replaces their own refresh times.

        In a live run heartbeats go with the messages, so that windows close and
        counts fall to 0 while no messages arrive.
        """
        def timed(rows):
            return with_heartbeats(rows) if self.live else rows

        urls = decoded_locations(messages, schema).where("location IS NOT NULL").drop("broker_time")
        return [
            self.active.start(timed(visitor_rows(messages)), trigger or {"processingTime": "5 seconds"},
                              wait=False),
            self.trending.start(timed(location_rows(messages, schema)),
                                trigger or {"processingTime": "15 seconds"}, wait=False),
            start(urls.writeStream.format("parquet").option("path", self.locations),
                  self._locations_checkpoint, trigger or {"processingTime": "1 second"}, wait=False)]
