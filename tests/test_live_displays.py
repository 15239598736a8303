"""The live displays while traffic stops."""

from __future__ import annotations

import time

from pyspark.sql import functions as F
from clicktrail.plans.messages import decode_event_messages, writer_schema
from clicktrail.plans.streams import live_dashboard
from clicktrail.sources.messages import read_topic
from clicktrail.streaming.live import LiveDisplays


def test_counts_fall_to_zero_while_no_messages_arrive(spark, sf0001, scratch):
    stored = spark.read.parquet(f"{sf0001}/event_messages.parquet")
    stored.withColumn("msg_ts", F.current_timestamp()).write.parquet(f"{scratch}/topic")
    visitors = stored.select("key").where("key IS NOT NULL").distinct().count()
    displays = LiveDisplays(f"{scratch}/work", live=True, active_size_ms=10_000, allowed_lateness_ms=1_000)
    queries = displays.start(read_topic(spark, path=f"{scratch}/topic"), writer_schema(spark, sf0001))
    try:
        counts = []
        give_up = time.time() + 120
        while time.time() < give_up and not (visitors in counts and counts[-1] == 0):
            time.sleep(2)
            assert all(q.isActive for q in queries)
            closed = displays.active.closed_windows(spark)
            if closed is not None:
                counts = [r["active_users"] for r in closed.orderBy("window_end").collect()]
    finally:
        for query in queries:
            query.stop()
    assert visitors in counts and counts[-1] == 0
    assert spark.read.parquet(displays.locations).count() > 0
