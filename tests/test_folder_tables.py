"""Streams over tables stored as folders of part files, and over late rows."""

from __future__ import annotations
from clicktrail.operators.quality import first_hit_ids
from clicktrail.plans import event_log, streams
from clicktrail.sources.messages import publish_messages, read_topic

from .helpers import rows_of


def test_streams_read_folders_of_part_files(spark, sf0001, scratch):
    for name in ("event_log", "event_messages", "event_schemas"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(5).write.parquet(f"{scratch}/{name}.parquet")
    assert rows_of(streams.sliding_counts_stream(spark, scratch)) == rows_of(event_log.sliding_counts(spark, sf0001))
    messages = spark.read.parquet(f"{sf0001}/event_messages.parquet")
    assert streams.event_topic_source(spark, scratch).count() == messages.where("topic = 'clickstream'").count()


def test_published_messages_have_an_envelope(spark, scratch):
    rows = spark.createDataFrame([(b"a", b"1"), (None, b"2")], "key binary, value binary")
    publish_messages(rows, topic="t", path=f"{scratch}/topic")
    publish_messages(rows, topic="t", path=f"{scratch}/topic")
    read = read_topic(spark, topic="t", path=f"{scratch}/topic")
    query = (read.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c")
             .trigger(availableNow=True).start(f"{scratch}/out"))
    query.awaitTermination()
    out = spark.read.parquet(f"{scratch}/out")
    assert out.where("msg_id is not null and timestamp is not null").select("msg_id").distinct().count() == 4


def test_first_hit_before_1970(spark):
    hits = spark.createDataFrame([(7, -5000, "a"), (8, -4000, "a")], "hit_id long, ts_ms long, session_id string")
    assert [r[0] for r in first_hit_ids(hits, ["session_id"]).collect()] == [7]
