"""The keyed topic: publishing to the file stand-in and Kafka options."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from clicktrail.plans import messages
from clicktrail.sources.messages import (decode_messages, decoded, kafka_period_options,
                                         kafka_sink_options, kafka_source_options, publish_messages,
                                         read_topic, read_topic_period)


def test_publish_to_file_topic_round_trips(spark, sf0001, scratch):
    published = messages.publish_event_messages(spark, sf0001)
    publish_messages(published, topic="clickstream", path=f"{scratch}/topic")
    stored = spark.read.parquet(f"{scratch}/topic")
    assert stored.count() == published.count()
    assert stored.select("topic").distinct().collect()[0][0] == "clickstream"
    schema = messages.writer_schema(spark, sf0001)
    back = decoded(decode_messages(stored.select(F.monotonically_increasing_id().alias("id"),
                                                 "key", "value"), schema, passthrough=["id", "key"]))
    assert back.where(~F.col("key").eqNullSafe(F.encode("partyId", "UTF-8"))).count() == 0
    assert back.count() == published.count()


def test_kafka_options():
    assert kafka_source_options("clickstream", "broker:9092", "latest") == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "clickstream",
        "startingOffsets": "latest", "failOnDataLoss": "true"}
    assert kafka_sink_options("clickstream", "broker:9092") == {
        "kafka.bootstrap.servers": "broker:9092", "topic": "clickstream"}


def test_kafka_start_time_and_batch_limit():
    start = datetime(2026, 3, 3, 9, tzinfo=timezone.utc)
    options = kafka_source_options("clickstream", "broker:9092", start_time=start, max_offsets_per_trigger=50_000)
    assert options["startingTimestamp"] == "1772528400000" and options["maxOffsetsPerTrigger"] == "50000"
    period = kafka_period_options("clickstream", "broker:9092", start, start.replace(hour=10))
    assert (period["startingTimestamp"], period["endingTimestamp"]) == ("1772528400000", "1772532000000")


def test_period_of_the_stored_topic(spark, sf0001):
    path = f"{sf0001}/event_messages.parquet"
    start, end = datetime(2026, 3, 3, 9, tzinfo=timezone.utc), datetime(2026, 3, 3, 13, tzinfo=timezone.utc)
    got = {r["msg_id"] for r in read_topic_period(spark, start, end, path=path).select("msg_id").collect()}
    rows = spark.read.parquet(path).select("msg_id", F.unix_millis("msg_ts").alias("ms")).collect()
    assert got == {r["msg_id"] for r in rows if 1772528400000 <= r["ms"] < 1772542800000}


def test_backlog_is_read_in_bounded_batches(spark, sf0001, scratch):
    """Each micro-batch of the file stand-in takes one of four files."""
    stored = spark.read.parquet(f"{sf0001}/event_messages.parquet")
    stored.repartition(4).write.parquet(f"{scratch}/topic")
    sizes = []
    (read_topic(spark, path=f"{scratch}/topic", max_files_per_trigger=1).writeStream
     .foreachBatch(lambda batch, _: sizes.append(batch.count())).option("checkpointLocation", f"{scratch}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    assert len(sizes) == 4 and sum(sizes) == stored.count()
