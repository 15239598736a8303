"""Stream jobs that stop and go on in the same work folder."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from clicktrail.plans import event_log, messages, streams
from clicktrail.plans.messages import writer_schema
from clicktrail.schema import EVENT_COLUMNS
from clicktrail.sources.event_files import AVRO_FORMAT
from clicktrail.sources.messages import number_messages
from clicktrail.streaming.messages import decode_stream, forward_batches, land_batches

from .helpers import rows_of


@pytest.fixture
def arrivals(spark, sf0001, scratch):
    """A data folder to which ``more`` appends the next half of a table."""
    def more(name, half):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        part = F.pmod(F.xxhash64(*table.columns), F.lit(2)) == half
        table.where(part).write.mode("append").parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/event_schemas.parquet").write.parquet(f"{scratch}/event_schemas.parquet")
    return scratch, more


def test_windows_are_emitted_once_across_runs(spark, sf0001, arrivals):
    folder, more = arrivals
    more("event_log", 0)
    first = rows_of(streams.sliding_counts_stream(spark, folder, work=f"{folder}/work"))
    assert first == rows_of(event_log.sliding_counts(spark, folder))
    assert rows_of(streams.sliding_counts_stream(spark, folder, work=f"{folder}/work")) == first
    more("event_log", 1)
    assert (rows_of(streams.sliding_counts_stream(spark, folder, work=f"{folder}/work"))
            == rows_of(event_log.sliding_counts(spark, sf0001)))


def test_forwarded_lines_are_text_and_go_on(spark, sf0001, arrivals):
    folder, more = arrivals
    more("event_messages", 0)
    streams.forward_json_lines(spark, folder, work=f"{folder}/work")
    more("event_messages", 1)
    sent = streams.forward_json_lines(spark, folder, work=f"{folder}/work").collect()
    wanted = messages.decode_event_messages(spark, sf0001).where("not detectedDuplicate").collect()
    assert sorted(r["msg_id"] for r in sent) == sorted(r["msg_id"] for r in wanted)
    by_id = {r["msg_id"]: r for r in wanted}
    for r in sent:
        assert json.loads(r["line"]) == {c: by_id[r["msg_id"]][c] for c in EVENT_COLUMNS}
    lines = [r[0] for r in spark.read.text(f"{folder}/work/out/lines").select("value").collect()]
    assert sorted(lines) == sorted(r["line"] for r in sent)


def test_landed_files_are_published_once(spark, sf0001, scratch):
    decoded = decode_stream(spark.read.parquet(f"{sf0001}/event_messages.parquet"), writer_schema(spark, sf0001))
    land = land_batches(f"{scratch}/working", f"{scratch}/published")
    land(decoded, 0)
    land(decoded.limit(0), 0)  # a retry leaves published files alone
    landed = spark.read.format(AVRO_FORMAT).load(f"{scratch}/published")
    assert landed.count() == decoded.where("reject_reason is null").count()
    # Nothing is left in progress.
    assert spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{scratch}/working").count() == 0


def test_handler_sees_every_event(spark, sf0001):
    handled = streams.foreach_event_handler(spark, sf0001)
    wanted = messages.decode_event_messages(spark, sf0001).select("msg_id", F.col("partyId").alias("party_id"))
    assert rows_of(handled.select("msg_id", "party_id")) == rows_of(wanted)


def test_messages_as_kafka_delivers_them(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/event_messages.parquet")
    kafka = stored.select("key", "value", "topic", F.col("kafka_partition").alias("partition"),
                          F.col("kafka_offset").alias("offset"), F.col("msg_ts").alias("timestamp"))
    decoded = decode_stream(number_messages(kafka), writer_schema(spark, sf0001))
    assert decoded.select("msg_id").distinct().count() == stored.count()


def test_each_partition_sends_its_lines(spark, scratch):
    def send(rows):
        for row in rows:
            open(f"{scratch}/{row['msg_id']}", "w").write(row["line"])

    lines = spark.createDataFrame([(1, "{}"), (2, '{"a":1}')], "msg_id long, line string")
    forward_batches(send_partition=send)(lines, 0)
    assert [open(f"{scratch}/{i}").read() for i in (1, 2)] == ["{}", '{"a":1}']
