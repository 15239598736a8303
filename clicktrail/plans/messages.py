"""Jobs over the keyed event messages and the record schemas of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.lateness import late_rows
from ..schema import EVENT_COLUMNS
from ..session import new_work_folder
from ..sources.event_files import load_record_schema
from ..sources.messages import (
    DEFAULT_TOPIC, decode_messages, decoded, encode_messages, key_text, publish_messages, rejects)
from ..sources.tables import read_event_log, read_table

WRITER_SCHEMA_ID = 2


def writer_schema(spark: SparkSession, folder: str, schema_id: int = WRITER_SCHEMA_ID):
    return load_record_schema(read_table(spark, folder, "event_schemas"), schema_id)


def decode_message_table(messages: DataFrame, schema, fields: list[str] | None = None) -> DataFrame:
    """msg_id, key_text, the record ``fields`` (by default all) and reject_reason for every message."""
    keyed = messages.select("msg_id", key_text("key").alias("key_text"), "value")
    return decode_messages(keyed, schema, passthrough=["msg_id", "key_text"], fields=fields)


def decode_event_messages(spark, folder):
    """Messages whose value is exactly one event datum, decoded."""
    rows = decode_message_table(read_table(spark, folder, "event_messages"),
                                writer_schema(spark, folder))
    return decoded(rows).select("msg_id", "key_text", *EVENT_COLUMNS)


def undecodable_messages(spark, folder):
    rows = decode_message_table(read_table(spark, folder, "event_messages"),
                                writer_schema(spark, folder), fields=[])
    return rejects(rows)


def publish_event_messages(spark, folder, topic: str = DEFAULT_TOPIC, transport: str = "files",
                           servers: str | None = None, path: str | None = None):
    """Publish the event log as keyed binary messages, and return them (key, value).

    With files as transport, the messages come from the topic's folder ``path``
    (by default a new one), earlier ones included.
    """
    messages = encode_messages(read_event_log(spark, folder), writer_schema(spark, folder))
    if transport == "files":
        path = path or f"{new_work_folder(spark, 'topic')}/messages"
    publish_messages(messages, topic, transport, servers, path)
    return spark.read.parquet(path).select("key", "value") if transport == "files" else messages


def party_ids(spark, folder):
    """Visitor IDs from message keys, payloads untouched."""
    return (read_table(spark, folder, "event_messages").where(F.col("key").isNotNull())
            .select("msg_id", key_text("key").alias("party_id")))


def message_key_mismatch(spark, folder):
    """Decodable messages whose key names another visitor than the payload."""
    rows = decoded(decode_message_table(
        read_table(spark, folder, "event_messages").select("msg_id", "key", "value"),
        writer_schema(spark, folder), fields=["partyId"]))
    return (rows.where(~F.col("key_text").eqNullSafe(F.col("partyId")))
            .select("msg_id", F.col("key_text").alias("key_party"),
                    F.col("partyId").alias("payload_party")))


def late_events_dropped(spark, folder, allowed_lateness_ms: int = 600_000):
    """Decodable messages too late for event-time windows."""
    messages = read_table(spark, folder, "event_messages").select("msg_id", "msg_ts", "value")
    times = decoded(decode_messages(messages, writer_schema(spark, folder), passthrough=["msg_id", "msg_ts"],
                                    fields=["timestamp"]))
    # The search for late rows reads the times twice; payloads are decoded once.
    stored = f"{new_work_folder(spark, 'arrivals')}/times"
    times.write.parquet(stored)
    late = late_rows(spark.read.parquet(stored), allowed_lateness_ms)
    return late.select("msg_id", "msg_ts", "timestamp", "lateness_ms")
