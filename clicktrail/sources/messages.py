"""Keyed event messages: the topic as a source, decoding and publishing.

A message has a ``key`` (the visitor's party ID as UTF-8 bytes) and a
``value`` (one bare binary datum of the event record), plus the envelope
fields topic, partition, offset and timestamp.  The transport is a
parameter: ``kafka`` uses Spark's Kafka source and sink; ``files`` uses a
folder of message tables with the same envelope, which stands in for a topic
where no broker is available.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ..functions.binary_records import decode_batches, encode_batches
from .record_schema import RecordSchema

# Envelope of a stored message table (the file stand-in for a topic).
MESSAGE_TABLE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

DEFAULT_TOPIC = "clickstream"


def as_envelope(messages: DataFrame) -> DataFrame:
    """A message table renamed to the topic envelope (Kafka's column names)."""
    return messages.select(
        "msg_id", "key", "value", "topic",
        F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"),
        F.col("msg_ts").alias("timestamp"))


def number_messages(messages: DataFrame) -> DataFrame:
    """Add msg_id, unique within a topic, to messages as Kafka delivers them.

    The partition takes the bits above the offset's lowest 48.
    """
    return messages.withColumn("msg_id", F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset"))


def read_topic(spark: SparkSession, topic: str = DEFAULT_TOPIC, transport: str = "files",
               servers: str | None = None, path: str | None = None,
               starting: str = "earliest", start_time=None, file_glob: str | None = None,
               max_files_per_trigger: int | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the event topic as a stream of raw messages.

    ``starting`` is ``earliest`` (everything not yet processed by the
    checkpoint) or ``latest`` (only messages that arrive after launch).  With
    ``start_time``, Kafka starts at the first messages of that time or later; the file
    stand-in needs it for ``latest``.  Positions already saved in a checkpoint always
    take precedence.  ``max_offsets_per_trigger`` and ``max_files_per_trigger`` bound
    each micro-batch, so that a long backlog is read in many small steps.
    """
    if transport == "kafka":
        if not servers:
            raise ValueError("the kafka transport needs bootstrap servers")
        return number_messages(spark.readStream.format("kafka")
                               .options(**kafka_source_options(topic, servers, starting, start_time,
                                                               max_offsets_per_trigger)).load())
    if transport != "files":
        raise ValueError(f"unknown transport {transport!r}")
    if not path:
        raise ValueError("the files transport needs the folder that stands in for the topic")
    reader = spark.readStream.schema(MESSAGE_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = as_envelope(reader.parquet(f"{path}/{file_glob}" if file_glob else path)).where(F.col("topic") == topic)
    if starting == "latest":
        if start_time is None:
            raise ValueError("starting=latest on the file stand-in needs start_time")
        stream = stream.where(F.col("timestamp") >= F.lit(start_time).cast("timestamp"))
    return stream


def _millis(time: datetime) -> str:
    """Epoch milliseconds; a time without a zone is UTC."""
    return str(round((time if time.tzinfo else time.replace(tzinfo=timezone.utc)).timestamp() * 1000))


def kafka_source_options(topic: str, servers: str, starting: str = "earliest", start_time: datetime | None = None,
                         max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic,
               "startingOffsets": starting, "failOnDataLoss": "true"}
    if start_time is not None:  # partitions without messages since then start at their end
        options |= {"startingTimestamp": _millis(start_time), "startingOffsetsByTimestampStrategy": "latest"}
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_period_options(topic: str, servers: str, start: datetime, end: datetime) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingTimestamp": _millis(start),
            "endingTimestamp": _millis(end), "startingOffsetsByTimestampStrategy": "latest"}


def read_topic_period(spark: SparkSession, start: datetime, end: datetime, topic: str = DEFAULT_TOPIC,
                      transport: str = "files", servers: str | None = None, path: str | None = None) -> DataFrame:
    """The topic's messages with a timestamp from ``start`` to before ``end``, as a batch."""
    if transport == "kafka":
        messages = number_messages(spark.read.format("kafka")
                                   .options(**kafka_period_options(topic, servers, start, end)).load())
    elif transport == "files":
        messages = as_envelope(spark.read.schema(MESSAGE_TABLE_SCHEMA).parquet(path)).where(F.col("topic") == topic)
    else:
        raise ValueError(f"unknown transport {transport!r}")
    since, until = (F.timestamp_millis(F.lit(int(_millis(t)))) for t in (start, end))
    return messages.where((F.col("timestamp") >= since) & (F.col("timestamp") < until))


def kafka_sink_options(topic: str, servers: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def key_text(key: Column | str = "key") -> Column:
    """The message key as text: UTF-8, invalid sequences as U+FFFD."""
    key = F.col(key) if isinstance(key, str) else key
    return F.make_valid_utf8(key.cast("string"))


def decode_messages(messages: DataFrame, schema: RecordSchema, value_col: str = "value",
                    passthrough: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Decode message values into record fields, keeping every message.

    Output: the pass-through columns, the record fields and
    ``reject_reason`` (null for a value that is exactly one valid datum).
    Only the pass-through columns and the value reach the Python helper.
    Spark can't see which fields a later step drops, so a job that needs few
    names them in ``fields``; values are checked as a whole all the same.
    """
    fields = schema.names if fields is None else fields
    types = {f.name: f.data_type for f in schema.fields}
    passthrough = passthrough if passthrough is not None else [
        c for c in messages.columns if c != value_col]
    narrow = messages.select(*passthrough, value_col)
    out_schema = T.StructType(
        [narrow.schema[c] for c in passthrough]
        + [T.StructField(name, types[name], True) for name in fields]
        + [T.StructField("reject_reason", T.StringType(), True)])
    fn = partial(decode_batches, value_col=value_col, schema=schema, passthrough=passthrough,
                 fields=fields)
    return narrow.mapInArrow(fn, out_schema)


def decoded(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejects(rows: DataFrame, id_col: str = "msg_id") -> DataFrame:
    return rows.where(F.col("reject_reason").isNotNull()).select(
        id_col, F.col("reject_reason").alias("reason"))


def encode_records(df: DataFrame, schema: RecordSchema, passthrough: list[str] | None = None,
                   value_col: str = "value") -> DataFrame:
    """Pass-through columns plus ``value_col``, each row's binary datum built
    from the same-named record columns."""
    passthrough = passthrough or []
    narrow = df.select(*passthrough, *[F.col(f"`{n}`") for n in schema.names])
    out_schema = T.StructType([narrow.schema[c] for c in passthrough]
                              + [T.StructField(value_col, T.BinaryType(), True)])
    fn = partial(encode_batches, schema=schema, passthrough=passthrough, value_col=value_col)
    return narrow.mapInArrow(fn, out_schema)


def encode_messages(events: DataFrame, schema: RecordSchema, key_col: str = "partyId",
                    keep: list[str] | None = None) -> DataFrame:
    """Events as keyed messages: key = party ID bytes, value = the datum."""
    keep = keep or []
    keyed = events.withColumn("_key", F.encode(F.col(key_col), "UTF-8"))
    return encode_records(keyed, schema, passthrough=keep + ["_key"]).select(
        *keep, F.col("_key").alias("key"), "value")


def publish_messages(messages: DataFrame, topic: str = DEFAULT_TOPIC, transport: str = "files",
                     servers: str | None = None, path: str | None = None) -> None:
    """Append keyed messages to the topic (batch).

    The file stand-in gives each message the envelope that a broker would: an
    ID and offset above all earlier ones, a partition by key, and the time.
    """
    if transport == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .options(**kafka_sink_options(topic, servers)).save())
    elif transport == "files":
        spark = messages.sparkSession
        try:
            last = spark.read.schema(MESSAGE_TABLE_SCHEMA).parquet(path).agg(F.max("msg_id")).first()[0]
        except AnalysisException:  # the first messages of the topic
            last = None
        number = F.monotonically_increasing_id() + (0 if last is None else last + 1)
        envelope = messages.select("key", "value", number.alias("msg_id")).select(
            "msg_id", F.lit(topic).alias("topic"), F.pmod(F.hash("key"), F.lit(6)).alias("kafka_partition"),
            F.col("msg_id").alias("kafka_offset"), F.current_timestamp().alias("msg_ts"), "key", "value")
        envelope.write.mode("append").parquet(path)
    else:
        raise ValueError(f"unknown transport {transport!r}")
