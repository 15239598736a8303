"""Streaming jobs over a data folder, run to the end of their input.

Each function reads one of the folder's tables as a stream (the table file
stands in for a topic or a landing folder), runs the streaming job with its
own checkpoint below the shared work folder, closes what a finite input
leaves open, and returns the job's output read back as a DataFrame.  A job
that is given the ``work`` folder of an earlier call resumes where that one
stopped, and returns the output of both.  The same building blocks run
continuously with a processing-time trigger.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.quality import DUPLICATE_KEYS, flag_hits
from ..operators.pages import load_page_rules
from ..operators.user_agents import load_ua_rules
from ..schema import EVENT_COLUMNS, event_struct
from ..session import new_work_folder
from ..sources.event_files import AVRO_FORMAT, conform_events
from ..sources.messages import (
    DEFAULT_TOPIC, decode_messages, decoded, encode_messages, publish_messages, read_topic)
from ..sources.tables import read_table
from .ingest import HIT_SCHEMA, accepted, map_flagged_hits, rejected
from .messages import writer_schema
from ..streaming.daily_table import DailyEventTable
from ..streaming.live import LIVE_LATENESS_MS, LiveDisplays, location_rows, visitor_rows
from ..streaming.session_table import SessionTable
from ..streaming.runner import CATCH_UP, read_back, read_table_stream, start
from ..streaming import flags as SF
from ..streaming import messages as SM
from ..streaming.windows import DistinctStream, SlidingCountStream, TrendingStream

# Events land up to two days late.  Windows over landed events stay open for three,
# so that they count every event.
LANDING_LATENESS_MS = 3 * 24 * 60 * 60 * 1000


def _topic(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return read_topic(spark, path=folder, file_glob="event_messages*.parquet", **kw)


def event_topic_source(spark, folder, work: str | None = None):
    """The message topic read as a stream to its end, envelope included."""
    work = work or new_work_folder(spark, "topic-source")
    stream = _topic(spark, folder).select("key", "value", "topic", "partition", "offset",
                                          "timestamp")
    start(stream.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def decode_messages_stream(spark, folder, work: str | None = None):
    """Messages decoded as they arrive; rejects go to their own table."""
    work = work or new_work_folder(spark, "decode-stream")
    rows = SM.decode_stream(_topic(spark, folder), writer_schema(spark, folder))
    start(rows.writeStream.foreachBatch(SM.write_decoded_batches(work)), f"{work}/checkpoint")
    out_schema = T.StructType([T.StructField("msg_id", T.LongType()),
                               T.StructField("key_text", T.StringType())]
                              + list(event_struct().fields))
    return read_back(spark, f"{work}/decoded", out_schema).select("msg_id", "key_text",
                                                                 *EVENT_COLUMNS)


def live_locations_feed(spark, folder, work: str | None = None, trigger: dict | None = None):
    """The URL of every decodable event with one, appended as it arrives."""
    work = work or new_work_folder(spark, "live-locations")
    rows = SM.decode_stream(_topic(spark, folder).withColumnRenamed("timestamp", "msg_ts"),
                            writer_schema(spark, folder), keep=("msg_id", "msg_ts"), fields=["location"])
    feed = (rows.where(F.col("reject_reason").isNull() & F.col("location").isNotNull())
            .select("msg_id", "msg_ts", "location"))
    start(feed.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint",
          trigger)
    return spark.read.parquet(f"{work}/out")


def forward_json_lines(spark, folder, work: str | None = None):
    """JSON lines of non-duplicate events, forwarded to an outbound sink (here
    the file stand-in) with the forwarder's own checkpointed position."""
    work = work or new_work_folder(spark, "forward")
    lines = SM.forwardable_lines(SM.decode_stream(_topic(spark, folder),
                                                  writer_schema(spark, folder)))
    start(lines.writeStream.foreachBatch(SM.forward_batches(files_out=f"{work}/out")),
          f"{work}/checkpoint")
    schema = T.StructType([T.StructField("msg_id", T.LongType()),
                           T.StructField("line", T.StringType())])
    return read_back(spark, f"{work}/out/sent", schema).select("msg_id", "line")


def land_event_files(spark, folder, work: str | None = None, trigger: dict | None = None):
    """Events landed as Avro files; the published folder read back.

    A lasting job passes the trigger ``{"processingTime": "60 seconds"}``, so that
    files roll every minute.
    """
    work = work or new_work_folder(spark, "land")
    rows = SM.decode_stream(_topic(spark, folder), writer_schema(spark, folder))
    start(rows.writeStream.foreachBatch(SM.land_batches(f"{work}/working", f"{work}/published")),
          f"{work}/checkpoint", trigger)
    try:
        return conform_events(spark.read.format(AVRO_FORMAT).load(f"{work}/published"))
    except AnalysisException:
        return spark.createDataFrame([], event_struct())


def _window_rows_from_log(spark, folder, value_col: str) -> DataFrame:
    events = read_table_stream(spark, folder, "event_log", event_struct())
    return events.select(F.col("timestamp").alias("ts_ms"), F.col(value_col).alias("value"))


def _run_windows(spark, rows, kind, schema) -> DataFrame:
    kind.start(rows)
    return kind.results(spark, schema)


_SLIDING = T.StructType([T.StructField("window_end", T.TimestampType()),
                         T.StructField("location", T.StringType()),
                         T.StructField("views", T.LongType())])
_ACTIVE = T.StructType([T.StructField("window_end", T.TimestampType()),
                        T.StructField("active_users", T.LongType())])
_TRENDING = T.StructType([T.StructField("window_minutes", T.IntegerType()),
                          T.StructField("window_end", T.TimestampType()),
                          T.StructField("rank", T.IntegerType()),
                          T.StructField("location", T.StringType()),
                          T.StructField("views", T.LongType())])
_LOCATIONS = T.StructType([T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()),
                           T.StructField("location", T.StringType())])


def sliding_counts_stream(spark, folder, allowed_lateness_ms: int = LANDING_LATENESS_MS,
                          work: str | None = None):
    """One-minute page-view counts every 15 s over the event log stream."""
    kind = SlidingCountStream(work or new_work_folder(spark, "sliding"),
                              allowed_lateness_ms=allowed_lateness_ms)
    return _run_windows(spark, _window_rows_from_log(spark, folder, "location"), kind, _SLIDING)


def active_users_stream(spark, folder, allowed_lateness_ms: int = LANDING_LATENESS_MS,
                        work: str | None = None):
    """Exact 30-minute distinct visitors every 5 s over the event log stream."""
    kind = DistinctStream(work or new_work_folder(spark, "active"), allowed_lateness_ms=allowed_lateness_ms)
    return _run_windows(spark, _window_rows_from_log(spark, folder, "partyId"), kind, _ACTIVE)


def trending_pages_stream(spark, folder, allowed_lateness_ms: int = LANDING_LATENESS_MS,
                          work: str | None = None):
    """Top five URLs over 1, 5 and 15 minutes every 15 s over the event log stream."""
    kind = TrendingStream(work or new_work_folder(spark, "trending"), allowed_lateness_ms=allowed_lateness_ms)
    return _run_windows(spark, _window_rows_from_log(spark, folder, "location"), kind, _TRENDING)


def active_users_dashboard(spark, folder, allowed_lateness_ms: int = LIVE_LATENESS_MS,
                           work: str | None = None):
    """Distinct message keys over 30 minutes every 5 s, by broker time;
    payloads are not decoded."""
    kind = DistinctStream(work or new_work_folder(spark, "active-dashboard"),
                          allowed_lateness_ms=allowed_lateness_ms)
    return _run_windows(spark, visitor_rows(_topic(spark, folder)), kind, _ACTIVE)


def trending_pages_dashboard(spark, folder, allowed_lateness_ms: int = LIVE_LATENESS_MS,
                             work: str | None = None):
    """Top five URLs of decodable messages over 1, 5 and 15 minutes every
    15 s, by broker time."""
    kind = TrendingStream(work or new_work_folder(spark, "trending-dashboard"),
                          allowed_lateness_ms=allowed_lateness_ms)
    rows = location_rows(_topic(spark, folder), writer_schema(spark, folder))
    return _run_windows(spark, rows, kind, _TRENDING)


def live_dashboard(spark, folder, work: str | None = None):
    """The three live displays run together over the stored topic, as one table.

    The count of active visitors ends with 0, to which it falls once traffic stops.
    """
    displays = LiveDisplays(work or new_work_folder(spark, "live-dashboard"))
    for query in displays.start(_topic(spark, folder), writer_schema(spark, folder), trigger=CATCH_UP):
        query.awaitTermination()
    active = displays.active.results(spark, _ACTIVE)
    idle = active.agg(F.max("window_end").alias("last")).where("last IS NOT NULL").select(
        (F.col("last") + F.expr("INTERVAL 5 SECONDS")).alias("window_end"),
        F.lit(0).cast("bigint").alias("active_users"))
    rows = [active.unionByName(idle).select(F.lit("active").alias("display"), F.lit(30).alias("window_minutes"),
                                            "window_end", F.col("active_users").alias("count")),
            displays.trending.results(spark, _TRENDING).withColumnRenamed("views", "count")
            .withColumn("display", F.lit("top")),
            read_back(spark, displays.locations, _LOCATIONS).withColumn("display", F.lit("location"))]
    table = rows[0]
    for more in rows[1:]:
        table = table.unionByName(more, allowMissingColumns=True)
    return table.select("display", "window_minutes", "window_end", "rank", "partition", "offset",
                        "location", "count")


def daily_event_table(spark, folder, work: str | None = None):
    """Landed event files loaded into a lasting table by day, without repeated rows."""
    table = DailyEventTable(work or new_work_folder(spark, "daily-events"))
    table.load(spark, f"{folder}/event_log*.parquet")
    return table.read(spark)


def session_table(spark, folder, work: str | None = None):
    """Landed event files loaded into a lasting table of sessions."""
    table = SessionTable(work or new_work_folder(spark, "sessions"))
    table.load(spark, f"{folder}/event_log*.parquet")
    return table.read_sessions(spark)


def restore_missed_events(table: DailyEventTable, messages: DataFrame, schema) -> None:
    """Add the events of the topic's ``messages`` that the table lacks.

    After an outage of the landing job, the messages are those that
    :func:`clicktrail.sources.messages.read_topic_period` reads for the outage.
    Undecodable ones are skipped.
    """
    events = decoded(decode_messages(messages.select("value"), schema, passthrough=[]))
    stored = f"{new_work_folder(messages.sparkSession, 'missed')}/events"
    events.write.parquet(stored)  # adding reads them twice; they are decoded once
    table.restore(messages.sparkSession.read.schema(event_struct()).parquet(stored))


def _hits_stream(spark, folder) -> DataFrame:
    return read_table_stream(spark, folder, "hits", HIT_SCHEMA)


def _flag_stream(spark, folder, build: Callable[[DataFrame], DataFrame], name: str,
                 work: str | None) -> DataFrame:
    work = work or new_work_folder(spark, name)
    flagged = build(_hits_stream(spark, folder))
    start(flagged.writeStream.format("parquet").outputMode("append").option("path", f"{work}/out"),
          f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def flag_duplicates_stream(spark, folder, gap_ms: int = SF.DEFAULT_GAP_MS, work: str | None = None):
    """Repeated hits marked as they arrive; group memory lapses after the gap."""
    return _flag_stream(spark, folder, lambda s: SF.flag_duplicates_stream(s, gap_ms=gap_ms),
                        "duplicates-stream", work)


def flag_first_in_session_stream(spark, folder, gap_ms: int = SF.DEFAULT_GAP_MS, work: str | None = None):
    """Session openers marked as hits arrive; an idle session opens again."""
    return _flag_stream(spark, folder,
                        lambda s: SF.flag_first_in_session_stream(s, gap_ms=gap_ms),
                        "sessions-stream", work)


def _seen_before(spark: SparkSession, state: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The keys that earlier batches stored in the folder ``state``."""
    try:
        return spark.read.parquet(state).where(F.col("batch_id") < batch_id).drop("batch_id")
    except AnalysisException:
        # With a limit of 0 Spark plans no joins with these rows, so no hits are moved for them.
        return spark.createDataFrame([], schema).limit(0)


def ingest_batches(work: str, ua_rules: list, page_rules: list, schema,
                   publish: Callable[[DataFrame], None] | None = None):
    """foreachBatch function: ingest each batch of raw hits and publish it.

    Flags must see earlier batches: the group keys and sessions already seen
    are kept as tables (one folder per batch), so a hit repeats its group,
    or fails to open its session, when an earlier batch saw them.  Accepted
    events are stored as keyed messages with their hit ID and given to ``publish``
    as the last step, rejects are quarantined.  A batch that fails while publishing
    is published again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            batch.count()  # fills the cache; else stages that start together each read the source
            key_schema = T.StructType([T.StructField(k, T.StringType()) for k in DUPLICATE_KEYS])
            sess_schema = T.StructType([T.StructField("session_id", T.StringType())])
            old_groups = _seen_before(spark, f"{work}/state/groups", batch_id, key_schema)
            old_sessions = _seen_before(spark, f"{work}/state/sessions", batch_id, sess_schema)
            local = flag_hits(batch)
            cond = None
            for k in DUPLICATE_KEYS:
                c = batch[k].eqNullSafe(old_groups[k])
                cond = c if cond is None else cond & c
            in_old_group = batch.join(old_groups, cond, "left_semi").select("hit_id").withColumn(
                "_old_group", F.lit(True))
            in_old_session = (batch.join(old_sessions, "session_id", "left_semi").select("hit_id")
                              .withColumn("_old_session", F.lit(True)))
            flagged = (local.join(in_old_group, "hit_id", "left").join(in_old_session, "hit_id", "left")
                       .withColumn("detected_duplicate",
                                   F.col("detected_duplicate") | F.col("_old_group").isNotNull())
                       .withColumn("first_in_session",
                                   F.col("first_in_session") & F.col("_old_session").isNull())
                       .drop("_old_group", "_old_session"))
            ingested = map_flagged_hits(flagged, ua_rules, page_rules)
            ingested.write.mode("overwrite").parquet(f"{work}/ingested/batch_id={batch_id}")
            done = spark.read.parquet(f"{work}/ingested/batch_id={batch_id}")
            encode_messages(accepted(done), schema, keep=["hit_id"]).write.mode("overwrite").parquet(
                f"{work}/messages/batch_id={batch_id}")
            rejected(done).write.mode("overwrite").parquet(f"{work}/quarantine/batch_id={batch_id}")
            new_groups = batch.select(*DUPLICATE_KEYS).distinct()
            gcond = None
            for k in DUPLICATE_KEYS:
                c = new_groups[k].eqNullSafe(old_groups[k])
                gcond = c if gcond is None else gcond & c
            new_groups.join(old_groups, gcond, "left_anti").write.mode("overwrite").parquet(
                f"{work}/state/groups/batch_id={batch_id}")
            (batch.where(F.col("session_id").isNotNull()).select("session_id").distinct()
             .join(old_sessions, "session_id", "left_anti")
             .write.mode("overwrite").parquet(f"{work}/state/sessions/batch_id={batch_id}"))
            if publish is not None:
                publish(spark.read.parquet(f"{work}/messages/batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return write


def publish_ingested_hits(spark, folder, work: str | None = None, topic: str = DEFAULT_TOPIC,
                          transport: str = "files", servers: str | None = None):
    """Raw hits read as a stream, ingested and published to the topic as keyed messages.

    Returns the messages with the hits that they come from.  With files as transport,
    the topic is the folder ``topic`` in ``work``.
    """
    work = work or new_work_folder(spark, "publish-hits")
    publish = partial(publish_messages, topic=topic, transport=transport, servers=servers, path=f"{work}/topic")
    fn = ingest_batches(work, load_ua_rules(read_table(spark, folder, "ua_rules")),
                        load_page_rules(read_table(spark, folder, "page_rules")),
                        writer_schema(spark, folder), publish)
    start(_hits_stream(spark, folder).writeStream.foreachBatch(fn), f"{work}/checkpoint")
    schema = T.StructType([T.StructField("hit_id", T.LongType()),
                           T.StructField("key", T.BinaryType()),
                           T.StructField("value", T.BinaryType())])
    return read_back(spark, f"{work}/messages", schema).select("hit_id", "key", "value")


class EventRecorder(SM.EventHandler):
    """Example handler: writes each event's message ID and visitor as JSON
    lines to one file per partition and epoch.

    The folder is an absolute path that every executor sees, or a URI whose file
    system Arrow can write to (``file:``, ``hdfs:``, ``s3:``, ``gs:``); others raise.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.out = None

    def setup(self, partition_id, epoch_id):
        from pyarrow.fs import FileSystem
        # Hadoop writes file:/path, Arrow reads file:///path.
        files, path = FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", self.folder))
        files.create_dir(path, recursive=True)
        self.out = files.open_output_stream(f"{path}/part-{epoch_id:06d}-{partition_id:05d}.json")

    def handle(self, event):
        import json
        line = json.dumps({"msg_id": event["msg_id"], "party_id": event["partyId"]})
        self.out.write(f"{line}\n".encode())

    def shutdown(self, error):
        if self.out is not None:
            self.out.close()


def foreach_event_handler(spark, folder, work: str | None = None):
    """Run a user handler (here :class:`EventRecorder`) on every decoded event."""
    work = work or new_work_folder(spark, "handler")
    rows = SM.decode_stream(_topic(spark, folder), writer_schema(spark, folder))
    events = rows.where(F.col("reject_reason").isNull()).select("msg_id", *EVENT_COLUMNS)
    out = f"{work}/handled"
    start(SM.foreach_event(events, lambda: EventRecorder(out)), f"{work}/checkpoint")
    schema = T.StructType([T.StructField("msg_id", T.LongType()),
                           T.StructField("party_id", T.StringType())])
    return read_back(spark, out, schema, fmt="json")


def consume_message_ids(spark: SparkSession, topic_folder: str, checkpoint: str, out: str,
                        run: int, starting: str = "earliest", start_time=None) -> None:
    """Read the topic from where ``checkpoint`` left off (or, for a new
    checkpoint, from ``starting``) and record (run, msg_id) of every message
    read, one folder per micro-batch."""
    stream = read_topic(spark, path=topic_folder, starting=starting, start_time=start_time)
    ids = stream.select(F.lit(run).cast("int").alias("run"), "msg_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/run={run}/batch_id={batch_id}")
    start(ids.writeStream.foreachBatch(write), checkpoint)


def message_ids_read(spark: SparkSession, out: str) -> DataFrame:
    """(run, msg_id) recorded by :func:`consume_message_ids`."""
    try:
        return spark.read.parquet(out).select(F.col("run").cast("int"), "msg_id")
    except AnalysisException:
        return spark.createDataFrame([], "run int, msg_id bigint").select("run", "msg_id")
