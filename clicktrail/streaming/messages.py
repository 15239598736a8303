"""Streaming jobs over the keyed event topic.

Decoding, the live feed, landing and forwarding are stateless: each
micro-batch is processed on its own, and outputs are written under the
micro-batch ID (overwrite), so a retried batch replaces its output and a
restart from the checkpoint neither loses nor repeats messages.
"""

from __future__ import annotations

import socket
from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from ..operators.json_lines import event_json
from ..schema import EVENT_COLUMNS
from ..sources.event_files import AVRO_FORMAT
from ..sources.messages import decode_messages, key_text
from ..sources.record_schema import RecordSchema


def decode_stream(messages: DataFrame, schema: RecordSchema, keep=("msg_id",),
                  fields: list[str] | None = None) -> DataFrame:
    """Decode a message stream: kept envelope columns, ``key_text``, the record's
    ``fields`` (by default all 28) and ``reject_reason``."""
    staged = messages.select(*keep, key_text("key").alias("key_text"), "value")
    return decode_messages(staged, schema, passthrough=[*keep, "key_text"], fields=fields)


def write_decoded_batches(out_root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: decoded events and rejects of each batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.where(F.col("reject_reason").isNull()).drop("reject_reason")
             .write.mode("overwrite").parquet(f"{out_root}/decoded/batch_id={batch_id}"))
            (batch.where(F.col("reject_reason").isNotNull())
             .select("msg_id", F.col("reject_reason").alias("reason"))
             .write.mode("overwrite").parquet(f"{out_root}/rejects/batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return write


def land_batches(working: str, published: str, max_records_per_file: int | None = None):
    """foreachBatch function: one folder of Avro event files per batch.

    Files are written below ``working`` and moved to ``published`` as a whole
    folder once complete, so readers of ``published`` only see complete files.
    A retried batch that was published before leaves it as it is.  The trigger
    interval sets how often files roll.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        path = batch.sparkSession._jvm.org.apache.hadoop.fs.Path
        done, target = path(f"{working}/batch_id={batch_id}"), path(f"{published}/batch_id={batch_id}")
        files = target.getFileSystem(batch.sparkSession._jsparkSession.sessionState().newHadoopConf())
        if files.exists(target):
            return
        w = (batch.where(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS)
             .write.mode("overwrite").format(AVRO_FORMAT))
        if max_records_per_file:
            w = w.option("maxRecordsPerFile", max_records_per_file)
        w.save(done.toString())
        files.mkdirs(target.getParent())
        if not files.rename(done, target):
            raise OSError(f"could not publish {done} as {target}")
    return write


def forwardable_lines(decoded: DataFrame) -> DataFrame:
    """msg_id and the JSON line of each decodable event not flagged duplicate;
    corrupt events pass."""
    ok = decoded.where(F.col("reject_reason").isNull() & ~F.col("detectedDuplicate"))
    return ok.select("msg_id", event_json().alias("line"))


class SocketLines:
    """Outbound sink: UTF-8 lines over one TCP connection per partition."""

    def __init__(self, host: str, port: int, timeout_s: float = 30.0):
        self.host, self.port, self.timeout_s = host, port, timeout_s

    def __call__(self, rows) -> None:
        with socket.create_connection((self.host, self.port), self.timeout_s) as conn:
            for row in rows:
                conn.sendall(row["line"].encode("utf-8") + b"\n")


def forward_batches(send_partition: Callable | None = None, files_out: str | None = None):
    """foreachBatch function forwarding each batch's lines.

    With ``send_partition`` (for example :class:`SocketLines`) every
    partition opens one connection and writes its lines.  With ``files_out``
    the lines are written as text files, a stand-in for the outbound endpoint,
    to ``lines`` below it, and then msg_id and line of what was sent to ``sent``.
    Delivery is at least once: a retried batch sends again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if send_partition is not None:
                batch.foreachPartition(send_partition)
            if files_out is not None:
                batch.select("line").write.mode("overwrite").text(f"{files_out}/lines/batch_id={batch_id}")
                batch.write.mode("overwrite").parquet(f"{files_out}/sent/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


class EventHandler:
    """A user's handler of stream events: ``setup`` before a partition's
    events, ``handle`` for each, ``shutdown`` after (also after an error)."""

    def setup(self, partition_id: int, epoch_id: int) -> None:
        pass

    def handle(self, event) -> None:
        raise NotImplementedError

    def shutdown(self, error: Exception | None) -> None:
        pass


class _HandlerWriter:
    """Adapts an :class:`EventHandler` factory to ``writeStream.foreach``."""

    def __init__(self, factory: Callable[[], EventHandler]):
        self.factory = factory
        self.handler = None

    def open(self, partition_id, epoch_id):
        self.handler = self.factory()
        self.handler.setup(partition_id, epoch_id)
        return True

    def process(self, row):
        self.handler.handle(row)

    def close(self, error):
        if self.handler is not None:
            self.handler.shutdown(error)


def foreach_event(stream: DataFrame, factory: Callable[[], EventHandler]):
    """A stream writer running a fresh handler per partition and epoch."""
    return stream.writeStream.foreach(_HandlerWriter(factory))
