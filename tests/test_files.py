"""Event files: Avro landing, reader schemas and SQL tables in place."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from clicktrail.plans.ingest import ingest_hits, run_ingest
from clicktrail.schema import EVENT_COLUMNS
from clicktrail.sources.event_files import (AVRO_FORMAT, MissingFieldError, query_event_table,
                                            read_with_schema, register_event_table,
                                            scan_event_files)
from clicktrail.sources.record_schema import parse_record_schema

WRITER = """// two fields of the event record
{"type": "record", "name": "E", "fields": [
  {"name": "sessionId", "type": ["null", "string"], "default": null},
  {"name": "timestamp", "type": "long"}]}"""


def _reader(extra: str) -> str:
    return WRITER.replace('{"name": "timestamp", "type": "long"}',
                          '{"name": "timestamp", "type": "long"}, ' + extra)


@pytest.fixture()
def avro_files(spark, scratch):
    path = f"{scratch}/avro"
    (spark.createDataFrame([("a", 1), (None, 2)], "sessionId string, timestamp bigint")
     .write.format(AVRO_FORMAT).save(path))
    return path


def test_reader_schema_fills_defaults(spark, avro_files):
    text = _reader('{"name": "eventType", "type": "string", "default": "unknown"}')
    rows = read_with_schema(spark, avro_files, text).orderBy("timestamp").collect()
    assert [(r["sessionId"], r["timestamp"], r["eventType"]) for r in rows] == [
        ("a", 1, "unknown"), (None, 2, "unknown")]


def test_reader_schema_without_default_fails(spark, avro_files):
    text = _reader('{"name": "botScore", "type": "boolean"}')
    with pytest.raises(MissingFieldError, match="botScore"):
        read_with_schema(spark, avro_files, text)


def test_external_table_sees_new_files(spark, scratch, sf0001):
    folder = f"{scratch}/landed"
    events = spark.read.parquet(f"{sf0001}/event_log.parquet").select(*EVENT_COLUMNS)
    events.limit(10).write.parquet(f"{folder}/part1")
    schema = parse_record_schema(spark.read.parquet(f"{sf0001}/event_schemas.parquet")
                                 .where("schema_id = 2").first()["schema_json"])
    register_event_table(spark, "landed_events", folder, schema)
    assert query_event_table(spark, "landed_events").count() == 10
    events.limit(5).write.parquet(f"{folder}/part2")
    assert query_event_table(spark, "landed_events").count() == 15
    assert query_event_table(spark, "landed_events").columns == EVENT_COLUMNS


def test_run_ingest_writes_events_and_quarantine(spark, scratch, odd):
    run_ingest(spark, odd, f"{scratch}/events", f"{scratch}/rejects", fmt="avro")
    landed = scan_event_files(spark, f"{scratch}/events", fmt="avro")
    expected = ingest_hits(spark, odd).drop("hit_id")
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0
    rejects = spark.read.parquet(f"{scratch}/rejects")
    hits = spark.read.parquet(f"{odd}/hits.parquet")
    assert rejects.count() == hits.where(F.col("remote_host").isNull()).count()
    assert {r["reason"] for r in rejects.collect()} <= {"missing remoteHost", "missing timestamp"}
    assert landed.where(F.col("eventType").isNull() | F.col("remoteHost").isNull()).count() == 0
