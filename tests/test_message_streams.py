"""Message streams over several micro-batches and across a restart."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from clicktrail.operators.quality import flag_hits
from clicktrail.plans import messages, streams
from clicktrail.plans.ingest import HIT_SCHEMA, ingest_hits
from clicktrail.plans.streams import (
    _seen_before, foreach_event_handler, ingest_batches, publish_ingested_hits)
from clicktrail.operators.pages import load_page_rules
from clicktrail.operators.user_agents import load_ua_rules
from clicktrail.schema import EVENT_COLUMNS
from clicktrail.sources.messages import decode_messages, decoded, read_topic
from clicktrail.sources.tables import read_table
from clicktrail.streaming import messages as SM
from clicktrail.streaming.runner import read_table_stream, start


def _split_by_time(spark, table, time_col, out, prefix, parts=3):
    """Copies of a table split by time into ``parts`` single files, written
    for the test so a stream sees several arrivals in time order."""
    bounds = table.agg(F.min(time_col), F.max(time_col)).first()
    lo, hi = bounds
    os.makedirs(out, exist_ok=True)
    names = []
    for i in range(parts):
        a = lo + (hi - lo) * i / parts
        b = lo + (hi - lo) * (i + 1) / parts
        cond = (F.col(time_col) >= a) & ((F.col(time_col) < b) if i < parts - 1 else F.lit(True))
        tmp = f"{out}/_tmp{i}"
        table.where(cond).coalesce(1).write.parquet(tmp)
        src = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
        names.append(f"{prefix}_{i}.parquet")
        shutil.copy(f"{tmp}/{src}", f"{out}/_{names[-1]}")
    return names


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_decode_stream_resumes_without_loss_or_repeats(spark, odd, scratch):
    staged = f"{scratch}/staged"
    names = _split_by_time(spark, spark.read.parquet(f"{odd}/event_messages.parquet"), "msg_ts",
                           staged, "event_messages")
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    schema = messages.writer_schema(spark, odd)
    out = f"{scratch}/out"

    def run():
        stream = read_topic(spark, path=topic, max_files_per_trigger=1)
        start(SM.decode_stream(stream, schema).writeStream.foreachBatch(
            SM.write_decoded_batches(out)), f"{scratch}/checkpoint")
    shutil.copy(f"{staged}/_{names[0]}", f"{topic}/{names[0]}")
    run()
    for name in names[1:]:
        shutil.copy(f"{staged}/_{name}", f"{topic}/{name}")
    run()
    got = spark.read.parquet(f"{out}/decoded").drop("batch_id").select("msg_id", "key_text",
                                                                      *EVENT_COLUMNS)
    assert spark.read.parquet(f"{out}/decoded").select("batch_id").distinct().count() == 3
    assert _same(got, messages.decode_event_messages(spark, odd))
    assert got.select("msg_id").distinct().count() == got.count()
    rejected = spark.read.parquet(f"{out}/rejects").select("msg_id")
    assert _same(rejected, messages.undecodable_messages(spark, odd).select("msg_id"))


def test_ingest_and_publish_over_batches_equals_batch_ingest(spark, sf0001, scratch):
    hits_dir = f"{scratch}/hits"
    names = _split_by_time(spark, spark.read.parquet(f"{sf0001}/hits.parquet"), "ts_ms",
                           hits_dir, "hits")
    for name in names:
        shutil.move(f"{hits_dir}/_{name}", f"{hits_dir}/{name}")
    schema = messages.writer_schema(spark, sf0001)
    fn = ingest_batches(f"{scratch}/work", load_ua_rules(read_table(spark, sf0001, "ua_rules")),
                        load_page_rules(read_table(spark, sf0001, "page_rules")), schema)
    stream = read_table_stream(spark, hits_dir, "hits", HIT_SCHEMA, max_files_per_trigger=1)
    start(stream.writeStream.foreachBatch(fn), f"{scratch}/checkpoint")
    published = spark.read.parquet(f"{scratch}/work/messages").drop("batch_id")
    back = decoded(decode_messages(published, schema, passthrough=["hit_id"])).select(
        "hit_id", *EVENT_COLUMNS)
    assert _same(back, ingest_hits(spark, sf0001))


def test_first_batch_moves_no_hits_to_look_for_earlier_ones(spark, scratch, capsys):
    sessions = spark.createDataFrame([("s1",), ("s2",), (None,)], "session_id string")
    new = sessions.join(_seen_before(spark, f"{scratch}/sessions", 0, sessions.schema), "session_id", "left_anti")
    new.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan
    assert new.count() == 3
    spark.createDataFrame([("s2",)], sessions.schema).write.parquet(f"{scratch}/sessions/batch_id=0")
    for batch_id, seen in ((0, 0), (1, 1)):
        assert _seen_before(spark, f"{scratch}/sessions", batch_id, sessions.schema).count() == seen


def test_hits_are_cached_before_several_stages_use_them(spark, sf0001, scratch, monkeypatch):
    def cached():
        return len(spark.sparkContext._jsc.sc().getRDDStorageInfo())

    def flagged(hits):
        found.append(cached())
        return flag_hits(hits)

    found, before = [], cached()
    monkeypatch.setattr(streams, "flag_hits", flagged)
    publish_ingested_hits(spark, sf0001, work=scratch)
    assert found == [before + 1]


def test_handler_sees_every_decodable_event(spark, odd):
    got = foreach_event_handler(spark, odd)
    assert _same(got, messages.decode_event_messages(spark, odd).select("msg_id", F.col("partyId").alias("party_id")))


def test_ingested_hits_reach_the_topic_once(spark, sf0001, scratch):
    for _ in range(2):  # the second run finds nothing new
        published = publish_ingested_hits(spark, sf0001, work=scratch)
    topic = spark.read.parquet(f"{scratch}/topic")
    assert _same(topic.select("key", "value"), published.select("key", "value"))
    assert topic.select("msg_id").distinct().count() == topic.count() == ingest_hits(spark, sf0001).count()
