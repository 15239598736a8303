"""Plan checks: batch analytics stay on the JVM, scans are pruned, and
results do not depend on how many partitions a shuffle uses."""

from __future__ import annotations

import contextlib
import io

import pytest

from clicktrail.plans import event_log, hits, ingest

from .helpers import rows_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = {
    "ingest_hits": ingest.ingest_hits,
    "enrich_user_agent": hits.enrich_user_agent,
    "apply_mapping_rules": hits.apply_mapping_rules,
    "session_report": event_log.session_report,
    "active_users": event_log.active_users,
    "trending_pages": event_log.trending_pages,
    "first_events_per_session": event_log.first_events_per_session,
    "user_agent_breakdown": event_log.user_agent_breakdown,
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_in_batch_analytics(spark, sf0001, name):
    plan = _plan(JVM_ONLY[name](spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(event_log.drop_null_values(spark, sf0001))
    assert "ReadSchema: struct<sessionId:string>" in plan
    assert "PushedFilters: [IsNotNull(sessionId)]" in plan


def test_top_n_per_session_is_cut_before_the_shuffle(spark, sf0001):
    plan = _plan(event_log.first_events_per_session(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("job", [event_log.session_counts, event_log.active_users,
                                 event_log.trending_pages, hits.flag_duplicates])
def test_results_ignore_partitioning(spark, sf0001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(job(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
