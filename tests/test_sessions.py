"""Session reports on a small hand-made log, including ties and empty input."""

from __future__ import annotations

from clicktrail.operators import sessions

SCHEMA = "sessionId string, location string, timestamp bigint"


def log(spark):
    rows = [("s1", None if t == 3 else f"/p{t}", t) for t in range(12, 0, -1)]
    rows += [("s2", "/q", 100 + t) for t in range(12)]
    rows += [("s3", "/r", 5)]
    rows += [(None, "/n", 200 + t) for t in range(13)]
    return spark.createDataFrame(rows, SCHEMA)


def test_total_and_busiest(spark):
    events = log(spark)
    assert sessions.count_events(events).first()[0] == 38
    assert sessions.busiest_session(events).collect()[0].asDict() == {"session_id": "s1",
                                                                      "events": 12}


def test_first_events_order_and_missing_location(spark):
    lines = sessions.format_result_lines(sessions.first_events(log(spark))).orderBy("position")
    got = [r["line"] for r in lines.collect()]
    assert len(got) == 10
    assert got[2] == "1970-01-01 00:00:00: N/A"


def test_null_session_can_win_when_included(spark):
    events = log(spark)
    top = sessions.busiest_session(events, include_null=True).first()
    assert (top["session_id"], top["events"]) == (None, 13)
    assert sessions.busiest_session_events(events, include_null=True).count() == 13


def test_report_rows(spark):
    report = sessions.session_report(log(spark)).orderBy("position").collect()
    assert [r["position"] for r in report] == list(range(1, 11))
    assert {r["total_events"] for r in report} == {38}
    assert report[0]["timestamp"] == 1 and report[0]["session_events"] == 12


def test_overview_has_a_whole_sample_event(spark):
    events = log(spark)
    overview = sessions.session_overview(events)
    assert overview.report.count() == 10
    (sample,) = overview.sample.collect()
    assert sample in events.collect()


def test_log_without_sessions_still_has_a_total(spark):
    (row,) = sessions.session_report(log(spark).where("sessionId IS NULL")).collect()
    assert row["total_events"] == 13 and row["session_id"] is None and row["position"] is None


def test_events_of_one_session(spark):
    events = log(spark)
    assert sorted(r["timestamp"] for r in sessions.filter_session(events, "s2").collect()) == list(range(100, 112))
    assert sessions.filter_session(events, None).count() == 13
    assert sessions.filter_session(events, "S2").count() == 0


def test_empty_log(spark):
    empty = spark.createDataFrame([], SCHEMA)
    report = sessions.session_report(empty).collect()
    assert len(report) == 1 and report[0]["total_events"] == 0 and report[0]["session_id"] is None
    assert sessions.busiest_session(empty).count() == 0
    assert sessions.sample_event(empty).count() == 0


def test_tie_goes_to_smallest_id(spark):
    rows = [("b", "/x", 1), ("b", "/x", 2), ("a", "/y", 3), ("a", "/y", 4)]
    top = sessions.busiest_session(spark.createDataFrame(rows, SCHEMA)).first()
    assert top["session_id"] == "a"


def test_time_text_ignores_session_zone(spark):
    from clicktrail.functions.times import (REPORT_PATTERN, format_epoch_millis,
                                            format_epoch_millis_as)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1709630589750,), (-1,)], "ms bigint")
        rows = df.select(format_epoch_millis("ms").alias("a"),
                         format_epoch_millis_as("ms", REPORT_PATTERN).alias("b"),
                         format_epoch_millis_as("ms").alias("c")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [
        ("2024-03-05 09:23:09", "2024-03-05 09:23:09", "Tue Mar 05 09:23:09 UTC 2024"),
        ("1969-12-31 23:59:59", "1969-12-31 23:59:59", "Wed Dec 31 23:59:59 UTC 1969")]
