"""Stream flags against a brute-force reading of their definition."""

from __future__ import annotations

import random

from clicktrail.plans import streams

GAP = 30 * 60 * 1000
KEYS = ["party_id", "session_id", "page_view_id", "event_type"]


def _brute(pdf, keys, first_mode):
    pdf = pdf.sort_values(["ts_ms", "hit_id"])
    last = {}
    out = {}
    for row in pdf.itertuples(index=False):
        key = tuple(getattr(row, k) for k in keys)
        if first_mode and key[0] is None:
            out[row.hit_id] = False
            continue
        prev = last.get(key)
        repeat = prev is not None and row.ts_ms - prev <= GAP
        out[row.hit_id] = (not repeat) if first_mode else repeat
        last[key] = row.ts_ms if prev is None else max(prev, row.ts_ms)
    return out


def _nullable(pdf):
    return pdf.astype(object).where(pdf.notna(), None)


def test_duplicate_stream_matches_definition(spark, odd):
    pdf = _nullable(spark.read.parquet(f"{odd}/hits.parquet").select("hit_id", "ts_ms", *KEYS)
                    .toPandas())
    expected = _brute(pdf, KEYS, first_mode=False)
    got = {r["hit_id"]: r["detected_duplicate"]
           for r in streams.flag_duplicates_stream(spark, odd).collect()}
    assert got == expected


def test_first_in_session_stream_matches_definition(spark, odd):
    pdf = _nullable(spark.read.parquet(f"{odd}/hits.parquet").select("hit_id", "ts_ms",
                                                                     "session_id").toPandas())
    expected = _brute(pdf, ["session_id"], first_mode=True)
    got = {r["hit_id"]: r["first_in_session"]
           for r in streams.flag_first_in_session_stream(spark, odd).collect()}
    assert got == expected


def test_late_hits_keep_a_row_and_their_flag(spark, scratch):
    minute = 60_000
    arrivals = [[(1, 100 * minute), (2, 200 * minute)],
                [(3, 300 * minute)],
                [(4, 110 * minute), (5, 50 * minute), (6, 229 * minute), (7, 231 * minute + 1)]]
    schema = ("hit_id bigint, ts_ms bigint, party_id string, session_id string, page_view_id string,"
              " event_type string")
    for hits in arrivals:
        rows = [(i, ts, "p", "s", None, "pageView") for i, ts in hits]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/hits.parquet")
        repeats = streams.flag_duplicates_stream(spark, scratch, work=f"{scratch}/repeats")
        opens = streams.flag_first_in_session_stream(spark, scratch, work=f"{scratch}/opens")
    repeated = {1: False, 2: False, 3: False, 4: True, 5: False, 6: True, 7: True}
    assert {r["hit_id"]: r["detected_duplicate"] for r in repeats.collect()} == repeated
    assert {r["hit_id"]: not r["first_in_session"] for r in opens.collect()} == repeated


def test_many_small_groups_are_flagged_together(spark, scratch):
    pick = random.Random(4)
    schema = ("hit_id bigint, ts_ms bigint, party_id string, session_id string, page_view_id string,"
              " event_type string")
    rows = [(i, pick.randrange(8 * GAP), *(pick.choice([None, "a", f"v{i % 9_000}"]) for _ in range(3)), "pageView")
            for i in range(60_000)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/hits.parquet")
    pdf = _nullable(spark.read.parquet(f"{scratch}/hits.parquet").toPandas())
    flagged = streams.flag_duplicates_stream(spark, scratch, work=f"{scratch}/work")
    assert {r["hit_id"]: r["detected_duplicate"] for r in flagged.collect()} == _brute(pdf, KEYS, first_mode=False)
    assert spark.read.format("statestore").load(f"{scratch}/work/checkpoint").count() < 2_000


def test_many_sessions_are_flagged_together(spark, scratch):
    schema = "hit_id bigint, ts_ms bigint, session_id string"
    rows = [(i, i * 1000, f"s{i % 5_000}") for i in range(10_000)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/hits.parquet")
    flagged = streams.flag_first_in_session_stream(spark, scratch, work=f"{scratch}/work")
    # A session's second hit comes 5,000 seconds after its first.
    assert flagged.where("first_in_session").count() == 10_000
    assert spark.read.format("statestore").load(f"{scratch}/work/checkpoint").count() < 2_000
