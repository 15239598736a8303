"""Windows that are open when a stream stops, read from its state once."""

from __future__ import annotations

from clicktrail.plans import streams
from clicktrail.schema import event_struct


def test_results_do_not_read_the_state_again(spark, scratch, capsys):
    values = {"detectedDuplicate": False, "detectedCorruption": False, "firstInSession": False, "timestamp": 1,
              "remoteHost": "h", "partyId": "p", "eventType": "pageView"}
    row = tuple(values.get(name) for name in event_struct().names)
    spark.createDataFrame([row], event_struct()).write.parquet(f"{scratch}/event_log.parquet")
    found = streams.active_users_stream(spark, scratch)
    assert [r["active_users"] for r in found.collect()] == [1] * 360
    capsys.readouterr()
    found.explain()
    assert "BatchScan" not in capsys.readouterr().out
