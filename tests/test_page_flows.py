"""Page flows of repeated rows, without moving whole rows."""

from __future__ import annotations

from clicktrail.operators.journeys import page_flows
from clicktrail.schema import event_struct


def test_only_rows_equal_in_all_columns_are_one_view(spark, capsys):
    fixed = {"detectedDuplicate": False, "detectedCorruption": False, "firstInSession": False, "timestamp": 1,
             "remoteHost": "h", "sessionId": "s", "location": "/a", "eventType": "pageView"}
    views = [fixed, fixed, fixed | {"pageType": "x"}, fixed | {"javaPackage": "x"}]
    rows = [tuple(view.get(name) for name in event_struct().names) for view in views]
    flows = page_flows(spark.createDataFrame(rows, event_struct()))
    assert sorted(map(tuple, flows.collect()), key=str) == [("/a", "/a", 2), ("/a", None, 1), (None, "/a", 1)]
    capsys.readouterr()
    flows.explain()
    grouped = [line for line in capsys.readouterr().out.splitlines() if "HashAggregate" in line]
    assert grouped and not any("userAgentString" in line.split("functions=")[0] for line in grouped)
