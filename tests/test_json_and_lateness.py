"""JSON lines and late arrivals against plain-Python readings of their rules."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F
from clicktrail.operators.lateness import late_rows
from clicktrail.plans import messages
from clicktrail.schema import EVENT_FIELDS

_EDGES = re.compile(r"\A[\s﻿]+|\s+\Z", re.ASCII)
_RANGES = {"int": (-(1 << 31), (1 << 31) - 1), "bigint": (-(1 << 63), (1 << 63) - 1)}


def _reject_constant(name):
    raise ValueError(name)


def _document(line: str):
    text = _EDGES.sub("", line)
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name, kind, _ in EVENT_FIELDS:
        v = obj.get(name)
        if kind == "boolean":
            out[name] = v if isinstance(v, bool) else None
        elif kind == "string":
            out[name] = v if isinstance(v, str) else None
        else:
            lo, hi = _RANGES[kind]
            if name == "timestamp" and isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
                v = int(v)
            ok = isinstance(v, int) and not isinstance(v, bool) and lo <= v <= hi
            out[name] = v if ok else None
    return out


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
def test_late_messages_match_running_maximum(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows = messages.decoded(messages.decode_message_table(
        spark.read.parquet(f"{folder}/event_messages.parquet"), messages.writer_schema(spark, folder)))
    arrivals = spark.read.parquet(f"{folder}/event_messages.parquet").select("msg_id", "msg_ts")
    ordered = rows.join(arrivals, "msg_id").select("msg_id", "msg_ts", "timestamp")
    seen = None
    expected = {}
    for r in sorted(ordered.collect(), key=lambda r: (r["msg_ts"], r["msg_id"])):
        if seen is not None and seen - r["timestamp"] > 600_000:
            expected[r["msg_id"]] = seen - r["timestamp"]
        seen = r["timestamp"] if seen is None else max(seen, r["timestamp"])
    got = {r["msg_id"]: r["lateness_ms"] for r in late_rows(ordered).collect()}
    assert got == expected
    assert {r["msg_id"] for r in messages.late_events_dropped(spark, folder).collect()} == set(expected)
