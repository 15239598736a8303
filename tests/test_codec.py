"""Binary event datums: known byte vectors, strict rejects and round trips."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from clicktrail.functions.binary_records import decode_records, encode_records
from clicktrail.plans import messages
from clicktrail.schema import EVENT_COLUMNS
from clicktrail.sources.messages import decode_messages, decoded, encode_messages, rejects
from clicktrail.sources.record_schema import parse_record_schema

SMALL = parse_record_schema("""
// a record of one of each kind
{"type": "record", "name": "R", "fields": [
  {"name": "b", "type": "boolean"}, {"name": "t", "type": "long"},
  {"name": "s", "type": ["null", "string"], "default": null},
  {"name": "i", "type": ["null", "int"], "default": null}]}
""")
TYPES = [pa.bool_(), pa.int64(), pa.string(), pa.int32()]


def encode(rows: list[list]) -> list[bytes]:
    columns = [pa.array(values, t) for values, t in zip(zip(*rows), TYPES)]
    return encode_records(columns, SMALL).to_pylist()


def decode(values: list[bytes | None]) -> list[tuple]:
    """(b, t, s, i, reject reason) of each value."""
    columns = decode_records(pa.array(values, pa.binary()), SMALL, SMALL.names)
    return list(zip(*(c.to_pylist() for c in columns)))


class Damaged(ValueError):
    pass


def decode_one_by_one(value: bytes) -> tuple:
    """The same reading of one value, byte by byte."""
    at = 0

    def byte():
        nonlocal at
        if at == len(value):
            raise Damaged("truncated")
        at += 1
        return value[at - 1]

    def integer():
        bits = 0
        for group in range(10):
            b = byte()
            bits |= (b & 127) << 7 * group
            if b < 128 and bits < 1 << 64:
                return bits // 2 if bits % 2 == 0 else -(bits // 2) - 1
        raise Damaged("integer too long")

    def present():
        branch = integer()
        if branch not in (0, 1):
            raise Damaged("invalid union index")
        return branch == 1

    try:
        b, t, s, i = byte(), None, None, None
        if b > 1:
            raise Damaged("invalid boolean")
        t = integer()
        if present():
            length = integer()
            if length < 0:
                raise Damaged("negative length")
            if at + length > len(value):
                raise Damaged("truncated")
            at += length
            try:
                s = value[at - length:at].decode("utf-8")
            except UnicodeDecodeError:
                raise Damaged("invalid utf-8") from None
        if present():
            i = integer()
            if not -2**31 <= i < 2**31:
                raise Damaged("int out of range")
        if at < len(value):
            raise Damaged("trailing bytes")
        return bool(b), t, s, i, None
    except Damaged as e:
        return None, None, None, None, str(e)


def test_known_bytes():
    assert encode([[True, 1704067200000, "é", 1338], [False, -1, None, None]]) == [
        bytes.fromhex("0180d08fa5986302" "04c3a902f414"), bytes.fromhex("00010000")]


def test_decodes_known_bytes():
    assert decode([bytes.fromhex("0180d08fa598630204c3a902f414"), None, bytes.fromhex("00010000")]) == [
        (True, 1704067200000, "é", 1338, None), (None, None, None, None, "null value"),
        (False, -1, None, None, None)]
    assert decode([]) == []


@pytest.mark.parametrize("hexbytes, reason", [
    ("0180d08fa5986302", "truncated"),           # value cut after the long
    ("", "truncated"),
    ("00010000ff", "trailing bytes"),
    ("02010000", "invalid boolean"),
    ("000104", "invalid union index"),           # union index 2
    ("0001020100", "negative length"),
    ("00010204c328" "00", "invalid utf-8"),      # bytes C3 28 are not UTF-8
    ("00010002feffffff1f", "int out of range"),  # zigzag value beyond 32 bits
    ("00ffffffffffffffffffff01", "integer too long"),
])
def test_rejects_damaged_values(hexbytes, reason):
    good = bytes.fromhex("00010000")
    assert decode([good, bytes.fromhex(hexbytes), good]) == [
        (False, -1, None, None, None), (None, None, None, None, reason), (False, -1, None, None, None)]


ROWS = st.lists(st.tuples(
    st.booleans(), st.integers(-(1 << 63), (1 << 63) - 1), st.one_of(st.none(), st.text()),
    st.one_of(st.none(), st.integers(-(1 << 31), (1 << 31) - 1))), min_size=1, max_size=8)


@settings(max_examples=300, deadline=None)
@given(ROWS)
def test_round_trip_property(rows):
    assert decode(encode(rows)) == [(*row, None) for row in rows]


@settings(max_examples=500, deadline=None)
@given(ROWS, st.data())
def test_damaged_batches_equal_reading_one_by_one(rows, data):
    """Bytes of valid values are replaced, removed and added at random."""
    values = []
    for value in encode(rows):
        at = data.draw(st.integers(0, len(value)))
        values.append(value[:at] + data.draw(st.binary(max_size=3)) + value[at + data.draw(st.integers(0, 3)):])
    assert decode(values) == [decode_one_by_one(v) for v in values]


def test_slices_and_chosen_fields():
    values = pa.array(encode([[True, n, "text" * n, n] for n in range(6)]), pa.binary())
    texts, reasons = decode_records(values.slice(2, 3), SMALL, ["s"])
    assert texts.to_pylist() == ["text" * n for n in (2, 3, 4)] and reasons.null_count == 3


def test_required_fields_must_not_be_null():
    with pytest.raises(ValueError, match="required field t"):
        encode([[True, None, "a", 1]])


def test_publish_then_decode_gives_back_the_log(spark, sf001):
    schema = messages.writer_schema(spark, sf001)
    events = spark.read.parquet(f"{sf001}/event_log.parquet").select(*EVENT_COLUMNS)
    published = encode_messages(events, schema, keep=[])
    keyed = published.select(F.monotonically_increasing_id().alias("msg_id"), "key", "value")
    rows = decode_messages(keyed, schema, passthrough=["msg_id", "key"])
    assert rejects(rows).count() == 0
    back = decoded(rows)
    assert back.where(~F.col("key").eqNullSafe(F.encode("partyId", "UTF-8"))).count() == 0
    back = back.select(*EVENT_COLUMNS)
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_message_table_splits_into_events_and_rejects(spark, odd):
    raw = spark.read.parquet(f"{odd}/event_messages.parquet")
    rows = messages.decode_message_table(raw, messages.writer_schema(spark, odd))
    good, bad = decoded(rows).count(), rejects(rows).count()
    assert good + bad == raw.count()
    assert rejects(rows).where(F.col("reason") == "null value").count() == raw.where(
        F.col("value").isNull()).count()


def test_message_keys_of_another_visitor(spark, odd):
    """Equal to comparing all decoded fields."""
    rows = decoded(messages.decode_message_table(spark.read.parquet(f"{odd}/event_messages.parquet"),
                                                 messages.writer_schema(spark, odd)))
    expected = sorted((r.msg_id, r.key_text, r.partyId) for r in rows.collect() if r.key_text != r.partyId)
    assert sorted(map(tuple, messages.message_key_mismatch(spark, odd).collect())) == expected
