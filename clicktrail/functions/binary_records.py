"""Binary encoding of flat records: one bare datum per message value.

The encoding is Avro's binary encoding restricted to flat records: fields in
record order; a boolean is one byte 0 or 1; int and long are zigzag
variable-length integers; a string is its byte length (as a long) followed by
its UTF-8 bytes; a nullable field is a union index (a long) followed by the
value of that branch.

Both directions work on whole Arrow batches inside Spark tasks, one field at a
time: decoding keeps a position in every value of the batch and moves them all
past the field together.  Decoding validates strictly: a value must be exactly
one complete datum.  All fields are checked, but only those asked for are built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ..sources.record_schema import RecordField, RecordSchema

_ARROW = {"boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64(),
          "string": pa.string(), "bytes": pa.binary()}
_NUMPY = {"boolean": np.bool_, "int": np.int32, "long": np.int64}
_INT = np.iinfo(np.int32)
_LONGEST_INTEGER = 10  # bytes of a 64-bit integer in groups of 7 bits


def _null_branch(field: RecordField) -> int:
    return 0 if field.null_first else 1


def _from_parts(offsets: np.ndarray, data: np.ndarray, present: np.ndarray | None = None) -> pa.Array:
    """Binary values that lie one after another in ``data``."""
    bitmap = None if present is None else pa.py_buffer(np.packbits(present, bitorder="little"))
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        bitmap, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


# ---------------------------------------------------------------- encoding

def _encode_integers(numbers: np.ndarray, present: np.ndarray) -> pa.Array:
    """Zigzag variable-length integers; no bytes where nothing is present."""
    numbers = numbers.astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    rest = zigzag[:, None] >> np.arange(0, 7 * _LONGEST_INTEGER, 7, dtype=np.uint64)
    used = (rest != 0) & present[:, None]
    used[:, 0] = present
    more = np.zeros_like(used)
    more[:, :-1] = used[:, 1:]
    groups = (rest & np.uint64(0x7F)).astype(np.uint8) | (more.astype(np.uint8) << 7)
    return _from_parts(_offsets(used.sum(axis=1)), groups[used])


def _encode_field(column: pa.Array, field: RecordField) -> list[pa.Array]:
    """The pieces of a field's encoding, each with one entry per record."""
    present = column.is_valid().to_numpy(zero_copy_only=False)
    everywhere = np.ones(len(column), bool)
    pieces = []
    if field.nullable:
        null = _null_branch(field)
        pieces.append(_encode_integers(np.where(present, 1 - null, null), everywhere))
    elif column.null_count:
        raise ValueError(f"required field {field.name} is null")
    if field.avro_type in ("string", "bytes"):
        raw = column.cast(pa.large_binary())
        lengths = pc.binary_length(raw).fill_null(0).to_numpy(zero_copy_only=False)
        return pieces + [_encode_integers(lengths, present), raw]
    numbers = column.fill_null(False if field.avro_type == "boolean" else 0).to_numpy(zero_copy_only=False)
    if field.avro_type == "boolean":
        return pieces + [_from_parts(_offsets(present), numbers[present].astype(np.uint8))]
    return pieces + [_encode_integers(numbers, present)]


def encode_records(columns: list[pa.Array], schema: RecordSchema) -> pa.Array:
    """One datum per record from the schema's columns, in record order."""
    pieces = [p for column, field in zip(columns, schema.fields) for p in _encode_field(column, field)]
    separator = pa.scalar(b"", pa.large_binary())
    return pc.binary_join_element_wise(*pieces, separator, null_handling="replace",
                                       null_replacement="").cast(pa.binary())


def encode_batches(batches: Iterator[pa.RecordBatch], schema: RecordSchema, passthrough: list[str],
                   value_col: str = "value") -> Iterator[pa.RecordBatch]:
    """Encode the record fields of each Arrow batch into ``value_col``.

    The batches hold the pass-through columns, then the fields in record order.
    """
    for batch in batches:
        kept, fields = batch.columns[:len(passthrough)], batch.columns[len(passthrough):]
        yield pa.RecordBatch.from_arrays([*kept, encode_records(fields, schema)],
                                         names=[*passthrough, value_col])


# ---------------------------------------------------------------- decoding

class _Values:
    """A batch of values, each read up to its own position.

    Reading methods take the indices of the values to read, and return those that
    could be read with what was found in them.  The others get a reject reason.
    """

    def __init__(self, values: pa.Array):
        raw = values.cast(pa.large_binary())
        _, offsets, data = raw.buffers()
        ends = np.frombuffer(offsets, np.int64)[raw.offset:raw.offset + len(raw) + 1]
        self.data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        self.position, self.end = ends[:-1].copy(), ends[1:]
        self.reasons = np.full(len(raw), None, object)
        self.reasons[raw.is_null().to_numpy(zero_copy_only=False)] = "null value"
        # Number of non-ASCII bytes before each byte: texts without any need no check.
        self.non_ascii = _offsets(self.data > 0x7F)

    def readable(self) -> np.ndarray:
        return np.flatnonzero(np.equal(self.reasons, None))

    def require(self, rows: np.ndarray, holds: np.ndarray, reason: str, *found: np.ndarray):
        """Reject the rows for which a condition doesn't hold."""
        if not holds.all():
            self.reasons[rows[~holds]] = reason
            rows, found = rows[holds], tuple(f[holds] for f in found)
        return (rows, *found) if found else rows

    def read_bytes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = self.require(rows, self.position[rows] < self.end[rows], "truncated")
        found = self.data[self.position[rows]]
        self.position[rows] += 1
        return rows, found

    def read_integers(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zigzag = np.zeros(len(self.position), np.uint64)
        unfinished = rows
        for group in range(_LONGEST_INTEGER):
            unfinished, byte = self.read_bytes(unfinished)
            if group == _LONGEST_INTEGER - 1:  # one bit of 64 is left
                unfinished, byte = self.require(unfinished, byte <= 1, "integer too long", byte)
            zigzag[unfinished] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * group)
            unfinished = unfinished[byte > 0x7F]
            if not len(unfinished):
                break
        rows = rows[np.equal(self.reasons[rows], None)]
        bits = zigzag[rows]
        return rows, (bits >> np.uint64(1)).astype(np.int64) ^ -(bits & np.uint64(1)).astype(np.int64)

    def read_stretches(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and length of byte strings."""
        rows, lengths = self.read_integers(rows)
        rows, lengths = self.require(rows, lengths >= 0, "negative length", lengths)
        rows, lengths = self.require(rows, lengths <= self.end[rows] - self.position[rows], "truncated", lengths)
        starts = self.position[rows]
        self.position[rows] += lengths
        return rows, starts, lengths

    def copy(self, starts: np.ndarray, lengths: np.ndarray, present: np.ndarray | None = None) -> pa.Array:
        offsets = _offsets(lengths)
        source = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        return _from_parts(offsets, self.data[source], present)

    def are_texts(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether each stretch is valid UTF-8."""
        valid = self.non_ascii[starts] == self.non_ascii[starts + lengths]
        doubtful = np.flatnonzero(~valid)
        texts = self.copy(starts[doubtful], lengths[doubtful])
        try:
            texts.cast(pa.large_string())
            valid[doubtful] = True
        except pa.ArrowInvalid:  # find the damaged ones
            valid[doubtful] = [_is_text(t) for t in texts.to_pylist()]
        return valid


def _is_text(raw: bytes) -> bool:
    try:
        raw.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def _read_field(values: _Values, field: RecordField) -> tuple[np.ndarray, ...]:
    """Read one field of all values: the rows where it isn't null, and its contents."""
    rows = values.readable()
    if field.nullable:
        rows, branch = values.read_integers(rows)
        rows, branch = values.require(rows, (branch == 0) | (branch == 1), "invalid union index", branch)
        rows = rows[branch != _null_branch(field)]
    if field.avro_type == "boolean":
        rows, found = values.read_bytes(rows)
        return values.require(rows, found <= 1, "invalid boolean", found)
    if field.avro_type in ("int", "long"):
        rows, found = values.read_integers(rows)
        if field.avro_type == "int":
            return values.require(rows, (found >= _INT.min) & (found <= _INT.max), "int out of range", found)
        return rows, found
    rows, starts, lengths = values.read_stretches(rows)
    if field.avro_type == "string":
        return values.require(rows, values.are_texts(starts, lengths), "invalid utf-8", starts, lengths)
    return rows, starts, lengths


def _build_column(values: _Values, field: RecordField, rows: np.ndarray, *found: np.ndarray) -> pa.Array:
    """The field's column: null where it was null or the value was rejected."""
    kept = np.equal(values.reasons[rows], None)
    rows, found = rows[kept], [f[kept] for f in found]
    present = np.zeros(len(values.reasons), bool)
    present[rows] = True
    if field.avro_type in _NUMPY:
        column = np.zeros(len(present), _NUMPY[field.avro_type])
        column[rows] = found[0]
        return pa.array(column, mask=~present)
    starts, lengths = np.zeros((2, len(present)), np.int64)
    starts[rows], lengths[rows] = found
    column = values.copy(starts, lengths, present)
    return column.cast(pa.binary()).cast(_ARROW[field.avro_type])


def decode_records(column: pa.Array, schema: RecordSchema, fields: list[str]) -> list[pa.Array]:
    """The columns of ``fields``, then the reject reasons (null when a value decoded)."""
    values = _Values(column)
    read = {field.name: (field, *_read_field(values, field)) for field in schema.fields}
    rows = values.readable()
    values.require(rows, values.position[rows] == values.end[rows], "trailing bytes")
    return [_build_column(values, *read[name]) for name in fields] + [pa.array(values.reasons, pa.string())]


def decode_batches(batches: Iterator[pa.RecordBatch], value_col: str, schema: RecordSchema,
                   passthrough: list[str], fields: list[str]) -> Iterator[pa.RecordBatch]:
    """Decode the ``value_col`` of each Arrow batch.

    Output: the pass-through columns, the record's ``fields``, and
    ``reject_reason`` (null when the value decoded).
    """
    for batch in batches:
        kept = [batch.column(c) for c in passthrough]
        yield pa.RecordBatch.from_arrays(kept + decode_records(batch.column(value_col), schema, fields),
                                         names=[*passthrough, *fields, "reject_reason"])
