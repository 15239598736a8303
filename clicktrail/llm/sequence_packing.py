"""Packing tokenised documents into training sequences of fixed capacity.

The number of sequences depends only on how many pieces there are of each
length, which is a table of at most ``capacity`` rows.  The packing is planned
on that table: first Martello and Toth's reduction fixes sets of pieces that
provably dominate every other way to use their longest piece, then best fit
places the remainder.  Spark numbers the pieces of each length and looks up the
place of each number, so the work on documents is never gathered in one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text_encoding import TextEncoder, read_vocabulary

_PIECE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                           ("length", pa.int64()), ("ids", pa.binary())])
_ROWS_PER_BUCKET = 4096
_SEQUENCES_AT_ONCE = 256


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048,
                 end_id: int = 0, id_bytes: int = 4) -> DataFrame:
    """Tokenise whole texts and cut those that exceed ``capacity``.

    ``docs`` has doc_id and text; ``vocabulary`` is the path of a byte-level BPE
    rank file on the driver, with the tokenizer file of the same name beside it.  The
    tokens that the latter adds, such as ``<|endoftext|>``, get their own ids.
    A document's ids are those of its text (none for null) and ``end_id``.
    Returns a row per piece: doc_id, piece (from 0), start (the document's ids
    before it), length, and ids as little-endian unsigned binary of ``id_bytes``
    (2 or 4) each.  Of a cut document only the first piece can be shorter than
    ``capacity``.
    """
    known = read_vocabulary(vocabulary)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(known).encode
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = encode(text.as_py() or "")
                tokens.append(end_id)
                ids = np.array(tokens, dtype=f"<u{id_bytes}")
                cut = len(ids) % capacity if len(ids) > capacity else 0
                starts = [*([0] if cut or len(ids) <= capacity else []),
                          *(range(cut, len(ids), capacity) if len(ids) > capacity else [])]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((doc, k, a, b - a, ids[a:b].tobytes()))
                held += len(ids)
                if held > 2_000_000:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECE_SCHEMA)],
                        schema=_PIECE_SCHEMA)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECE_SCHEMA)],
                    schema=_PIECE_SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        tokenise, "doc_id long, piece int, start long, length long, ids binary")


Sequence = tuple[int, list[tuple[int, int]]]
"""(how many sequences, [(length, pieces of that length in each), ...])"""


def _dominating_set(length: int, counts: np.ndarray, capacity: int) -> list[tuple[int, int]] | None:
    """The pieces to put with one of ``length`` if no other choice can be better."""
    room = capacity - length
    others = counts[:room + 1].copy()
    if length <= room:
        others[length] -= 1
    fitting = np.flatnonzero(others > 0)
    if not len(fitting):
        return [(length, 1)]
    longest = int(fitting[-1])
    if longest < room:
        smallest = np.repeat(fitting[:3], np.minimum(others[fitting[:3]], 3))[:3]
        if len(smallest) >= 2 and smallest[:2].sum() <= room:
            # Two others fit as well: one long piece is still as good if it is
            # no shorter than any two that fit, and three never do.
            if len(smallest) >= 3 and smallest.sum() <= room:
                return None
            partner = np.searchsorted(fitting, room - fitting, "right") - 1
            usable = (partner >= 0) & ((fitting[partner] != fitting) | (others[fitting] > 1))
            # If its best partner would be the piece itself, try the next shorter.
            lower = np.where(usable, partner, partner - 1)
            pairs = fitting + fitting[np.maximum(lower, 0)]
            if (pairs[(lower >= 0) & (pairs <= room)] > longest).any():
                return None
    return [(length, 2)] if longest == length else [(length, 1), (longest, 1)]


def reduce_by_dominance(counts: np.ndarray, capacity: int) -> list[Sequence]:
    """Fix dominating sets and take them out of ``counts`` until none is left."""
    fixed: list[Sequence] = []
    found = True
    while found:
        found = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (pieces := _dominating_set(length, counts, capacity)):
                times = int(min(counts[x] // n for x, n in pieces))
                for x, n in pieces:
                    counts[x] -= times * n
                fixed.append((times, pieces))
                found = True
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Sequence]:
    """Place the pieces, longest first, where they leave the least room."""
    open_sets: dict[int, list[Sequence]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(r for r in open_sets if r >= length):
            each, groups = room // length, open_sets.pop(room)
            while groups:
                times, pieces = groups.pop()
                full = min(times, left // each)
                if full:
                    open_sets[room - each * length].append((full, [*pieces, (length, each)]))
                    times, left = times - full, left - full * each
                if times and left:
                    open_sets[room - left * length].append((1, [*pieces, (length, left)]))
                    times, left = times - 1, 0
                if times:
                    open_sets[room].append((times, pieces))
                if not left:
                    open_sets[room] += groups
                    break
            if not left:
                break
        each = capacity // length
        if left // each:
            open_sets[capacity - each * length].append((left // each, [(length, each)]))
        if left % each:
            open_sets[capacity - left % each * length].append((1, [(length, left % each)]))
    return [group for groups in open_sets.values() for group in groups]


def plan_sequences(lengths: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, by their number among those of that length.

    A row holds: length, first (number of the first piece it places), each
    (pieces in one sequence), sequence_id of the first sequence, and offset.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in lengths.items():
        counts[length] = count
    rows, placed, sequence = [], defaultdict(int), 0
    for times, pieces in reduce_by_dominance(counts, capacity) + best_fit(counts, capacity):
        offset = 0
        for length, each in pieces:
            rows.append((length, placed[length], each, sequence, offset))
            placed[length] += times * each
            offset += length * each
        sequence += times
    plan = pd.DataFrame(rows, columns=["length", "first", "each", "sequence_id", "offset"], dtype="int64")
    return plan.sort_values(["length", "first"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to each piece; sequences are gapless from 0.

    ``pieces`` has a length column with values from 1 to ``capacity``; columns
    named sequence_id or offset are replaced.  Repeated rows are pieces of their
    own, and an empty table gives an empty result.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select(*kept).checkpoint()
    # At most one row for each length up to the capacity.
    lengths = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    if any(x is None or not 1 <= x <= capacity for x in lengths):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan = plan_sequences(lengths, capacity)

    # Number the pieces of a length: by bucket, and within the bucket.
    buckets = 1 + sum(lengths.values()) // _ROWS_PER_BUCKET
    row = F.struct(*kept)
    spread = pieces.select(row.alias("row"), F.col("length").alias("len"),
                           F.pmod(F.xxhash64(*kept), F.lit(buckets)).alias("bucket"))
    earlier = (Window.partitionBy("len").orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = spread.groupBy("len", "bucket").count().select(
        "len", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("len", "bucket").orderBy("row"))
    numbered = spread.withColumn("number", within - 1).join(offsets, ["len", "bucket"])
    numbered = numbered.select("row", "len", (F.col("before") + F.col("number")).alias("number"))

    starts = plan["length"].to_numpy() * (1 << 48) + plan["first"].to_numpy()
    table = plan[["length", "first", "each", "sequence_id", "offset"]].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, length.to_numpy() * (1 << 48) + number.to_numpy(), "right") - 1
        size, first, each, sequence, offset = table[at].T
        local = number.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + local // each, "offset": offset + local % each * size})

    placed = numbered.withColumn("place", place("len", "number"))
    return placed.select("row.*", "place.*")


def read_ids(batches: Iterator[pa.RecordBatch], id_bytes: int) -> Iterator[pa.RecordBatch]:
    """Turn the tokens of sequences from binary to numbers.

    As numbers they take more room, so a few sequences are handed on at a time.
    """
    for batch in batches:
        for first in range(0, batch.num_rows, _SEQUENCES_AT_ONCE):
            sequence, tokens, pieces = batch.slice(first, _SEQUENCES_AT_ONCE).columns
            parts = tokens.to_pylist()
            ends = np.cumsum([0, *map(len, parts)]) // id_bytes
            ids = np.frombuffer(b"".join(parts), f"<u{id_bytes}").astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([sequence, lists, pieces], ["sequence_id", "tokens", "pieces"])


def join_sequences(packed: DataFrame, id_bytes: int = 4) -> DataFrame:
    """The training sequences: sequence_id, tokens and pieces.

    ``packed`` has the pieces of ``token_pieces`` with their places from
    ``pack_pieces``.  ``tokens`` holds the ids of a sequence in order, and
    ``pieces`` tells which part of which document lies at which offset.
    """
    listed = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(
        F.struct("offset", "length", "doc_id", "piece", "start", "ids"))).alias("all"))
    joined = listed.select(
        "sequence_id", F.aggregate("all", F.lit(b""), lambda ids, one: F.concat(ids, one["ids"])).alias("tokens"),
        F.transform("all", lambda one: one.dropFields("ids")).alias("pieces"))
    sequence, _, pieces = joined.schema
    return joined.mapInArrow(partial(read_ids, id_bytes=id_bytes), T.StructType(
        [sequence, T.StructField("tokens", T.ArrayType(T.IntegerType())), pieces]))
