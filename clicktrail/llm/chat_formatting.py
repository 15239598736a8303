"""Formatting conversations as token sequences for training chat models.

A turn is assembled from tokens, not from text: its role and its text are encoded
separately, and ids that the vocabulary doesn't use mark where they begin and end.
So no text can pass for a mark.  As decoded sequences show marks as strings, the
same strings within texts are escaped, which ``read_turns`` undoes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_encoding import TextEncoder, Vocabulary, read_vocabulary

MARKS = ("<turn>", "<text>", "</turn>")
_TURNS = "role string, text string, learned string, formatted string"


class ChatTemplate:
    """``<turn>role<text>text</turn>``, each mark being one reserved id after those of the vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.encoder = TextEncoder(vocabulary, added_tokens=False)
        added = vocabulary.added
        free = 1 + max([*added.values(), len(vocabulary.rank_lines.splitlines()) - 1])
        self.marks = np.arange(free, free + len(MARKS), dtype=np.int32)
        controls = [re.escape(c[0]) + r"{}(\\*)" + re.escape(c[1:]) for c in (*MARKS, *added)]
        self._plain = re.compile("|".join(c.format("") for c in controls))
        self._escaped = re.compile("|".join(c.format(r"\\") for c in controls))

    def escape(self, text: str) -> str:
        """Put one more backslash after the first character of each control string."""
        return self._plain.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)

    def restore(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0][0] + m[0][2:], text)

    def assemble(self, role: str, text: str, learned: bool) -> tuple[np.ndarray, np.ndarray]:
        """A turn's ids, and which of them the model learns to write: the text's, if ``learned``."""
        begin, middle, end = self.marks[:, None]
        parts = [begin, self.encoder.encode(self.escape(role)), middle, self.encoder.encode(self.escape(text)), end]
        bounds = np.cumsum([len(p) for p in parts])
        steps = np.zeros(bounds[-1], dtype=np.int8)
        if learned:
            steps[bounds[2]] += 1  # the text's first id, or the end mark of an empty text
            steps[bounds[3]] -= 1
        return np.concatenate(parts).astype(np.int32), np.cumsum(steps, dtype=np.int8)

    def take_apart(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, str]:
        """Role, text, learned text and the whole turn as a string, from the ids alone."""
        places = np.flatnonzero(ids >= self.marks[0])
        if ids[places].tolist() != self.marks.tolist():
            raise ValueError("not the ids of one turn")
        role, text = (self.encoder.decode(part[1:].tolist()) for part in np.split(ids[:-1], places[1:2]))
        learned = self.encoder.decode(ids[mask.astype(bool)].tolist())
        return self.restore(role), self.restore(text), self.restore(learned), MARKS[0] + role + MARKS[1] + text + MARKS[2]


def format_turns(table: DataFrame, vocabulary: str | None = None, learned_role: str = "assistant") -> DataFrame:
    """Token ids and loss mask of every turn.

    ``table`` has conv_id, turn, role and text, a row for each turn.  Returns a row
    for each: conv_id, turn, tokens, and mask, which is 1 for the ids of texts of the
    ``learned_role`` and 0 elsewhere.  A conversation's sequence is that of its turns in
    order; turns are rows of their own, so that a conversation may have any length.
    A null role or text is an empty one, and repeated rows are turns of their own.
    ``vocabulary`` is the path of a byte-level BPE rank file on the driver.
    """
    known = read_vocabulary(vocabulary)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(known)
        for batch in batches:
            turns = [template.assemble(role.as_py() or "", text.as_py() or "", role.as_py() == learned_role)
                     for role, text in zip(batch.column("role"), batch.column("text"), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array([ids for ids, _ in turns], pa.list_(pa.int32())),
                 pa.array([mask for _, mask in turns], pa.list_(pa.int8()))], ["conv_id", "turn", "tokens", "mask"])

    return table.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                        F.col("text").cast("string")).mapInArrow(
        assemble, "conv_id long, turn long, tokens array<int>, mask array<tinyint>")


def read_turns(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The turns that formatted ids hold: conv_id, turn, role, text, learned and formatted.

    ``learned`` is the text under the loss mask, and ``formatted`` the turn as a string
    with its marks and escapes.
    """
    known = read_vocabulary(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(known)
        for batch in batches:
            turns = [template.take_apart(np.array(ids.as_py(), np.int32), np.array(mask.as_py(), np.int8))
                     for ids, mask in zip(batch.column("tokens"), batch.column("mask"), strict=True)]
            columns = [pa.array(c, pa.string()) for c in (zip(*turns) if turns else [[]] * 4)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), *columns],
                                             ["conv_id", "turn", "role", "text", "learned", "formatted"])

    return formatted.mapInArrow(read, f"conv_id long, turn long, {_TURNS}")


def fingerprint_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``read_turns``, to compare it with its source.

    Turns count by number, those without one last, then by role and text.  A digest
    of a whole conversation has to read it in order; it is read turn by turn from
    sorted rows, so that memory doesn't grow with its length.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), "role", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        done: list[tuple] = []
        open_id, state = None, None

        def close() -> None:
            if state:
                said, learned, n_turns, loss_chars, chars = state
                done.append((open_id, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), chars))

        def flush() -> pa.RecordBatch:
            rows = [dict(zip(names, row, strict=True)) for row in done]
            done.clear()
            return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names]))

        for batch in batches:
            for conv_id, role, text, learned, formatted in zip(
                    *(batch.column(c) for c in ("conv_id", "role", "text", "learned", "formatted")), strict=True):
                if state is None or conv_id.as_py() != open_id:
                    close()
                    open_id, state = conv_id.as_py(), [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                state[0].update(f"{role.as_py()}\n{text.as_py()}\n".encode())
                state[1].update(learned.as_py().encode())
                state[2] += 1
                state[3] += len(learned.as_py())
                state[4] += len(formatted.as_py())
            yield flush()
        close()
        yield flush()

    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
