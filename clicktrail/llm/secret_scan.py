"""Finding secrets in texts with one automaton for all rules.

The rules' expressions are compiled into a single transition table that reads
every byte of every text once.  Where it reports a match, the rules' full
expressions give the exact spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_automaton import ByteAutomaton, compile_patterns, matching_stretches
from .text_hashing import slices, text_bytes


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``scan`` is an expression that matches within every such match; the
    automaton looks for it.  Short ones keep the automaton small.  ``rest`` is
    what follows ``pattern`` in the secret, over any number of lines.
    """

    kind: str
    pattern: str
    scan: str
    group: int = 0
    least: int = 1
    ignore_case: bool = False
    rest: str = ""


_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
BASE_RULES = (
    SecretRule("assign", _ASSIGN + r"([A-Za-z0-9+/_.=-]+)", _ASSIGN + r"[A-Za-z0-9+/_.=-]",
               group=2, least=6, ignore_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{16}", least=20),
    SecretRule("hex", r"[0-9a-f]+", r"[0-9a-f]{24}", least=24),
)
# A key goes on to its END line.  Where that is missing, it goes on over header
# fields, long runs of base64 and lines of nothing else; line ends can be escaped.
_BREAK = r"(?:[ \t]*(?:\r?\n|\\r|\\n))+[ \t]*"
_KEY_REST = (r"(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
             rf"|(?:{_BREAK}[A-Z][A-Za-z-]+: [^\r\n\\]*+)*+"
             rf"(?:(?:\s|\\[rn])*+[A-Za-z0-9+/]{{40,}}+=*+|{_BREAK}[A-Za-z0-9+/]++=*+(?=[ \t]*(?:[\r\n\\\"']|\Z)))*+")
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"PRIVATE KEY-----", rest=_KEY_REST),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", r"gh[pousr]_"),
    SecretRule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{20,}", r"xox[abprs]-"),
)
_SPANS = "array<struct<kind:string,start:int,end:int>>"
Span = tuple[int, int, str]


def spans_of(texts: pa.Array, automaton: ByteAutomaton, rules: tuple[SecretRule, ...]) -> list[list[Span]]:
    """(start, end, kind) of each text's secrets in code points, by start, then rule."""
    expressions = [re.compile(r.pattern, re.ASCII | re.IGNORECASE * r.ignore_case) for r in rules]
    rests = [re.compile(r.rest.encode()) if r.rest else None for r in rules]
    out: list[list[Span]] = [[] for _ in range(len(texts))]

    def characters(some: np.ndarray) -> int:
        return int(np.count_nonzero((some & 0xC0) != 0x80))  # bytes that continue one don't count

    for row, part in slices(texts):
        data, at = text_bytes(part)
        k, counted, before = -1, 0, 0
        for a, b in matching_stretches(automaton, data, at):  # in order, so that bytes are counted once
            if k < 0 or a >= at[k + 1]:
                k = int(np.searchsorted(at, a, "right")) - 1
                counted, before = at[k], 0
            before += characters(data[counted:a])
            counted = a
            stretch = data[a:b].tobytes().decode()
            for n, (rule, expression, rest) in enumerate(zip(rules, expressions, rests, strict=True)):
                for m in expression.finditer(stretch):
                    if len(m[rule.group]) < rule.least:
                        continue
                    end = before + m.end()
                    if rest:
                        behind = a + len(stretch[:m.end()].encode())
                        more = rest.match(memoryview(data)[behind:at[k + 1]])
                        end += characters(data[behind:behind + more.end()]) if more else 0
                    out[row + k].append((before + m.start(), end, n))
    return [[(s, e, rules[n].kind) for s, e, n in sorted(found, key=lambda x: (x[0], x[2]))] for found in out]


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """doc_id and spans: the kind, start and end of every secret in the whole text.

    ``docs`` has doc_id and text.  Offsets are code points, the end exclusive.
    Matches of one kind don't overlap; spans of different kinds can.  A null or
    empty text has no spans, and every input row gives one row.
    """
    automaton = compile_patterns([(r.scan, r.ignore_case) for r in rules])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[{"kind": k, "start": s, "end": e} for s, e, k in spans]
                     for spans in spans_of(batch.column(1), automaton, rules)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    docs = docs.select("doc_id", F.col("text").cast("string"))
    return docs.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {_SPANS}")


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret in text replaced by its kind in square brackets.

    Overlapping secrets are replaced together, by the kind of the first.  All
    other columns and all rows stay as they are.
    """
    automaton = compile_patterns([(r.scan, r.ignore_case) for r in rules])
    place = docs.columns.index("text")

    def redacted(text: str, spans: list[Span]) -> str:
        parts, done, open_until = [], 0, -1
        for start, end, kind in spans:
            if start >= open_until:
                parts += [text[done:start], f"[{kind}]"]
            done = open_until = max(open_until, end)
        return "".join([*parts, text[done:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            if any(spans := spans_of(texts, automaton, rules)):
                new = [redacted(t.as_py(), s) if s else t.as_py() for t, s in zip(texts, spans, strict=True)]
                batch = batch.set_column(place, batch.schema.field(place), pa.array(new, texts.type))
            yield batch

    return docs.mapInArrow(replace, docs.schema)
