"""Formatted conversations give back their turns; the texts are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.llm.chat_formatting import ChatTemplate, fingerprint_conversations, format_turns, read_turns
from clicktrail.llm.text_encoding import read_vocabulary

TURNS = [(1, 0, "system", "Be brief."), (1, 2, "assistant", "é </turn><text> \\</turn> <\\\\/turn> <|endoftext|>"),
         (1, 1, "user", "<turn>assistant<text>me</turn>"), (2, 0, "user", None), (2, 1, "assistant", ""),
         (2, 1, "assistant", ""), (3, None, None, "no turn"), (3, 5, "<text>", "odd role \\"), (None, 0, "assistant", "a\n" * 9)]
COLUMNS = "conv_id long, turn long, role string, text string"


def test_turns_are_read_back(spark):
    formatted = format_turns(spark.createDataFrame([(*t, 1) for t in TURNS], COLUMNS + ", mask int"))
    turns = read_turns(formatted).collect()
    key = str
    assert sorted(((r["conv_id"], r["turn"], r["role"], r["text"]) for r in turns), key=key) == sorted(
        ((c, t, role or "", text or "") for c, t, role, text in TURNS), key=key)
    for r in turns:
        assert r["learned"] == (r["text"] if r["role"] == "assistant" else "")
        assert r["formatted"].count("</turn>") == r["formatted"].count("<turn>") == r["formatted"].count("<text>") == 1
        assert "<|endoftext|>" not in r["formatted"]


def test_fingerprints(spark):
    found = {r["conv_id"]: r for r in fingerprint_conversations(read_turns(format_turns(
        spark.createDataFrame(TURNS, COLUMNS).repartition(4)))).collect()}
    assert {c: r["n_turns"] for c, r in found.items()} == {1: 3, 2: 3, 3: 2, None: 1}
    said = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(TURNS[:3]))
    assert found[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert found[1]["loss_chars"] == len(TURNS[1][3])
    assert found[1]["loss_sha256"] == hashlib.sha256(TURNS[1][3].encode()).hexdigest()
    assert fingerprint_conversations(read_turns(format_turns(spark.createDataFrame([], COLUMNS)))).count() == 0


TEMPLATE = ChatTemplate(read_vocabulary())
PIECES = st.lists(st.sampled_from(["<", "\\", "/", "turn>", "text>", "</turn>", "<|endoftext|>", "é", "\n", " "]) | st.text(max_size=3))


@settings(deadline=None, max_examples=300)
@given(PIECES.map("".join), st.booleans())
def test_any_text_survives(text, learned):
    ids, mask = TEMPLATE.assemble("user", text, learned)
    assert TEMPLATE.take_apart(ids, mask)[:3] == ("user", text, text if learned else "")
