"""Encoding very long runs, which must give the ids of the tokenizer file."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from clicktrail.llm.sequence_packing import pack_pieces, token_pieces
from clicktrail.llm.text_encoding import TextEncoder, read_vocabulary


@pytest.mark.parametrize("run", [" ", "\n", "a", " \n\t"])
def test_two_million_characters_in_a_row(run):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "start" + run * (2_000_000 // len(run)) + "end <|endoftext|>"
    assert TextEncoder(read_vocabulary()).encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_white_space_is_packed(spark):
    docs = spark.createDataFrame([(1, "\n" * 2_000_000), (2, " " * 1_000_000 + "x")], "doc_id long, text string")
    packed = pack_pieces(token_pieces(docs))
    assert packed.groupBy("doc_id").sum("length").count() == 2
    assert packed.where("doc_id = 2").agg({"length": "sum"}).first()[0] == 1_000_001
