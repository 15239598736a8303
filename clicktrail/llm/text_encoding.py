"""Encoding texts of any length with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import os
import re
from dataclasses import dataclass

# How the byte-level BPE vocabulary splits text before merging bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
_LONG = 200_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@dataclass(frozen=True)
class Vocabulary:
    """A rank file and the tokenizer file beside it, as read by the driver."""

    rank_lines: bytes
    tokenizer: str

    @property
    def added(self) -> dict[str, int]:
        """The ids of the tokens that the tokenizer file adds, such as ``<|endoftext|>``."""
        return {token["content"]: token["id"] for token in json.loads(self.tokenizer)["added_tokens"]}


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read the rank file at ``path`` and the tokenizer file of the same name, ending in .json."""
    path = path or default_vocabulary()
    with open(path, "rb") as ranks, open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as tokenizer:
        return Vocabulary(ranks.read(), tokenizer.read())


class TextEncoder:
    """Encodes and decodes whole texts.

    With ``added_tokens``, the strings of the vocabulary's added tokens get their
    own ids; without, they are ordinary text.
    """

    def __init__(self, vocabulary: Vocabulary, added_tokens: bool = True) -> None:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, vocabulary.rank_lines.splitlines())}
        added = vocabulary.added if added_tokens else {}
        self._fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self._holds_added = re.compile("|".join(map(re.escape, added)) or r"(?!)").search
        self._vocabulary, self._added_tokens, self._steady = vocabulary, added_tokens, None

    def encode(self, text: str) -> list[int]:
        # tiktoken is faster but overflows its stack on some 600,000 spaces in a row.
        if len(text) > _LONG:
            return self._encode_long(text)
        if self._holds_added(text):
            return self._fast.encode(text, allowed_special="all")
        return self._fast.encode_ordinary(text)

    def _encode_long(self, text: str) -> list[int]:
        if self._steady is None:
            from tokenizers import Tokenizer

            self._steady = Tokenizer.from_str(self._vocabulary.tokenizer)
            self._steady.encode_special_tokens = not self._added_tokens
        return self._steady.encode(text, add_special_tokens=False).ids

    def decode(self, ids: list[int]) -> str:
        return self._fast.decode(ids)
