"""Byte-level BPE ids of whole texts, with a cache of words.

The vocabulary comes from a ``tokenizers`` JSON file; the ids are those that
library gives without adding an end or start of its own. A text that holds an added
token of the file, such as an end-of-text mark, is split there and gets that token's
id. Cutting the rest before each single space that follows and precedes other
characters never changes its ids, so each such piece is encoded once per worker and
then looked up.
"""

from __future__ import annotations

import json
import re
from array import array

import tiktoken

# The usual split pattern of this tokenizer family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# In longer runs of white space the pieces would depend on each other.
SPACE_RUN = re.compile(r" \s")
MOST_WORDS = 600_000
LONGEST_WORD = 64


def byte_of_character() -> dict[str, int]:
    """The vocabulary file writes printable bytes as themselves and the others,
    in order, as the characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe(dict):
    """Maps a piece of text that follows a space to its ids' bytes."""

    def __init__(self, vocabulary: str):
        table = byte_of_character()
        content = json.loads(vocabulary)
        added = content.get("added_tokens") or []
        if any(t.get(flag) for t in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self.added = {t["content"]: array("I", [t["id"]]).tobytes() for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if added else lambda text: [text]
        ranks = {
            bytes(table[c] for c in token): number
            for token, number in content["model"]["vocab"].items()
            if token not in self.added and all(c in table for c in token)
        }
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = self.plain(" " + piece)
        if len(piece) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[piece] = ids
        return ids

    def plain(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def between(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        if text[-2:].isspace() or SPACE_RUN.search(text):
            return self.plain(text)
        first, *rest = text.split(" ")
        return b"".join([self.plain(first), *map(self.__getitem__, rest)])

    def encode(self, text: str) -> bytes:
        """Ids of a text, as unsigned 32-bit integers in the machine's order."""
        first, *rest = self.split(text)
        if not rest:
            return self.between(first)
        return self.between(first) + b"".join(self.added[t] + self.between(part) for t, part in zip(rest[::2], rest[1::2], strict=True))
