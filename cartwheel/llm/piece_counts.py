"""Count the word pieces of whole texts without building them.

Greedy longest-match pieces are counted by an automaton over the vocabulary's
trie. Where a word can't go on, a failure link leads to the place in the trie that
the rest of the word has reached, and the number of pieces this completes has been
computed beforehand; so each character is read once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.byte_bpe import byte_of_character

WORD = re.compile(r"\w+|[^\w\s]")
MOST_WORDS = 500_000
CONTINUES = "##"
WORD_END = "</w>"


class PieceCounter(dict):
    """Number of pieces by word; also the cache of the words seen so far.

    ``starts`` are the pieces that may begin a word, ``continues`` those that may
    follow. A word that can't be put together counts as one unknown piece.
    """

    def __init__(self, starts: set[bytes], continues: set[bytes]):
        self.next: list[dict[int, int]] = [{}, {}]  # nodes 0 and 1: before and within a word
        ends = set()
        for root, pieces in enumerate((starts, continues)):
            for piece in filter(None, pieces):
                node = root
                for byte in piece:
                    if byte not in self.next[node]:
                        self.next[node][byte] = len(self.next)
                        self.next.append({})
                    node = self.next[node][byte]
                ends.add(node)
        self.fail = [-1] * len(self.next)
        self.done = [0] * len(self.next)  # pieces completed on the way along the failure link
        nodes = deque([0, 1])
        while nodes:
            parent = nodes.popleft()
            for byte, node in self.next[parent].items():
                nodes.append(node)
                if node in ends:
                    self.fail[node], self.done[node] = 1, 1
                    continue
                at, done = self.fail[parent], self.done[parent]
                while at >= 0 and byte not in self.next[at]:
                    done += self.done[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.done[node] = self.next[at][byte], done

    def __missing__(self, word: str) -> int:
        count = self.count(word.encode())
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = count
        return count

    def count(self, word: bytes) -> int:
        node = total = 0
        for byte in word:
            while byte not in self.next[node]:
                total += self.done[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node][byte]
        while node > 1:
            total += self.done[node]
            node = self.fail[node]
        return total if node == 1 else 1


def read_vocabulary(tokenizer_file: str) -> tuple[set[bytes], set[bytes]]:
    """Pieces that begin and that continue words, from a ``tokenizers`` file.

    Pieces marked ``##`` only continue words. Vocabularies that mark the ends of
    words instead use each piece in either place.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        pieces = [p for p in json.load(f)["model"]["vocab"] if not p.startswith("<|")]
    if any(p.startswith(CONTINUES) and len(p) > 2 for p in pieces) and not any(p.endswith(WORD_END) for p in pieces):
        return {p.encode() for p in pieces if not p.startswith(CONTINUES)}, {p[2:].encode() for p in pieces if p.startswith(CONTINUES)}
    table = byte_of_character()
    plain = (p.removesuffix(WORD_END) for p in pieces)
    both = {bytes(table[c] for c in p) for p in plain if all(c in table for c in p)}
    return both, both


_counters: dict[str, PieceCounter] = {}  # by the vocabulary's checksum, kept from task to task


def piece_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words`` and ``n_tokens``.

    Texts are lower-cased; words are runs of letters, digits and underscores, and
    every other visible character is a word. Null and empty texts count 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    key = hashlib.sha256(repr([sorted(pieces) for pieces in shared.value]).encode()).hexdigest()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    name, kind = id_col, rows.schema[0].dataType.simpleString()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _counters:
            _counters[key] = PieceCounter(*shared.value)
        pieces = _counters[key].__getitem__
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = WORD.findall((text.as_py() or "").lower())
                words.append(len(found))
                tokens.append(sum(map(pieces, found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], names=[name, "n_words", "n_tokens"])

    return rows.mapInArrow(count, f"`{name}` {kind}, n_words long, n_tokens long")
