"""Find passwords, keys and other secrets in texts.

Well-known forms are matched by patterns. Everything else is left to a linear-chain
conditional random field that labels each token as the beginning of a secret, its
inside, or outside, from the token's shape, the words around it and the kind of text it
stands in. It is learned here: a bounded number of the given texts receive invented
secrets and invented harmless look-alikes at random places.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.label_chain import BEGIN, INSIDE, OUTSIDE, Chain, learned
from cartwheel.llm.words import Words, byte_table, hashed_words

#: Texts that the model is learned from, and the longest one taken, in characters.
MOST_TEXTS = 1200
LONGEST_TEXT = 20_000

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Kinds of spans in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "tagged")

#: Tokens are made of letters, digits and the signs + / _ -
TOKENS = byte_table({b for b in range(128) if not (chr(b).isalnum() or chr(b) in "+/_-")})
SHORTEST = 6
DIGIT, UPPER, LOWER, SIGN, BEYOND = 1, 2, 4, 8, 16
CLASS = np.array(
    [BEYOND if b > 127 else DIGIT if chr(b).isdigit() else UPPER if chr(b).isupper() else LOWER if chr(b).islower() else SIGN for b in range(256)],
    np.uint8,
)
#: Numbers of values of each feature, in the order of _features.
SIZES = (128, 256, 256, 32, 4096, 4096, 4096, 4096, 64, 1)


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``, an array of kind, start and end in characters, for every row.

    ``assign``, ``access`` and ``hex`` are the matches of the patterns; ``tagged`` spans are
    those that the model adds outside of them. Spans are ordered by start, then kind. A
    null text has none; repeated rows are handled one by one, other columns are ignored.
    """
    rows = docs.select(key, text)
    chosen = F.pmod(F.xxhash64(key), F.lit(max(rows.count(), 1))) < MOST_TEXTS  # about that many, before they are sorted
    usable = rows.where(chosen & (F.length(text) > 0) & (F.length(text) <= LONGEST_TEXT))
    sample = usable.orderBy(F.xxhash64(key), text).limit(MOST_TEXTS).select(text).collect()
    model = learned_from([r[0] for r in sample])
    span = "array<struct<kind: string, start: long, end: long>>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [known_spans(t or "") for t in batch[1].to_pylist()]
            for row, start, end in tagged(batch[1], model):
                if not any(s < end and start < e for _, s, e in spans[row]):
                    spans[row].append(("tagged", start, end))
            found = [
                [{"kind": k, "start": s, "end": e} for k, s, e in sorted(own, key=lambda x: (x[1], KINDS.index(x[0])))] for own in spans
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found, kind)], [key, "spans"])

    return rows.mapInArrow(search, f"`{key}` {rows.schema[key].dataType.simpleString()}, spans {span}")


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the patterns; those of one kind never overlap."""
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    folded = text.lower()
    if any(word in folded for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return spans


def tagged(texts: pa.Array, model: Chain) -> Iterator[tuple[int, int, int]]:
    """Row, start and end of the secrets that the model finds."""
    for words in hashed_words(texts, TOKENS):
        at, features, first = _candidates(words)
        labels = model.labels(features, first)
        begins = np.flatnonzero(labels == BEGIN)
        ends = np.flatnonzero((labels != OUTSIDE) & (np.append(labels[1:], OUTSIDE) != INSIDE))
        for b, e in zip(at[begins].tolist(), at[ends].tolist()):
            row = int(words.row[b])
            own = words.data[words.offsets[row] :]
            start = len(own[: words.start[b] - words.offsets[row]].tobytes().decode())
            yield words.first + row, start, start + len(words.data[words.start[b] : words.end[e]].tobytes().decode())


def _candidates(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens that may belong to a secret, their features, and where chains of them begin.

    Short tokens and those without a digit or a capital after a small letter are always
    outside; they cut the text into chains that can be labelled on their own.
    """

    def count(marks: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.int32), np.cumsum(marks, dtype=np.int32)])

    kind = CLASS[words.data]
    digits, uppers = count(kind == DIGIT), count(kind == UPPER)
    size = words.end - words.start
    n_digits, inner_upper = digits[words.end] - digits[words.start], uppers[words.end] - uppers[words.start + 1]
    lower_too = inner_upper < size - 1
    at = np.flatnonzero((size >= SHORTEST) & ((n_digits > 0) | ((inner_upper > 0) & lower_too)))
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(words.row[at]) > 0)])[: len(at)])
    return at, _features(words, kind, digits, count, at), np.append(first, len(at))


def _features(words: Words, kind: np.ndarray, digits: np.ndarray, count, at: np.ndarray) -> np.ndarray:
    start, end, row = words.start[at], words.end[at], words.row[at]
    size = end - start

    def within(marks: np.ndarray, low=start, high=end) -> np.ndarray:
        total = count(marks)
        return total[high] - total[low]

    n_digits = digits[end] - digits[start]
    data = words.data
    in_hex = within(((data >= 97) & (data <= 102)) | (kind == DIGIT)) == size
    classes = sum((within(kind == c) > 0) * c for c in (DIGIT, UPPER, LOWER, SIGN, BEYOND))
    changes = within(np.append(kind[1:] != kind[:-1], False) if len(kind) else kind, start, end - 1)

    def neighbour(by: int) -> np.ndarray:
        other = np.clip(at + by, 0, len(words.hash) - 1)
        same = (at + by == other) & (words.row[other] == row)
        return np.where(same, words.hash[other] % np.uint64(4095) + np.uint64(1), np.uint64(0)).astype(np.int64)

    here, there = words.offsets[row], words.offsets[row + 1]
    gap_from = np.where((at > 0) & (words.row[at - 1] == row), words.end[at - 1], here)
    gap_to = np.minimum(end + 1, there)
    assigns, quotes = (data == 58) | (data == 61), (data == 34) | (data == 39)
    gap = (within(assigns, gap_from, start) > 0) + 2 * (within(quotes, gap_from, start) > 0) + 4 * (within(data == 10, gap_from, start) > 0)
    gap = gap + 8 * (within(quotes, end, gap_to) > 0) + 16 * (start - gap_from > 1)
    opening = np.zeros(len(at), np.int64)
    for i in range(4):
        opening = opening * 257 + data[start + i]
    whole = np.maximum(there - here, 1)
    digit_share = np.minimum((digits[there] - digits[here]) * 40 // whole, 7)
    sign_share = np.minimum(within(kind == SIGN, here, there) * 16 // whole, 7)
    columns = (
        np.minimum(size, 63) * 2 + in_hex,
        classes * 8 + np.minimum(size // 6, 7),
        np.minimum(changes * 16 // size, 15) * 16 + np.minimum(n_digits * 15 // size, 15),
        gap,
        neighbour(-1),
        neighbour(-2),
        neighbour(1),
        opening % 4096,
        digit_share * 8 + sign_share,
        np.zeros(len(at), np.int64),
    )
    return np.stack(columns, 1) + np.concatenate([[0], np.cumsum(SIZES[:-1])])


def learned_from(texts: list[str]) -> Chain:
    """A model learned from texts with invented secrets and look-alikes put in."""
    rng = random.Random(11)
    written, secrets = [], []
    for text in texts or [""]:
        pieces, spans, size = [], [], 0
        cuts = sorted(rng.choices(range(text.count(" ") + 1), k=6))
        words = text.split(" ")
        for i, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(words)])):
            pieces.append(" ".join(words[low:high]))
            size += len(pieces[-1]) + 1
            if i < len(cuts):
                before, value, after = invented_secret(rng) if i % 2 else ("", look_alike(rng), "")
                if i % 2:
                    spans.append((size + len(before), size + len(before) + len(value)))
                pieces.append(before + value + after)
                size += len(pieces[-1]) + 1
        new = " ".join(pieces)
        spans += [m.span(2) for m in ASSIGN.finditer(new) if len(m[2]) >= 12] + [m.span() for m in ACCESS.finditer(new)]
        written.append(new)
        secrets.append([(len(new[:s].encode()), len(new[:e].encode())) for s, e in spans])

    features, gold, firsts, total = [], [], [], 0
    for words in hashed_words(pa.array(written), TOKENS):
        at, own, first = _candidates(words)
        labels = np.zeros(len(words.row), np.int64)
        for row in range(words.rows):
            low, high = np.searchsorted(words.row, [row, row + 1])
            for s, e in secrets[words.first + row]:
                inside = low + np.flatnonzero((words.start[low:high] - words.offsets[row] >= s) & (words.end[low:high] - words.offsets[row] <= e))
                labels[inside] = INSIDE
                labels[inside[:1]] = BEGIN
        labels = labels[at]
        opens = np.isin(np.arange(len(at)), first) | (np.append(OUTSIDE, labels[:-1]) == OUTSIDE)
        labels[(labels == INSIDE) & opens] = BEGIN
        features.append(own)
        gold.append(labels)
        firsts.append(first[:-1] + total)
        total += len(at)
    return learned(np.concatenate(features), np.append(np.concatenate(firsts), total), np.concatenate(gold), sum(SIZES))


def _drawn(rng: random.Random, letters: str, low: int, high: int) -> str:
    return "".join(rng.choices(letters, k=rng.randint(low, high)))


def invented_secret(rng: random.Random) -> tuple[str, str, str]:
    """Text before a made-up secret, the secret, and text after it."""
    mixed, code = string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/"
    value = rng.choice([
        lambda: _drawn(rng, mixed, 16, 44),
        lambda: _drawn(rng, code, 32, 64),
        lambda: _drawn(rng, string.digits + "abcdef", 24, 64),
        lambda: rng.choice(["ghp_", "sk_live_", "pk-", "glpat-", "xoxb-"]) + _drawn(rng, mixed, 20, 40),
        lambda: f"eyJ{_drawn(rng, mixed, 17, 40)}.eyJ{_drawn(rng, mixed, 20, 90)}.{_drawn(rng, mixed + '_-', 30, 43)}",
        lambda: _drawn(rng, string.ascii_lowercase, 4, 9).title() + _drawn(rng, string.digits, 2, 4) + _drawn(rng, mixed, 3, 6),
    ])()
    name = rng.choice(["password", "pwd", "secret", "token", "api key", "API_KEY", "access_key", "client_secret", "private key", "credential", "auth"])
    return rng.choice([
        (f"{name}=", value, ""),
        (f"{name}: ", value, ""),
        (f'{name} = "', value, '"'),
        (f"{name.upper()}='", value, "'"),
        (f"{name} is ", value, ""),
        ("Authorization: Bearer ", value, ""),
    ])


def look_alike(rng: random.Random) -> str:
    """A made-up value that looks odd but is no secret."""
    number, word = string.digits, string.ascii_lowercase
    return rng.choice([
        lambda: str(uuid.UUID(int=rng.getrandbits(128))),
        lambda: f"https://{_drawn(rng, word, 4, 9)}.example/{_drawn(rng, word, 3, 9).title()}/{_drawn(rng, number, 2, 8)}",
        lambda: f"20{rng.randint(10, 29)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}:{rng.randint(10, 59)}:00Z",
        lambda: f"{_drawn(rng, word, 4, 8)}{_drawn(rng, word, 4, 8).title()}{_drawn(rng, word, 3, 8).title()}",
        lambda: f"{_drawn(rng, word, 3, 9)}_{_drawn(rng, word, 3, 9)}{rng.randint(1, 99)}.{rng.choice(['py', 'csv', 'jpg'])}",
        lambda: f"{_drawn(rng, word, 4, 9)}.{_drawn(rng, word, 4, 9)}{rng.randint(1, 99)}@mail.example",
        lambda: rng.choice(["DE", "FR", "ES"]) + _drawn(rng, number, 18, 22),
        lambda: _drawn(rng, number, 9, 16),
        lambda: f"order {rng.choice('ABC')}{_drawn(rng, number, 6, 10)}",
    ])()
