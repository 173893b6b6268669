"""Replace personal data and secrets by invented values of the same kind.

Numbers, addresses and keys are replaced by a keyed permutation of all values of
the same format. The same value thus gets the same surrogate in every document,
and different values get different ones, with nothing to look up. So do the parts of
names, which are spelled in syllables of their script with an ending by gender. People
are recognised by a title; every other mention of them in the document, whole or in
part, is then replaced alike.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIGITS = "0123456789"
ALPHABETS = [
    DIGITS,
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àâäáãåçèéêëìíîïñòóôöõùúûüýÿßœæ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
]
NAME_PART = r"[^\W\d_]+(?:['’-](?!s\b)[^\W\d_]+)*"
BETWEEN = r"(?:(?<=[\s.][^\W\d_a-z])\.\ ?|\ )"  # a space, or the full stop of an initial
PARTICLES = "von|van|der|den|de|del|della|du|da|di|dos|la|ter|bin|al"
PATTERN = re.compile(
    r"""(?P<email>(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[^\W\d_]{2,})
    |(?P<account>(?<!\w)[A-Z]{2}\d{2}(?:\ ?[A-Z\d]{4}){3,7}(?:\ ?[A-Z\d]{1,3})?(?!\w))
    |(?P<secret>(?<=["'=:\s])(?=[A-Za-z_+/-]*\d)(?=[\d_+/-]*[A-Za-z])[A-Za-z0-9_+/-]{20,}(?![\w+/-]))
    |(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)
        |(?<![\d.(-])\(0?\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,5}(?![\d-])
        |(?<![\d./-])0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,5}(?![\d-])
        |(?<![\d./-])\d{3}(?P<dot>[.-])\d{3}(?P=dot)\d{4}(?![\d-]))
    |(?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d))
    |(?P<card>(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-]))
    |(?P<social>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
    |(?<!\w)(?P<title>Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Господин|Госпожа)\.?\ (?P<name>NAME_PART(?:BETWEEN(?:(?:PARTICLES)\ ){0,2}(?=[^\W\d_a-zß-öø-ÿа-яё])NAME_PART){0,4})""".replace("NAME_PART", NAME_PART).replace("PARTICLES", PARTICLES).replace("BETWEEN", BETWEEN),
    re.VERBOSE,
)
LIKELY = re.compile(r"[\d@]|Mr|Ms|Miss|Herr|Frau|Mons|Mad|Mme|Señor|Госп")
FEMALE_TITLES = {"Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Госпожа"}
# By script: the letters of names, the syllables of invented ones, and the endings
# that tell apart family names, men's names and names in other letters.
SCRIPTS = {
    "latin": (
        "abcdefghijklmnopqrstuvwxyz" + ALPHABETS[3] + "'’-",
        [a + b for a in "b d f g h k l m n p r s t v w z bl br dr fl fr gl gr kl kr pl pr sl st tr".split() for b in "a e i o u ai au ei ia ou".split()],
        ("r", "n", "s"),
    ),
    "cyrillic": (ALPHABETS[4] + "ё'’-", [a + b for a in "бвгджзклмнпрстфхцчш" for b in "аеиоуыюя"], ("в", "н", "с")),
}


def permuted(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of the numbers below ``size``: a balanced Feistel
    network over enough bits, applied again while its result is too large."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(6):
            mix = hashlib.blake2b(b"%d:%d:%d" % (turn, size, right), key=key, digest_size=16 + half // 8).digest()
            left, right = right, left ^ (int.from_bytes(mix) & mask)
        value = left << half | right
        if value < size:
            return value


def same_format(text: str, key: bytes) -> str:
    """Replace every letter and digit by another of its alphabet; the rest stays."""
    places = [next((a for a in ALPHABETS if c in a), c) for c in text]
    number, size = 0, 1
    for c, alphabet in zip(text, places, strict=True):
        number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
    number = permuted(number, size, key) if size > 1 else 0
    out = []
    for alphabet in reversed(places):
        number, at = divmod(number, len(alphabet))
        out.append(alphabet[at])
    return "".join(reversed(out))


def email(text: str, key: bytes) -> str:
    name, _, host = text.rpartition("@")
    body, dot, ending = host.rpartition(".")
    return same_format(f"{name}@{body}", key) + dot + ending


def address(text: str, key: bytes) -> str:
    number = permuted(int.from_bytes(bytes(map(int, text.split(".")))), 1 << 32, key)
    return ".".join(map(str, number.to_bytes(4)))


def luhn(digits: str) -> int:
    """The check digit that belongs after ``digits``."""
    doubled = (int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def card(text: str, key: bytes) -> str:
    """A valid check digit stays valid, and a wrong one stays as wrong."""
    body = same_format(text[:-1], key)
    old, new = ("".join(c for c in x if c.isdigit()) for x in (text[:-1], body))
    return body + str((luhn(new) + int(text[-1]) - luhn(old)) % 10)


def account(text: str, key: bytes) -> str:
    """A bank account number of the same country with valid check digits."""
    body = same_format(text[4:], key)
    digits = "".join(str(int(c, 36)) for c in f"{body.replace(' ', '')}{text[:2]}00")
    return f"{text[:2]}{98 - int(digits) % 97:02d}{body}"


def phone(text: str, key: bytes) -> str:
    """The country code, or the zero before an area code, stays."""
    fixed = re.match(r"(?:\+\d+|\(?0)?", text)[0]
    return fixed + same_format(text[len(fixed) :], key)


KINDS: dict[str, Callable[[str, bytes], str]] = {
    "email": email, "secret": same_format, "address": address, "card": card, "social": same_format, "phone": phone, "account": account,
}


@lru_cache(100_000)
def invented(part: str, role: str, key: bytes) -> str:
    """An invented part of a name. ``role`` is family, man or woman. Different parts
    of a role get different ones."""
    letters, syllables, (family, man, other) = SCRIPTS["cyrillic" if re.search("[А-яЁё]", part) else "latin"]
    word, ending = part.lower(), {"family": family, "man": man, "woman": ""}[role]
    if set(word) <= set(letters):
        digits, base = [letters.index(c) + 1 for c in word], len(letters) + 1
    else:
        digits, base, ending = [b + 1 for b in word.encode()], 257, ending + other
    number, size = 0, len(syllables)
    for digit in digits:
        number = number * base + digit
    while size < base ** len(digits):
        size *= len(syllables)
    number, out = permuted(number, size, key), ending
    while size > 1:
        number, at = divmod(number, len(syllables))
        out, size = syllables[at] + out, size // len(syllables)
    return out


def name_parts(name: str) -> list[str]:
    return [x for x in re.findall(NAME_PART, name) if x not in PARTICLES.split("|")] or [name]


def people(named: list[tuple[str, bool]], key: bytes) -> dict[str, str]:
    """Invented parts for the parts of all names of a document, given with whether
    they are a woman's. Longer names tell which parts are family names."""
    found: dict[str, str] = {}
    for name, female in sorted(named, key=lambda n: -len(name_parts(n[0]))):
        *given, family = name_parts(name)
        for part, role in [*((g, "woman" if female else "man") for g in given), (family, "family")]:
            new = found.get(part.upper()) or invented(part, role, key).upper()
            found.setdefault(part.upper(), new)
            if not part.isupper() or len(part) == 1:
                found[part] = found[part.capitalize()] = new.capitalize()
    return found


def mentions(parts: dict[str, str]) -> re.Pattern:
    """One or more parts of names in a row. An initial alone is none."""
    every = sorted(map(re.escape, parts), key=len, reverse=True)
    alone = [re.escape(p) for p in sorted(parts, key=len, reverse=True) if len(p) > 1 and p[0].isupper()]
    more = rf"(?:{BETWEEN}(?:(?:{PARTICLES})\ ){{0,2}}(?:{'|'.join(every)})(?!\w))*"
    initials = "|".join(p for p in parts if len(p) == 1) or r"(?!)"
    return re.compile(rf"(?<!\w)(?:(?:{initials})(?:\.\ ?|\ ))*(?:{'|'.join(alone)})(?!\w){more}" if alone else r"(?!)")


def replaced(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with surrogates, and the kind and place of each in the new text."""
    if not LIKELY.search(text):
        return text, []
    matches = list(PATTERN.finditer(text))
    places = [(m.start(k), m.end(k), k) for m in matches for k in ["name" if m["name"] else next(k for k in KINDS if m[k])]]
    names = people([(m["name"], m["title"] in FEMALE_TITLES) for m in matches if m["name"]], key)
    if names:
        gaps = zip([0, *(end for _, end, _ in places)], [*(start for start, _, _ in places), len(text)], strict=True)
        mention = mentions(names)
        places += [(*m.span(), "name") for a, b in gaps for m in mention.finditer(text, a, b)]
        places.sort()
    parts, found, last, length = [], [], 0, 0
    for start, end, kind in places:
        old = text[start:end]
        new = re.sub(NAME_PART, lambda m: names.get(m[0], m[0]), old) if kind == "name" else KINDS[kind](old, key)
        before = text[last:start]
        found.append({"kind": kind, "start": length + len(before), "end": length + len(before) + len(new)})
        parts += [before, new]
        length, last = found[-1]["end"], end
    return "".join([*parts, text[last:]]), found


def with_surrogates(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``text`` with surrogates, ``n_entities`` and
    ``entities`` (kind and character range of each surrogate).

    ``key`` decides which surrogates are drawn and should be kept secret. A null
    text stays null; texts without personal data stay as they are.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    place = "array<struct<kind:string,start:int,end:int>>"
    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL(f"text string, n_entities int, entities {place}")])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, []) if x is None else replaced(x, secret) for x in batch.column(1).to_pylist()]
            texts, found = zip(*done, strict=True) if done else ([], [])
            arrays = [pa.array(texts, pa.string()), pa.array([len(f) for f in found], pa.int32()), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=schema.names)

    return rows.mapInArrow(replace, schema)
