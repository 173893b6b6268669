"""Secrets in made-up texts. All passwords, keys and people's data here are invented."""

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa

from cartwheel.llm.label_chain import BEGIN, INSIDE, NEVER, OUTSIDE, Chain, learned
from cartwheel.llm.queries import secrets, table
from cartwheel.llm.secret_spans import KINDS, invented_secret, known_spans, learned_from, look_alike, secret_spans, tagged

WORDS = "the quick report shows that most of our sales came from new clients in Paris and Rome during spring".split()


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_patterns():
    text = 'Password = "abcDEF123456", token: short12 secret=abcdefghijkl é AKIAABCDEFGHIJ1234 AKIA12 0123456789abcdef paſſword=abcdefghijkl'
    found = sorted((text[s:e], k) for k, s, e in known_spans(text))
    assert found == [
        ("0123456789abcdef", "hex"), ("AKIAABCDEFGHIJ1234", "access"), ('Password = "abcDEF123456', "assign"), ("secret=abcdefghijkl", "assign"),
    ]
    # A match that is too short still takes its text.
    assert known_spans("password: token : abcdefghijkl") == []


def test_labels_are_the_likeliest_of_all():
    rng = np.random.default_rng(2)
    pairs = rng.normal(size=(3, 3))
    pairs[OUTSIDE, INSIDE] = NEVER
    chain = Chain(rng.normal(size=(20, 3)), pairs)
    features = rng.integers(0, 20, (24, 2))
    first = np.array([0, 1, 6, 8, 15, 18, 24])
    got = chain.labels(features, first)
    own = chain.scores(features)
    for a, b in zip(first, first[1:]):
        def score(line):
            padded = (OUTSIDE, *line, OUTSIDE)
            return sum(own[a + i, y] for i, y in enumerate(line)) + sum(pairs[x, y] for x, y in zip(padded, padded[1:]))
        assert tuple(got[a:b]) == max(itertools.product(range(3), repeat=b - a), key=score)


def test_neighbours_decide_where_shape_does_not():
    # Feature 0 opens a secret and feature 1 looks the same inside and outside of one.
    features = np.array([[0], [1], [1], [1], [1], [0], [1]] * 30)
    gold = np.array([BEGIN, INSIDE, INSIDE, OUTSIDE, OUTSIDE, BEGIN, INSIDE] * 30)
    first = np.array([x for i in range(30) for x in (7 * i, 7 * i + 3, 7 * i + 5)] + [210])
    assert (learned(features, first, gold, 2).labels(features, first) == gold).all()


def test_unseen_secrets_are_tagged_and_look_alikes_are_not():
    rng = random.Random(1)
    model = learned_from([prose(rng, rng.randint(5, 200)) for _ in range(400)])
    exact = wrong = 0
    for _ in range(300):
        before, value, after = invented_secret(rng)
        text = f"{prose(rng, 12)} Ünder {before}{value}{after} {prose(rng, 9)}"
        exact += [text[s:e] for _, s, e in tagged(pa.array([text]), model)] == [value]
        wrong += bool(list(tagged(pa.array([f"{prose(rng, 12)} {look_alike(rng)} {prose(rng, 9)}"]), model)))
    assert exact >= 285 and wrong <= 9


def test_all_rows_and_odd_texts(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 60), "x") for i in range(200)]
    rows += [(900, None, "x"), (901, "", "x"), (902, "é my pwd is Zq81xLm4Tv92Kd7RwQ thanks", "x"), (902, "token=abcdef123456789", None), (903, "A1b2C3" * 20_000, "x")]
    got = secret_spans(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(got) == len(rows)
    found = {(r.doc_id, s.kind, s.start, s.end) for r in got for s in r.spans if r.doc_id != 903}
    assert found == {(902, "tagged", 12, 30), (902, "assign", 0, 21)}
    assert secret_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_job_on_the_given_documents(spark):
    """Counts and hashes equal those of the patterns applied text by text."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text or "" for r in table(spark, root, "documents").select("doc_id", "text").collect()}
    got = secrets(spark, root).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = sorted(known_spans(texts[r.doc_id]), key=lambda x: (x[1], KINDS.index(x[0])))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == k for s in spans) for k in KINDS[:3]]
        listed = [":".join(map(str, s)) for s in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("tagged")] == listed
