"""The similarity join against all pairs, on texts made up for the test."""

import random
import re

from cartwheel.llm.similar_texts import shingle_sets, similar_groups, still_possible


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def by_all_pairs(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one two", "ONE  two", "one two three", "ÄB one two"]
    shared = " ".join(rng.choices(words, k=40))
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([12, 60, 150]))
        texts.append(" ".join(base))
        for edits in [0, 1, 1, 2, 3, 4, 6]:
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy[: rng.choice([None, None, -5])]))
        texts.append(shared + " " + " ".join(rng.choices(words, k=30)))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_equals_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, n string, key int")
    for size, percent in ((3, 90), (5, 80), (2, 60)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, size=size, percent=percent).collect()}
        assert got == by_all_pairs(rows, size, percent)


def test_odd_rows(spark):
    kind = "doc_id long, text string"
    assert similar_groups(spark.createDataFrame([], kind)).count() == 0
    rows = [(3, "a b c"), (3, "a b c"), (None, "a b c"), (5, "a b c")]
    got = sorted(map(tuple, similar_groups(spark.createDataFrame(rows, kind)).collect()), key=str)
    assert got == [(3, 1, 3), (3, 1, 3), (5, 1, 3), (None, 1, None)]


def test_shingles_shared_by_chance_leave_no_partner(spark):
    """Unrelated texts of the same phrases, and one near copy."""
    rng = random.Random(7)
    phrases = [" ".join(rng.choices([f"w{i}" for i in range(900)], k=3)) for _ in range(400)]
    order = [rng.sample(range(400), 100) for _ in range(40)]
    texts = [(i, " ".join(phrases[p] for p in ps)) for i, ps in enumerate(order)]
    copy = texts[0][1].split()
    copy[50] = "changed"
    texts.append((40, " ".join(copy)))
    sets = shingle_sets(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id", "text", 3, 1.0, 90)
    left = sets.join(still_possible(sets, 90), "key").select("id")
    assert {r.id for r in left.collect()} == {0, 40}
