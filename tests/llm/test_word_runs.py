"""Runs against a search over all periods of every text."""

import random

from cartwheel.llm.word_runs import word_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def looping_text(rng):
    words = []
    for _ in range(rng.randint(1, 4)):
        words += rng.choices("abcdefgh", k=rng.randint(0, 30))
        size = rng.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 33, 60])
        piece = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=size)
        if rng.random() < 0.4:  # a piece that nearly repeats a shorter one
            short = rng.choices("ab", k=rng.randint(1, 4))
            piece = (short * size)[:size] + ["a"] * rng.randint(0, 1)
        words += (piece * 9)[: int(len(piece) * rng.uniform(2, 8))]
    return words


def test_runs_equal_all_periods(spark):
    rng = random.Random(5)
    texts = [looping_text(rng) for _ in range(3000)]
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(t), "x") for i, t in enumerate(texts)]
    got = word_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(got) == len(texts)
    for r in got:
        words = texts[r.doc_id]
        runs = plain_runs(words)
        assert [(x.start, x.period, x.length) for x in r.runs] == runs, words
        dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        if runs:
            best = min(runs, key=lambda x: (-x[2] / x[1], x[0], x[1]))
            assert (r.longest.start, r.longest.period, r.longest.length) == best
        else:
            assert r.longest is None


def test_odd_texts(spark):
    piece = " ".join(f"w{i}" for i in range(5000))
    rows = [(1, None), (2, ""), (3, " \n "), (4, "a A a A a A a"), (4, "x x x x x x"), (5, "x x x x x"), (6, f"{piece} " * 5), (None, "é é é é é é")]
    got = word_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in got) == [
        (0, [(0, 6, 1)], "é"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "a A a A a A a"), (4, [(0, 6, 1)], "x"),
        (5, [], "x x x x x"), (6, [(0, 25000, 5000)], piece),
    ]
    assert word_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
