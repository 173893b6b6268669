"""The corpus operators on small corpora made up for the tests."""

import json
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cartwheel.llm.decontamination import find_passages, remove_passages
from cartwheel.llm.nearest import nearest
from cartwheel.llm.packing import pack_documents
from cartwheel.llm.piece_counts import PieceCounter, piece_counts
from cartwheel.llm.repeated_lines import without_repeated_lines
from cartwheel.llm.repeated_passages import aligned, repeated_passages
from cartwheel.llm.sharding import shard_documents, smallest_capacity_cuts
from cartwheel.llm.surrogates import replaced
from cartwheel.llm.toxicity import toxicity_scores

DOCS = "doc_id long, text string, n int"
RNG = random.Random(3)
WORDS = [f"w{i}" for i in range(3000)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


def test_passages_with_edits_are_found(spark):
    shared = prose(80).split()
    edited = shared[:30] + ["new"] + shared[31:60] + shared[62:]
    rows = [(1, f"{prose(50)} {' '.join(shared)} {prose(20)}"), (2, prose(200)), (3, None), (4, f"{prose(30)} {' '.join(edited)} {prose(90)}")]
    found = repeated_passages(spark.createDataFrame([(*r, 0) for r in rows], DOCS)).collect()
    assert [(r.doc_id, r.source_id, r.start_word, r.end_word) for r in found] == [(4, 1, 30, 108)]
    assert repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_all_passages_of_a_pair_are_found(spark):
    shared = [prose(100) for _ in range(4)]
    rows = [(i, "".join(f"{p} {prose(40)} " for p in shared), 0) for i in (1, 2)]
    found = repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.start_word, r.end_word) for r in found) == [(0, 100), (140, 240), (280, 380), (420, 520)]


def test_whole_passage_is_found_though_its_parts_occur_earlier(spark):
    rows = []
    for _ in range(20):
        words = prose(70).split()
        for part in (words[:38], words[32:], words, words):
            rows.append((len(rows), f"{prose(30)} {' '.join(part)} {prose(30)}", 0))
    found = repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.source_id) for r in found if r.end_word - r.start_word >= 70} == {(i + 3, i + 2) for i in range(0, 80, 4)}


@pytest.mark.parametrize("size, changed", [(50, 5), (80, 16), (150, 30)])
def test_most_edited_passages_are_found(spark, size, changed):
    rows = []
    for i in range(0, 300, 2):
        shared = prose(size).split()
        edited = list(shared)
        for at in RNG.sample(range(size), changed):
            edited[at] = "new" + edited[at]
        rows += [(i, f"{prose(60)} {' '.join(shared)} {prose(60)}", 0), (i + 1, f"{prose(30)} {' '.join(edited)} {prose(90)}", 0)]
    found = repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert all(r.doc_id == r.source_id + 1 and r.end_word > 30 and r.start_word < 30 + size for r in found)
    assert len({r.doc_id for r in found}) >= 0.9 * 150


def test_alignment_finds_the_best_score():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = (rng.integers(0, 6, rng.integers(1, 20)).astype(np.uint16) for _ in range(2))
        common = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                common[i, j] = common[i - 1, j - 1] + 1 if x == y else max(common[i - 1, j], common[i, j - 1])
        best = max(3 * common[i, j] - i - j for i in range(len(a) + 1) for j in range(len(b) + 1))
        i, j, equal = aligned(a, b)
        assert equal == common[i, j] and 3 * equal - i - j == best


def test_repeated_lines(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "a\nb\nc\nd"), (4, "b\nc"), (5, None), (6, ""), (7, "\n\n\n"), (1, "a\nb\nc\nd")]
    got = without_repeated_lines(spark.createDataFrame([(*r, 0) for r in rows], DOCS)).collect()
    assert sorted((r.doc_id, r.text or "-") for r in got) == [
        (1, "a\nb\nc\nd"), (1, "a\nb\nc\nd"), (2, "x\ny"), (4, "b\nc"), (5, "-"), (6, "-"), (7, "\n\n\n"),
    ]


def test_repeated_lines_with_windows_line_ends_and_clashing_columns(spark):
    rows = [(1, "a\r\n\r\n\r\n\r\nb\r\n", 1, 2, 3, "x"), (2, "c\r\n\r\n\r\n\r\nd\r\n", 1, 2, 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, _print int, _gone int, _doc string")
    assert sorted(map(tuple, without_repeated_lines(docs).collect())) == rows


def test_toxicity_with_clashing_columns(spark):
    docs = spark.createDataFrame([(i, prose(9), 1, True) for i in range(9)], "doc_id long, text string, _id int, _toxic boolean")
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(9)], "doc_id long, toxic int, text string")
    assert toxicity_scores(docs, labels).columns == [*docs.columns, "toxicity"]


def test_phone_and_account_numbers():
    # All numbers are invented.
    text = "Call 030 1234567 or (212) 555-0199 or 212.555.0187, pay to DE89 3704 0044 0532 0130 00."
    new, found = replaced(text, b"k" * 32)
    assert [f["kind"] for f in found] == ["phone", "phone", "phone", "account"]
    assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", text) and not {"1234567", "555-0199", "3704"} & set(re.split(r"[ ,]", new))
    number = new[found[3]["start"] : found[3]["end"]].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def test_two_vocabularies_of_one_size(spark, tmp_path):
    docs = spark.createDataFrame([(1, "abab")], "doc_id long, text string").coalesce(1)
    counts = []
    for pieces in (["a", "b", "ab"], ["a", "b", "ba"]):
        (tmp_path / "v.json").write_text(json.dumps({"model": {"vocab": {p: i for i, p in enumerate(pieces)}}}))
        counts.append(piece_counts(docs, str(tmp_path / "v.json")).first().n_tokens)
    assert counts == [2, 3]


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "  two  spaces \n\n here ", "ends with space ", "one <|endoftext|> two<|endoftext|><|endoftext|>", *(prose(RNG.choice([3, 50, 900])) for _ in range(40))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    pieces = pack_documents(docs, path, with_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc, own in pieces.sort_values("piece").groupby("doc_id"):
        assert [i for ids in own["ids"] for i in ids] == [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert [0, *own["length"].cumsum()][:-1] == own["offset"].tolist() and own["length"].sum() <= 2048


def test_pipeline_result_holds_the_tokens(spark):
    texts = [prose(20), prose(3000)]
    pieces = corpus_pipeline.pack(spark, spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS), "").toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc, own in pieces.sort_values("piece").groupby("doc_id"):
        assert tokenizer.decode([i for ids in own["ids"] for i in ids][:-1]) == texts[doc]


def test_shards(spark):
    assert smallest_capacity_cuts([5, 1, 1, 1, 4], 3) == [1, 4, 5]
    rows = [(i, t, 0) for i, t in enumerate(["same"] * 40 + [None, "", "ä"] + [prose(5) for _ in range(300)])]
    got = shard_documents(spark.createDataFrame(rows, DOCS), shards=4).toPandas()
    assert got[got.doc_id < 40].shard.nunique() == 1 and len(got) == len(rows)
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in got.groupby("shard"))
    assert got.set_index("doc_id")["size"][[40, 41, 42]].tolist() == [1, 1, 3]


def test_benchmark_passages(spark):
    item = prose(14)
    rows = [(1, f"{prose(30)}. {item.upper()}! {prose(30)}"), (2, prose(50)), (3, None), (4, "short ITEM"), (5, "short other item")]
    bench = spark.createDataFrame([(10, item), (9, "short item"), (8, None), (7, "")], "item_id long, text string")
    docs = spark.createDataFrame([(*r, 0) for r in rows], DOCS)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_passages(docs, bench).collect()}
    assert got == {1: (74, 14, ["10"]), 2: (50, 0, []), 3: (0, 0, []), 4: (2, 2, ["9"]), 5: (3, 0, [])}
    assert got == {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_passages(docs, bench, max_bytes=20).collect()}
    left = remove_passages(docs, bench)
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 5]
    assert find_passages(left, bench).where("n_hit > 0").count() == 0


def test_neighbours_reach_high_recall(spark):
    points = np.random.default_rng(1).standard_normal((1500, 24))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(table, table.where("vec_id % 50 = 0"), k=10).toPandas()
    hits = 0
    for q, own in got.groupby("query_id"):
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(own.vec_id))
        assert own.sort_values("rank").score.is_monotonic_decreasing
    assert hits >= 0.9 * 10 * 30


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(1)
    starts = {bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(25)} | {b"a", b"b"}
    inner = {bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(25)}

    def greedy(word):
        count, pieces = 0, starts
        while word:
            size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
            if not size:
                return 1
            word, count, pieces = word[size:], count + 1, inner
        return count

    counter = PieceCounter(starts, inner)
    for _ in range(3000):
        word = bytes(rng.choices(b"abc", k=rng.randint(1, 12)))
        assert counter.count(word) == greedy(word), word


def test_surrogates_keep_kind_and_identity():
    # The people, addresses and numbers below are invented.
    text = "Mrs Ada Stone, ada.stone@mail.test, +1 (017) 555-7713, 10.2.3.4, 4111 1111 1111 1111. Mrs Ada Stone"
    new, found = replaced(text, b"k" * 32)
    assert [f["kind"] for f in found] == ["name", "email", "phone", "address", "card", "name"]
    values = [new[f["start"] : f["end"]] for f in found]
    assert values[0] == values[-1] and "Stone" not in new and "ada" not in new and new[-len(values[0]) :] == values[0]
    assert replaced("nothing here", b"k") == ("nothing here", [])
    many = {replaced(f"{i:016d}", b"k" * 32)[0] for i in range(300)}
    assert len(many) == 300


def test_every_mention_of_a_person_is_replaced_alike():
    # The people are invented.
    text = "Ada Stone came. Mrs Ada Stone called. STONE said: Mr John Paul Smith, Mr Smith and Smith's dog. A stone, Mr Ludwig van Dorn. Mr J. R. Falk."
    new, found = replaced(text, b"k" * 32)
    assert not {"Ada", "Stone", "STONE", "John", "Paul", "Smith", "Ludwig", "Dorn", "Falk"} & set(re.findall(r"\w+", new)) and "A stone" in new
    names = [new[f["start"] : f["end"]] for f in found]
    assert names[0] == names[1] and names[2] == names[1].split()[1].upper()
    assert names[3].split()[2] == names[4] == names[5] and " van " in names[6]
    many = {replaced(f"Mr {a}{b}{c}", b"k" * 32)[0] for a in "ABCDEFGHIJ" for b in "abcdefghijklmnop" for c in "abcdefghijklmnopqrst"}
    assert len(many) == 3200


@pytest.mark.parametrize("labelled", [True, False])
def test_toxicity(spark, labelled):
    # Insults are made-up words; every fifth document holds one.
    rows = [(i, prose(40) + (" vrakkol" if i % 5 == 0 else ""), 0) for i in range(300)] + [(900, None, 0), (901, "you idiot", 0), (902, prose(80) + " clown", 0)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 200 * labelled)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity_scores(spark.createDataFrame(rows, DOCS), labels, name="score").collect()}
    assert max(got[900], got[902]) < 0.3 < 0.7 <= got[901]
    if labelled:
        assert sum((got[i] >= 0.7) == (i % 5 == 0) for i in range(200, 300)) >= 97
