"""Score documents for toxicity with weak supervision.

Many simple voters look for one sign each: an insult from a general lexicon, a word
or word beginning that labelled toxic documents use far more often than clean
ones, or a pattern such as shouting. A generative model estimates from the votes
alone how reliable each voter is and which of them vote alike, and so gives every
document a posterior probability. A linear classifier over word beginnings learns
those posteriors and scores the whole corpus in one pass over its texts.

Only the classifier is fitted on a sample, of at most ``most_labelled`` labelled
documents of each class; every document is scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.words import LETTERS_AND_DIGITS, Words, hashed_words

MOST_LABELLED = 2500
#: Common English insults, which vote even where no labelled document uses them.
LEXICON = """
airhead bastard bigot bonehead brainless brat buffoon cheapskate clown coward creep cretin crybaby degenerate despicable
dimwit dirtbag disgusting dolt douchebag dumb dumbass dunce failure filthy fool freak garbage halfwit hypocrite idiot idiotic
ignoramus imbecile incompetent jackass jerk lazybones liar loser lowlife maggot moron moronic nitwit numbskull parasite
pathetic pig psycho rat repulsive scum scumbag simpleton skank sleazebag slob spineless stupid thug trash twit ugly
vermin weirdo wimp worthless wretch
""".split()
LEXICON_WEIGHT = 1.0  # of an insult that no sampled document uses: too little to reject a text alone
INSULTING_WEIGHT = 5.0  # of a text full of insults, where the sample has none like it
HEADS = (4, 5, 6)  # bytes of a word's beginning
VOTERS = 300
CERTAIN = 12.0  # log likelihood ratio above which a sign's link with the label is no accident
TOXIC_SHARE = 0.03  # expected of documents before any sign is seen
SHOUTING = np.uint64(1)  # at least a third of all letters are capitals
EXCLAIMING = np.uint64(2)  # at least one exclamation mark for ten words
INSULTING = np.uint64(3)  # at least one insult for ten words
INSULTS = np.sort(next(hashed_words(pa.array([" ".join(LEXICON)]), LETTERS_AND_DIGITS)).hash)


def signs(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Rows and signs found in them, each once: words, their beginnings, patterns."""
    rows, found = [w.row], [w.hash]
    for size in HEADS:
        at, heads = w.heads(size)
        rows.append(w.row[at])
        found.append(heads ^ np.uint64(size))
    bytes_to = [np.concatenate([[0], np.cumsum(x)])[w.offsets] for x in ((w.data >= 65) & (w.data <= 90), (w.data | 32) - 97 < 26, w.data == 33)]
    capitals, letters, marks = (np.diff(x) for x in bytes_to)
    insults = np.bincount(w.row[np.isin(w.hash, INSULTS)], minlength=w.rows)
    patterns = {
        SHOUTING: (capitals * 3 >= letters) & (letters > 20),
        EXCLAIMING: (marks * 10 >= w.counts()) & (marks > 2),
        INSULTING: (insults * 10 >= w.counts()) & (insults > 0),
    }
    for sign, here in patterns.items():
        rows.append(np.flatnonzero(here))
        found.append(np.full(int(here.sum()), sign))
    return np.concatenate(rows), np.concatenate(found)


@dataclass
class Classifier:
    signs: np.ndarray  # sorted
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray, found: np.ndarray, n: int) -> np.ndarray:
        """Probability for each of n rows; a sign counts once in a row."""
        total = np.full(n, self.bias)
        if len(self.signs) and len(found):
            at = np.minimum(np.searchsorted(self.signs, found), len(self.signs) - 1)
            known = self.signs[at] == found
            own = np.unique(rows[known].astype(np.int64) * len(self.signs) + at[known])
            np.add.at(total, own // len(self.signs), self.weights[own % len(self.signs)])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of each document from its votes alone.

    Expectation maximisation over each voter's rate of firing on either class.
    Voters that fire together beyond what the classes explain share one voice.
    """
    posterior, n = start, len(start)
    # A document on which a voter fires is as likely toxic as not until votes are weighed.
    before = np.where(votes.any(1), 0.0, np.log(TOXIC_SHARE / (1 - TOXIC_SHARE)))
    for _ in range(rounds):
        rates = [(votes.T @ p + 0.05) / (p.sum() + 1) for p in (posterior, 1 - posterior)]
        rest = votes - np.outer(posterior, rates[0]) - np.outer(1 - posterior, rates[1])
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        alike = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        voice = 1 / np.maximum((alike**2 * (alike > 0.3)).sum(1), 1)
        yes, no = (np.log(np.clip(r, 1e-4, 1)) for r in rates)
        odds = votes @ ((yes - no) * voice)  # a voter that doesn't fire abstains
        posterior = 1 / (1 + np.exp(-np.clip(odds + before, -30, 30)))
    return posterior if n else start


def fit(documents: list[np.ndarray], toxic: np.ndarray) -> Classifier:
    """Learn from the signs and the label of each sampled document."""
    general = np.append(INSULTING, INSULTS)
    if not len(documents) or toxic.all() or not toxic.any():
        return Classifier(general, np.where(general == INSULTING, INSULTING_WEIGHT, LEXICON_WEIGHT), -3.5)
    row = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    names, column = np.unique(np.concatenate(documents), return_inverse=True)
    clean_n, toxic_n = (np.bincount(column[toxic[row] == c], minlength=len(names)) for c in (False, True))
    rate = (toxic_n + 0.1) / (toxic.sum() + 1), (clean_n + 0.1) / ((~toxic).sum() + 1)
    gain = toxic_n * np.log(rate[0] / rate[1]) + clean_n * np.log(rate[1] / rate[0])
    tells = (gain > CERTAIN) & (rate[0] > 20 * rate[1])
    chosen = np.flatnonzero(tells | np.isin(names, general))
    chosen = chosen[np.argsort(-gain[chosen], kind="stable")[:VOTERS]]
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    table = np.zeros((len(documents), len(chosen)))
    known = place[column] >= 0
    table[row[known], place[column[known]]] = 1

    posterior = label_model(table, np.where(table.any(1), 0.9, 0.05))
    table = np.column_stack([table, np.ones(len(table))])
    weights, ridge = np.zeros(table.shape[1]), np.diag([*[0.01] * len(chosen), 1e-6])
    for _ in range(15):  # logistic regression on the posteriors, by Newton's method
        p = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        curve = (table * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ table + ridge
        weights += np.linalg.solve(curve, table.T @ (posterior - p) - ridge @ weights)
    weights, bias = weights[:-1], weights[-1]
    unseen = np.setdiff1d(general, names)
    known, weights = np.concatenate([names[chosen], unseen]), np.concatenate([weights, np.where(unseen == INSULTING, INSULTING_WEIGHT, LEXICON_WEIGHT)])
    order = np.argsort(known)
    return Classifier(known[order], weights[order], float(bias))


def sampled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, toxic_col: str, most: int) -> tuple[list, np.ndarray]:
    """Signs and labels of at most ``most`` labelled documents of either class."""
    known = labels.select(F.col(id_col).alias("_id"), (F.col(toxic_col) > 0).alias("_toxic")).dropna()
    parts = [known.where(F.col("_toxic") == c).orderBy(F.xxhash64("_id"), "_id").limit(most) for c in (True, False)]
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    texts = texts.join(F.broadcast(parts[0].union(parts[1])), "_id").select("_toxic", "_text")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for w in hashed_words(batch.column(1), LETTERS_AND_DIGITS):
                rows, found = signs(w)
                order = np.argsort(rows, kind="stable")
                ends = np.searchsorted(rows[order], np.arange(1, w.rows))
                out += [np.unique(x).tobytes() for x in np.split(found[order], ends)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["toxic", "signs"])

    rows = sorted((r.signs, r.toxic) for r in texts.mapInArrow(read, "toxic boolean, signs binary").toLocalIterator())
    return [np.frombuffer(s, np.uint64) for s, _ in rows], np.array([t for _, t in rows], bool)


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    toxic_col: str = "toxic",
    most_labelled: int = MOST_LABELLED,
    name: str = "toxicity",
) -> DataFrame:
    """All columns of ``docs`` and ``name``, a probability from 0 to 1.

    Texts that are null, empty or without known signs get the classifier's base
    rate. Labels with a null id or value are ignored; without labels of both
    classes only the built-in lexicon counts.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(*sampled(docs, labels, id_col, text_col, toxic_col, most_labelled)))
    at = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema, T.StructField(name, T.DoubleType())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.value.score(*signs(w), w.rows) for w in hashed_words(batch.column(at), LETTERS_AND_DIGITS)]
            scores = pa.array(np.concatenate(parts) if parts else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=schema.names)

    return docs.mapInArrow(score, schema)


def learnable(id_col: Column) -> Column:
    """Rows that may be learned from; the others are held out to measure accuracy."""
    return F.crc32(id_col.cast("string").cast("binary")) % 3 != 1
