"""A linear-chain conditional random field over short chains of tokens."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
NEVER = -1e9  # score of an inside token that follows an outside one


@dataclass
class Chain:
    """Weights of every feature for each label, and of each pair of neighbouring labels.

    ``features`` of n tokens are n rows of feature numbers, the same count for each.
    ``first`` holds the first token of each chain, then n; both ends of a chain are
    outside.
    """

    weights: np.ndarray
    pairs: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum((self.weights[f] for f in features.T), np.zeros((len(features), 3)))

    def labels(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest labels (Viterbi), for all chains side by side."""
        own = self.scores(features)
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        at, size = first[:-1][order], size[order]
        best = np.zeros((len(at), 3))
        best[:] = [0, NEVER, NEVER]
        came = np.zeros((len(own), 3), np.int8)
        longest = int(size[0]) if len(size) else 0
        active = np.searchsorted(-size, -np.arange(longest + 1), "left")  # chains with more tokens than that
        for step in range(longest):
            live = active[step]
            ways = best[:live, :, None] + self.pairs
            came[at[:live] + step] = ways.argmax(1)
            best[:live] = ways.max(1) + own[at[:live] + step]
        found = np.zeros(len(own), np.int64)
        label = (best + self.pairs[:, OUTSIDE]).argmax(1)
        for step in range(longest - 1, -1, -1):
            live = at[: active[step]] + step
            found[live] = label[: active[step]]
            label[: active[step]] = came[live, found[live]]
        return found


def learned(features: np.ndarray, first: np.ndarray, gold: np.ndarray, n_features: int, rounds: int = 50, decay: float = 1e-4) -> Chain:
    """Weights that make the ``gold`` labels likely, by gradient ascent over all chains."""
    size = np.diff(first)
    longest = int(size.max(initial=0))
    place = first[:-1, None] + np.arange(longest)
    real = np.arange(longest) < size[:, None]
    place = np.where(real, place, len(gold))
    chain = Chain(np.zeros((n_features, 3)), np.zeros((3, 3)))
    before = np.concatenate([gold, [OUTSIDE]])[np.roll(np.arange(len(gold) + 1), 1)][: len(gold)]
    before[first[:-1][size > 0]] = OUTSIDE
    seen = np.zeros((3, 3))
    np.add.at(seen, (before, gold), 1)
    np.add.at(seen, (gold[first[1:][size > 0] - 1], np.zeros((size > 0).sum(), int)), 1)
    target = np.eye(3)[gold]
    state = [(np.zeros_like(w), np.zeros_like(w)) for w in (chain.weights, chain.pairs)]
    for t in range(1, rounds + 1):
        chain.pairs[OUTSIDE, INSIDE] = NEVER
        own = np.concatenate([chain.scores(features), np.zeros((1, 3))])[place]
        share, pair_share = _marginals(own, real, chain.pairs)
        miss = target - share[real]
        up = np.stack([np.bincount(features.ravel(), np.repeat(miss[:, y], features.shape[1]), n_features) for y in range(3)], 1)
        for w, g, (m, v) in zip((chain.weights, chain.pairs), (up, seen - pair_share), state):
            g = g / max(len(gold), 1) - decay * np.where(w == NEVER, 0, w)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    chain.pairs[OUTSIDE, INSIDE] = NEVER
    return chain


def _marginals(own: np.ndarray, real: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each place, and expected number of each pair of labels."""
    n, longest, _ = own.shape
    ahead = np.zeros((longest + 1, n, 3))
    ahead[0] = [0, NEVER, NEVER]
    for j in range(longest):
        ahead[j + 1] = np.where(real[:, j, None], _added(ahead[j][:, :, None] + pairs, 1) + own[:, j], ahead[j])
    back = np.tile(pairs[:, OUTSIDE], (n, 1))
    total = _added(ahead[longest] + back, 1)[:, None]
    share = np.zeros_like(own)
    expected = np.zeros((3, 3))
    expected[:, OUTSIDE] += np.exp(ahead[longest] + back - total).sum(0)
    for j in range(longest - 1, -1, -1):
        on = real[:, j, None]
        share[:, j] = np.exp(ahead[j + 1] + back - total) * on
        onward = (own[:, j] + back)[:, None, :] + pairs
        expected += (np.exp(ahead[j][:, :, None] + onward - total[:, :, None]) * on[:, :, None]).sum(0)
        back = np.where(on, _added(onward, 2), back)
    return share, expected


def _added(x: np.ndarray, axis: int) -> np.ndarray:
    """Logarithm of the sum of exponentials."""
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)
