"""Plan how documents of known lengths fill sequences of a fixed length.

The plan works on the number of documents of each length, so its size depends on
the sequence length and not on the number of documents. It follows the linear
grouping scheme: long lengths are rounded up within groups of equal cardinality,
a linear programme over the few rounded sizes picks the fillings to use, actual
documents take the rounded places, and the rest goes where it fits best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Which part of a sequence a document must exceed to count as long, and into
#: how many groups the long ones are then rounded. Shorter ones only fill gaps.
SCHEMES = ((3, 96), (8, 32))
ROUNDS = 400


@dataclass
class Segment:
    """Documents ``first`` to ``first + count - 1`` of a length lie at ``offset``
    of the sequences from ``sequence`` on, one in each."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


class Plan:
    def __init__(self, counts: dict[int, int], width: int):
        self.width = width
        self.left = dict(counts)
        self.taken = dict.fromkeys(counts, 0)
        self.segments: list[Segment] = []
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = {}  # room left: runs of (first sequence, count)

    def new(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def put(self, length: int, run: tuple[int, int], room: int, most: int) -> tuple[int, int] | None:
        """Place up to ``most`` documents, one in each sequence of a run with
        ``room`` left. Returns what remains of the run."""
        (first, size), count = run, min(run[1], most)
        self.segments.append(Segment(length, self.taken[length], count, first, self.width - room))
        self.taken[length] += count
        self.left[length] -= count
        return (first + count, size - count) if size > count else None

    def fill(self, pattern: list[list[int]], count: int) -> None:
        """Use a filling ``count`` times. Each of its places is a group's list of lengths."""
        runs = [(*self.new(count), self.width)]
        for lengths in pattern:
            after = []
            for first, size, room in runs:
                rest: tuple[int, int] | None = (first, size)
                for length in lengths:
                    if rest and self.left[length]:
                        begin, before = rest[0], self.taken[length]
                        rest = self.put(length, rest, room, self.left[length])
                        after.append((begin, self.taken[length] - before, room - length))
                if rest:
                    after.append((*rest, room))
            runs = after
        for first, size, room in runs:
            self.open.setdefault(room, []).append((first, size))

    def best_fit(self) -> None:
        """Put all that is left, longest first, where the least room remains."""
        for length in sorted(self.left, reverse=True):
            while self.left[length]:
                room = min((r for r, runs in self.open.items() if runs and r >= length), default=None)
                if room is None:
                    room = self.width
                    self.open.setdefault(room, []).append(self.new(-(-self.left[length] // (room // length))))
                run = self.open[room].pop()
                before = self.taken[length]
                if rest := self.put(length, run, room, self.left[length]):
                    self.open[room].append(rest)
                self.open.setdefault(room - length, []).append((run[0], self.taken[length] - before))


def equal_groups(counts: dict[int, int], groups: int) -> list[list[int]]:
    """Lengths, longest first, in groups that hold about equally many documents."""
    total, seen, out = sum(counts.values()), 0, []
    for length in sorted(counts, reverse=True):
        at = seen * groups // total
        seen += counts[length]
        if not out or at > out[-1][0]:
            out.append((at, []))
        out[-1][1].append(length)
    return [lengths for _, lengths in out]


def best_filling(sizes: list[int], worth: np.ndarray, width: int) -> np.ndarray:
    """How many of each size to put into one sequence for the greatest worth."""
    best, picks = np.zeros(width + 1), []
    for _ in range(width // min(sizes)):
        options = np.stack([np.concatenate([np.full(s, -np.inf), best[: width + 1 - s] + v]) for s, v in zip(sizes, worth)])
        pick = options.argmax(0)
        value = options[pick, np.arange(width + 1)]
        pick = np.where(value > best + 1e-12, pick, -1)
        if (pick < 0).all():
            break
        best = np.maximum(best, value)
        picks.append(pick)
    filling, room = np.zeros(len(sizes)), width
    for pick in reversed(picks):
        if pick[room] >= 0:
            filling[pick[room]] += 1
            room -= sizes[pick[room]]
    return filling


def fillings(sizes: list[int], demand: np.ndarray, width: int) -> list[tuple[np.ndarray, float]]:
    """Fillings and how often to use each, so that their number is least.

    Column generation: start from fillings of a single size and exchange one at
    a time for the filling that the current prices favour most. Every step is a
    valid answer, so the search may end at any of them.
    """
    basis, cost = np.diag([float(width // s) for s in sizes]), np.ones(len(sizes))
    for _ in range(ROUNDS):
        inverse = np.linalg.inv(basis)
        amount, price = inverse @ demand, cost @ inverse
        if price.min() < -1e-9:  # rather leave places of this size empty, which costs nothing
            enter, own_cost = np.zeros(len(sizes)), 0.0
            enter[price.argmin()] = -1
        else:
            enter, own_cost = best_filling(sizes, price, width), 1.0
        if enter @ price <= own_cost + 1e-7:
            break
        change = inverse @ enter
        limit = np.full(len(sizes), np.inf)
        np.divide(np.maximum(amount, 0), change, out=limit, where=change > 1e-9)
        leave = limit.argmin()
        basis[:, leave], cost[leave] = enter, own_cost
    amount = np.linalg.solve(basis, demand)
    return [(basis[:, i], amount[i]) for i in range(len(sizes)) if cost[i]]


def grouped_plan(counts: dict[int, int], width: int, part: int, groups: int) -> Plan:
    """Fill sequences with the documents longer than ``width / part`` by the
    fillings of their rounded lengths, then with all others."""
    out = Plan(counts, width)
    if large := {length: n for length, n in counts.items() if width // part < length < width}:
        members = equal_groups(large, groups)
        demand = np.array([float(sum(large[x] for x in lengths)) for lengths in members])
        for filling, amount in fillings([lengths[0] for lengths in members], demand, width):
            if (times := int(amount + 1e-6)) > 0:
                out.fill([members[g] for g in np.repeat(np.arange(len(members)), filling.astype(int))], times)
    out.best_fit()
    return out


def plan(counts: dict[int, int], width: int) -> Plan:
    """The plan with the fewest sequences among the grouping schemes."""
    counts = {int(length): int(n) for length, n in counts.items() if n}
    return min((grouped_plan(counts, width, *scheme) for scheme in SCHEMES), key=lambda p: p.sequences)
