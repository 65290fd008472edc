"""Which lengths share a sequence: a linear program over ways to fill one.

The input is how many pieces of each length there are, so the work depends on
the sequence length and not on the number of pieces.  A *filling* is a set of
lengths that fit into one sequence.  The program asks for the fewest sequences
that hold all pieces.  It is solved by multiplicative weights: each length has
a price that falls as fillings cover it, and dynamic programming finds the
fillings of highest price.  The fractional answer is rounded to whole numbers
of sequences; the pieces left over are planned again, and the last ones go where
they fit best.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

#: Price updates in one solution of the program.
ROUNDS = 8
#: Times that the program is solved, each time for the pieces left over.
SOLUTIONS = 2
#: How fast a length's price falls as it gets covered.
RATE = 0.5
#: Fillings within this share of the best price are used.
NEAR_BEST = 0.003

Filling = tuple[int, ...]


def _best_prices(prices: np.ndarray, lengths: np.ndarray, room: int) -> np.ndarray:
    """The highest total price of pieces that fit into each size up to ``room``."""
    best = np.zeros(room + 1)
    fitting = np.searchsorted(lengths, np.arange(room + 1), side="right").tolist()
    for size in range(1, room + 1):
        n = fitting[size]
        best[size] = max(best[size - 1], (prices[:n] + best[size - lengths[:n]]).max()) if n else 0
    return best


def _filling(first: int, prices: np.ndarray, lengths: np.ndarray, best: np.ndarray) -> list[int]:
    """Places of the lengths that fill a sequence best once it holds ``lengths[first]``.

    Lengths with a negative price are not used.
    """
    pieces, left = [first], len(best) - 1 - lengths[first]
    while left >= lengths[0]:
        n = lengths.searchsorted(left, side="right")
        at = int((prices[:n] + best[left - lengths[:n]]).argmax())
        if prices[at] < 0:
            break
        pieces.append(at)
        left -= lengths[at]
    return pieces


def fractional_plan(counts: np.ndarray, rng: np.random.Generator) -> dict[Filling, float]:
    """How many sequences to fill in each way; parts of sequences are allowed.

    ``counts[l]`` is the number of pieces of length ``l``.  Each round may cover
    as much of every length as its share of the rounds so far; what it leaves
    behind keeps a higher price in the next one.
    """
    room = len(counts) - 1
    lengths = np.flatnonzero(counts)
    number = counts[lengths].astype(float)
    covered = np.zeros(len(lengths))
    plan: Counter = Counter()
    for part in range(1, ROUNDS + 1):
        done = covered / number
        prices = lengths / room * np.exp(-RATE * (done - done.min()))
        best = _best_prices(prices, lengths, room)
        allowed = number * part / ROUNDS - covered
        least = 0.05 * number / ROUNDS
        usable = np.where(allowed > least, prices, -room)
        for first in range(len(lengths) - 1, -1, -1):
            if usable[first] < 0:
                continue
            filling = _filling(first, usable, lengths, best)
            if prices[filling].sum() < (1 - NEAR_BEST) * best[room]:
                continue
            pieces = Counter(filling)
            amount = min(allowed[one] / n for one, n in pieces.items())
            plan[tuple(sorted(lengths[filling].tolist(), reverse=True))] += amount
            for one, n in pieces.items():
                covered[one] += n * amount
                allowed[one] -= n * amount
                if allowed[one] <= least[one]:
                    usable[one] = -room
    return plan


def _best_fit(counts: np.ndarray, chosen: Counter) -> Counter:
    """Add the pieces to the chosen sequences, longest first, or to new ones.

    Each goes into the fullest sequence that takes it.
    """
    room = len(counts) - 1
    open_: dict[int, Counter] = {}
    for filling, times in chosen.items():
        open_.setdefault(room - sum(filling), Counter())[filling] = times
    for length in np.flatnonzero(counts)[::-1].tolist():
        waiting = int(counts[length])
        while waiting:
            left = min((r for r, have in open_.items() if r >= length and have), default=None)
            if left is None:
                full = room // length
                for filling, times in (((length,) * full, waiting // full),
                                       ((length,) * (waiting % full), 1)):
                    if filling and times:
                        open_.setdefault(room - length * len(filling), Counter())[filling] += times
                break
            filling, times = open_[left].popitem()
            taken = min(times, waiting)
            if times > taken:
                open_[left][filling] = times - taken
            open_.setdefault(left - length, Counter())[tuple(sorted((*filling, length), reverse=True))] += taken
            waiting -= taken
    placed: Counter = Counter()
    for have in open_.values():
        placed.update(have)
    return placed


def plan_sequences(counts: np.ndarray, seed: int = 0) -> list[tuple[Filling, int]]:
    """Ways to fill sequences, and how many to fill in each way, that hold all pieces.

    ``counts[l]`` is the number of pieces of length ``l`` and ``len(counts) - 1``
    is the length of a sequence.  Every piece is in exactly one sequence.
    """
    rng = np.random.default_rng(seed)
    left = np.array(counts, dtype=np.int64)
    room = len(left) - 1
    chosen: Counter = Counter()
    if left[room]:
        chosen[(room,)] += int(left[room])
        left[room] = 0
    for _ in range(SOLUTIONS):
        if not left.any():
            break
        plan = fractional_plan(left, rng)
        for filling, amount in sorted(plan.items(), key=lambda item: (-item[1], item[0])):
            pieces = Counter(filling)
            times = min(int(amount + rng.random()),
                        *(int(left[one]) // n for one, n in pieces.items()))
            if times:
                chosen[filling] += times
                for one, n in pieces.items():
                    left[one] -= n * times
    return sorted(_best_fit(left, chosen).items())
