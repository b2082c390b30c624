"""Runs of words that repeat with a fixed period, as in looping generated text or broken page exports.

A run is long compared with its period, so on one of the dyadic scales an aligned
block of words occurs again within the window behind it, at a distance equal to
the period. All those occurrences of all blocks are found at once: the sum of squared
differences between a block and every place of its window is a convolution, and
it is zero where the words agree. Number-theoretic transforms compute it exactly
in integers modulo a prime. Distances at which neighbouring blocks recur seed the runs,
whose true ends are then read off by comparing words.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from adlens.llm.batches import gather, map_column
from adlens.llm.shingles import FACTOR, mix

#: A prime with transforms of up to 2**16 places, and a generator of its multiplicative group.
PRIME, ROOT = 65537, 3
#: Longest transform that is a single matrix product, and longest pattern that is looked for.
MATRIX, PATTERN = 64, 2048
#: Places transformed at once.
CELLS = 1 << 18
#: Least repetitions of the period, and least words, in a run.
EXPONENT, MIN_WORDS = 4, 6


def reduced(values: np.ndarray) -> np.ndarray:
    """The residues of least absolute value; whole numbers below 2**53 stay exact."""
    values -= PRIME * np.rint(values * (1 / PRIME))
    return values


@cache
def _powers(size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """``root ** (row * column)`` for the ``size``-th root of unity."""
    root = pow(ROOT, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    table = np.ones(size, np.int64)
    for at in range(1, size):
        table[at] = table[at - 1] * root % PRIME
    return reduced(table[np.outer(np.arange(rows), np.arange(columns)) % size].astype(float))


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row, in an order that the inverse undoes, unscaled.

    Rows longer than MATRIX are laid out as matrices and transformed along both sides.
    """
    size = rows.shape[1]
    if size <= MATRIX:
        return reduced(rows @ _powers(size, size, size, inverse))
    high, low = size // MATRIX, MATRIX
    cells = rows.reshape(-1, high, low)
    across, down, twist = _powers(low, low, low, inverse), _powers(high, high, high, inverse), _powers(size, high, low, inverse)
    if inverse:
        cells = reduced(down @ reduced(reduced(cells @ across) * twist))
    else:
        cells = reduced(reduced(reduced(down @ cells) * twist) @ across)
    return cells.reshape(-1, size)


def recurrences(values: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of blocks and distances from ``block`` to ``2 * block - 1`` at which the block recurs.

    Blocks longer than PATTERN go by their first words. No recurrence is missed.
    A wrong one is possible, as sums are known modulo PRIME only.
    """
    size = min(block, PATTERN)
    count, parts = len(values) // block, block // size
    padded = np.concatenate([values, np.zeros(3 * block)])
    squares = np.concatenate([[0], np.cumsum(padded.astype(np.int64) ** 2)])
    found = []
    per_turn = max(1, CELLS // (2 * size))
    for start in range(0, count * parts, per_turn):
        task = np.arange(start, min(start + per_turn, count * parts))
        own = task // parts * block
        behind = own + block + task % parts * size
        pattern = np.zeros((len(task), 2 * size))
        pattern[:, :size] = padded[own[:, None] + np.arange(size)[::-1]]
        window = padded[behind[:, None] + np.arange(2 * size)]
        crossed = transform(reduced(transform(pattern) * transform(window)), inverse=True)[:, size - 1 : -1]
        places = behind[:, None] + np.arange(size)
        both = (squares[own + size] - squares[own])[:, None] + squares[places + size] - squares[places]
        # Transforming there and back multiplies by the length, so the sums are multiplied by it, too.
        at, lag = np.nonzero(reduced((both % PRIME * (2 * size) % PRIME).astype(float) - 2 * crossed) == 0)
        found.append((task[at] // parts, block + task[at] % parts * size + lag))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def runs_of(words: np.ndarray, longest: int) -> np.ndarray:
    """``start, length, period`` of every run in a sequence of word numbers, by start and period.

    ``longest`` bounds the length of a run.
    """
    values = (mix(words.astype(np.uint64) * FACTOR) % np.uint64(PRIME)).astype(float) - PRIME // 2
    runs, block = np.zeros((0, 3), np.int64), 1
    while EXPONENT * block <= longest:
        own, distance = recurrences(values, block)
        # A run holds two neighbouring blocks at least that recur at its period.
        order = np.lexsort((own, distance))
        own, distance = own[order], distance[order]
        joined = (np.diff(own) == 1) & (np.diff(distance) == 0)
        first = np.flatnonzero(np.append(joined, False) & ~np.append(False, joined))
        last = np.flatnonzero(np.append(False, joined) & ~np.append(joined, False))
        start, end, period = own[first] * block, (own[last] + 1) * block, distance[first]
        # A distance that is a multiple of a known run's period says nothing new inside that run.
        ends = runs[:, 0] + runs[:, 1]
        reach = np.maximum.accumulate(ends)
        widest = np.append(0, np.maximum.accumulate(np.where(ends == reach, np.arange(1, len(runs) + 1), 0)))
        around = widest[np.searchsorted(runs[:, 0], start, side="right")]
        seen = own[last] * block + min(block, PATTERN) + period
        new = (np.append(-1, ends)[around] < seen) | (period % np.append(1, runs[:, 2])[around] != 0)
        runs = np.concatenate([runs, _extended(words, start[new] - block, end[new] + block, period[new])])
        # The same stretch may come again under a multiple of its period.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
        block *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extended(words: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The runs of each period inside the stretch from ``start`` to ``end``, with their true ends."""
    start, end = np.maximum(start, 0), np.minimum(end, len(words) - period)
    sizes = end - start + 1
    places = gather(np.arange(len(words) + 1), start, sizes)
    step, stretch_end = np.repeat(period, sizes), np.repeat(end, sizes)
    same = places < stretch_end  # the last place of each stretch ends what runs up to it
    same[same] = words[places[same]] == words[places[same] + step[same]]
    edge = np.diff(np.concatenate([[0], same.astype(np.int8), [0]]))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    made = np.column_stack([places[first], last - first + step[first], step[first]]) if len(first) else np.zeros((0, 3), np.int64)
    return made[made[:, 1] >= np.maximum(MIN_WORDS, EXPONENT * made[:, 2])]


def find_runs(texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
    """The runs of many texts' words, and how many each text has.

    Texts are laid end to end with a mark of its own after each, so no run crosses from one to the next.
    """
    number: defaultdict = defaultdict()
    number.default_factory = number.__len__
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(counts + 1) - counts - 1
    line = np.empty(int((counts + 1).sum()), np.int64)
    line[starts + counts] = -1 - np.arange(len(texts))
    inside = np.ones(len(line), bool)
    inside[starts + counts] = False
    line[inside] = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
    runs = runs_of(line, int(counts.max(initial=0)))
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[owner]
    return runs, np.bincount(owner, minlength=len(texts))


def collapsed(words: list[str], runs: np.ndarray) -> str:
    """The words joined by a space, each run reduced to its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[at] for at in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


RUNS = ArrayType(StructType().add("start", LongType()).add("length", LongType()).add("period", LongType()))


def periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` in place of the text.

    ``runs`` lists ``start, length, period`` in words, by start and then period: every
    stretch of six words and four periods or more that no neighbouring word extends,
    under its least period. ``collapsed`` holds the words that remain when each run is
    cut to its first period, joined by a space. Words are separated by ASCII white
    space. NULL, empty and blank texts have no runs and an empty ``collapsed``. Rows are
    handled one by one, so repeated rows and ids don't matter; columns of ``docs``
    named like an added one are replaced.
    """

    def make():
        def run(texts: list) -> tuple:
            split = [(t or "").encode().split() for t in texts]
            runs, counts = find_runs(split)
            ends = np.append(0, np.cumsum(counts)).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(runs.T)], fields=[pa.field(n, pa.int64()) for n in RUNS.elementType.names])
            return pa.ListArray.from_arrays(pa.array(ends), rows), [collapsed(w, runs[a:b]) for w, a, b in zip(split, ends, ends[1:])]

        return run

    return map_column(docs, text_col, {"runs": RUNS, "collapsed": StringType()}, make)
