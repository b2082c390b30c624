"""Periodic runs against a direct search over every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from adlens.llm import repeats
from adlens.llm.repeats import find_runs, periodic_runs, transform


def direct(words):
    """Every run, found period by period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            inside = any(s <= at and at + length <= s + n for s, n, p in found if period % p == 0)
            if end > at and length >= max(6, 4 * period) and not inside:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(rng, n):
    """Made-up text of few words in which stretches of earlier text loop, also inside one another."""
    words = []
    while len(words) < n:
        piece = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        if words and rng.random() < 0.4:
            size = rng.randint(1, min(len(words), 40))
            piece = words[-size:]
        words += piece * rng.choice((1, 1, 2, 3, 4, 5, 9))
    return words[:n]


@pytest.mark.parametrize("pattern", [repeats.PATTERN, 4])
def test_runs_equal_a_direct_search(pattern, monkeypatch):
    monkeypatch.setattr(repeats, "PATTERN", pattern)
    rng = random.Random(3)
    texts = [looping(rng, rng.randint(0, 400)) for _ in range(300)]
    texts += [["a"] * 700, [], ["a"] * 5, ["a"] * 6, (["a"] * 30 + ["b"]) * 9, [str(i) for i in range(150)] * 5]
    runs, counts = find_runs(texts)
    ends = np.cumsum(counts)
    for words, start, end in zip(texts, ends - counts, ends):
        assert list(map(tuple, runs[start:end].tolist())) == direct(words)


def test_transform_and_inverse_undo_each_other():
    for size in (2, 64, 128, 4096):
        rows = np.random.default_rng(size).integers(-30000, 30000, (3, size)).astype(float)
        back = transform(transform(rows.copy()), inverse=True)
        assert (repeats.reduced(rows * size - back) == 0).all()


def test_very_long_texts():
    number = np.random.default_rng(1).integers(0, 50_000, 60_000).tolist()
    runs, _ = find_runs([["x"] * 1_000_000, number * 5])
    assert runs.tolist() == [[0, 1_000_000, 1], [0, 300_000, 60_000]]


def test_rows_and_collapsed_text(spark):
    rows = [(1, None, "x"), (1, "", "x"), (2, " \t\n", None), (3, "so a b\na b a\tb a b end", "x"), (3, "so a b\na b a\tb a b end", "x"), (None, "é" + " no" * 6, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, list(map(tuple, r.runs)), r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    loop = (3, [(1, 8, 2)], "so a b end")
    assert got == sorted([(1, [], ""), (1, [], ""), (2, [], ""), loop, loop, (None, [(1, 6, 1)], "é no")], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0
