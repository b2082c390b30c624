"""The mix against shares worked out by hand, and its exact properties."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from adlens.llm.mixing import deal_out, mix_sources, split_quotas

SCHEMA = "doc_id long, source string, size long, target string"


def shares(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing what is left again, one round after another."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        room = [s for s in order if target[s] < most * sizes[s]]
        every = sum(weight[s] for s in room)
        given = {s: min(most * sizes[s] - target[s], left * weight[s] / every) for s in room}
        for s in room:
            target[s] += given[s]
        left -= sum(given.values())
    return target


def test_targets_and_what_is_taken(spark):
    rng = np.random.default_rng(2)
    docs = [(i, s, int(n), "clash") for i, (s, n) in enumerate(zip(
        rng.choice(np.array(["a", "b", "É", "z", None], object), 3000, p=[0.6, 0.02, 0.08, 0.2, 0.1]), rng.integers(0, 40, 3000)
    ))] + [(None, "tiny", 3, ""), (7, "empty", 0, ""), (7, "empty", None, ""), (8, "z", 5, ""), (8, "z", 5, "")]
    frame = spark.createDataFrame(docs, SCHEMA)
    got = mix_sources(frame).collect()
    assert got and sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(frame.repartition(5)).collect()), key=str)
    sizes = Counter()
    for _, source, size, _ in docs:
        sizes[source] += size or 0
    target, by_size = shares(sizes), {n: s for s, n in sizes.items()}
    assert len(by_size) == len(sizes)
    taken, shard_words = Counter(), Counter()
    for row in got:
        source = by_size[row.source_size]
        assert row.target == pytest.approx(target[source])
        assert len(row.places) <= 3 and (row.size or not row.places)
        taken[source] += row.size * len(row.places)
        for place in row.places:
            shard_words[place.shard] += row.size
    assert len(got) == len(docs)
    assert all(abs(taken[s] - target[s]) <= 20 for s in sizes)
    assert set(shard_words) == set(range(16)) and max(shard_words.values()) < 1.2 * min(shard_words.values())


def test_every_block_goes_to_one_shard():
    drawn = np.array([split_quotas([70, 1, 0, 29], 4, np.random.default_rng(seed)) for seed in range(400)])
    assert (drawn.sum(axis=1) == [70, 1, 0, 29]).all() and (drawn.sum(axis=2) == 25).all()
    assert np.allclose(drawn.mean(axis=0)[:, 0], 17.5, atol=0.4)


def test_dealing_out_repeats_documents(spark):
    docs = spark.createDataFrame([(i, "few" if i < 4 else "many", 10, str(i)) for i in range(60)], "doc_id long, source string, size long, text string")
    mixed = mix_sources(docs, shards=2)
    copies = Counter({r.doc_id: len(r.places) for r in mixed.collect()})
    assert Counter(r.doc_id for r in deal_out(docs, mixed).collect()) == +copies
    assert all(copies[i] == 3 for i in range(4))
    assert mix_sources(docs.limit(0)).count() == 0
