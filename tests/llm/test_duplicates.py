"""Exact copies, near copies, frequent lines and shared passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import near
from adlens.llm.exact import drop_exact_duplicates, exact_duplicates
from adlens.llm.keyfilter import build_filter, passes
from adlens.llm.lines import drop_frequent_lines
from adlens.llm.near import drop_near_duplicates, linked_sets, near_duplicates
from adlens.llm.passages import shared_passages

SCHEMA = "doc_id long, text string, keep_id string, shard string"
WORDS = [f"w{i}" for i in range(3000)]


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


def table(spark, rows):
    """Rows with two further columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


ODD = [(1, None), (2, ""), (3, "Same"), (4, "sAME"), (5, "É"), (6, "é"), (None, "same"), (None, None), (7, "a" * 200_000), (8, "A" * 200_000), (3, "Same")]


def test_exact_copies_match_brute_force(spark):
    groups = defaultdict(list)
    for i, text in ODD:
        groups[lowered(text)].append(i)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_duplicates(table(spark, ODD)).collect())) == expected


def test_dropping_exact_copies_keeps_columns_and_the_largest_id(spark):
    kept = drop_exact_duplicates(table(spark, ODD))
    assert kept.columns == ["doc_id", "text", "keep_id", "shard"]
    assert sorted({r.doc_id for r in kept.collect()}) == [2, 4, 5, 6, 8]


def test_frequent_lines_go_and_the_rest_keeps_its_order(spark):
    rows = [(i, f"first {i}\n Menu \t\nlast\n\n{i}") for i in range(10)] + [(10, None), (11, "MENU"), (12, "menu item\nlast one")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_frequent_lines(table(spark, rows)).collect()}
    assert got[3] == ("first 3\n\n3", 5, 2)
    assert got[10] == ("", 1, 0)
    assert got[11] == ("", 1, 1)
    assert got[12] == ("menu item\nlast one", 2, 0)


def brute_components(rows, size=5, similarity=80):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= similarity * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(4)
    base, rows = prose(rng, 120), [(100, None), (101, " \n"), (102, "one two"), (103, "One\ttwo"), (104, "one")]
    for i in range(30):
        text = list(base)
        for _ in range(i // 5):
            text[rng.randrange(len(text))] = rng.choice(WORDS)
        rows.append((i, " ".join(text)))
    return rows + [(200 + i, " ".join(prose(rng, 60))) for i in range(10)]


@pytest.mark.parametrize("block", [near.BLOCK, 400])
def test_near_copies_match_brute_force(spark, copies, monkeypatch, block):
    """Also when a cluster is cut into many blocks."""
    monkeypatch.setattr(near, "BLOCK", block)
    expected = brute_components(copies)
    got = near_duplicates(table(spark, copies)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_near_copy_stays(spark, copies):
    kept = {r.doc_id for r in drop_near_duplicates(table(spark, copies)).collect()}
    assert kept == {i for i, (_, root) in brute_components(copies).items() if i == root}


def test_linked_sets_follow_chains():
    sets = [range(0, 10), range(1, 11), range(2, 12), range(50, 60)]
    shingles = np.concatenate([np.array(s, np.uint64) for s in sets])
    assert linked_sets(shingles, np.array([10] * 4)).tolist() == [0, 0, 0, 3]


def test_linked_sets_match_all_pairs_among_many_unrelated_ones():
    rng = random.Random(3)
    sets = [sorted({rng.randrange(12) for _ in range(rng.randint(1, 8))}) for _ in range(40)]
    sets += [[3 * k + 100, 3 * k + 101, 3 * k + 102] for k in range(700)] + sets[:5]
    expected = list(range(len(sets)))
    for i, own in enumerate(map(set, sets)):
        for j, other in enumerate(map(set, sets[:i])):
            if own & other and 100 * len(own & other) >= 80 * len(own | other):
                least, most = sorted((expected[i], expected[j]))
                expected = [least if e == most else e for e in expected]
    assert linked_sets(np.array(sum(sets, []), np.uint64), np.array([len(s) for s in sets])).tolist() == expected


def test_key_filter_grows_with_its_keys(spark):
    """With many keys it still holds back most others, so few hopeless paragraphs are stored and shuffled."""
    count = 12_000_000
    bitmap = build_filter(spark.range(count).select(F.xxhash64("id").alias("key")), "key", count).value
    hashed = lambda start: np.array([r.key for r in spark.range(start, start + 20_000).select(F.xxhash64("id").alias("key")).collect()]).view(np.uint64)
    assert passes(bitmap, hashed(count // 2)).all()
    assert passes(bitmap, hashed(count)).mean() < 0.05


def test_shared_passages_are_found_in_the_middle_of_texts(spark):
    rng = random.Random(9)
    passage = " ".join(prose(rng, 80))
    rows = [(i, " ".join([*prose(rng, 90 + i), passage, *prose(rng, 40)])) for i in range(5)]
    clean = [(20 + i, " ".join(prose(rng, 200))) for i in range(5)] + [(30, None), (31, ""), (None, passage)]
    own = [(40, " ".join([*(inner := prose(rng, 60)), *prose(rng, 30), *inner]))]
    got = shared_passages(table(spark, rows + clean + own)).collect()
    assert {r.doc_id for r in got} == set(range(5))
    assert {r.doc_id for r in got if r.kept} == {0}
    for r in got:
        assert 90 + r.doc_id <= r.start and r.start + r.n_words <= 170 + r.doc_id


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [(1, "a")]).where("doc_id < 0")
    for function in (exact_duplicates, drop_exact_duplicates, drop_frequent_lines, near_duplicates, drop_near_duplicates, shared_passages):
        assert function(none).count() == 0
