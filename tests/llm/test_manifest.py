"""The manifest against a plain recursive one, for trees of many shapes."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from adlens.llm.manifest import Shape, append_nodes, audit, level_sizes, log_position

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, arrived string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(digests, width):
    """The root, and for each leaf its siblings and the way to fold it."""
    paths, place = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, at in enumerate(place):
            run = digests[at // width * width : at // width * width + width]
            paths[i].append((run[: at % width], run[at % width + 1 :]))
            place[i] = at // width
        digests = [sha("".join(digests[at : at + width])) for at in range(0, len(digests), width)]
    return digests[0], paths


def expected(rows, width):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        members = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5])))
        trees[name] = members, *climb([leaf(r[:5]) for r in members], width)
    root, tops = climb([trees[name][1] for name in names], width)
    out = []
    for name, top in zip(names, tops):
        for row, path in zip(trees[name][0], trees[name][2]):
            whole, digest = path + top, leaf(row[:4] + row[5:6])
            for left, right in whole:
                digest = sha("".join([*left, digest, *right]))
            proof = sha("".join(d for left, right in whole for d in left + right))
            out.append((row[0], leaf(row[:5]), trees[name][1], root, proof, digest, digest == root))
    return sorted(out, key=str)


def rows(sizes):
    made, n = [], 0
    for name, size in sizes.items():
        for _ in range(size):
            n += 1
            text = None if n % 7 == 0 else "" if n % 5 == 0 else f"Text {n} é"
            made.append((n * 37 % 1009, name, "en" if n % 3 else None, n, text, text and text.lower() if n % 4 == 0 else text, "clash"))
    return made


@pytest.mark.parametrize("shape, sizes", [
    (Shape(), {None: 1, "b": 17, "É": 300, "": 16, "a": 2}),
    (Shape(1, 1), {"x": 37, None: 1, "y": 8, "z": 5, "w": 1, "v": 3}),
    (Shape(2, 2), {"only": 70}),
    (Shape(), {"lone": 1}),
])
def test_digests_and_proofs_equal_those_of_a_recursive_tree(spark, shape, sizes):
    made = rows(sizes)
    got = audit(spark.createDataFrame(made, SCHEMA), {"text": "arrived"}, shape=shape).collect()
    assert sorted(map(tuple, got), key=str) == expected(made, 1 << shape.bits)


def test_repeated_rows_ids_and_empty_tables(spark):
    made = [(1, "s", None, None, "Twice", "Twice", None)] * 20 + [(None, "s", None, 1, "x", "x", None)] * 2 + [(1, "s", "en", 2, "other", "OTHER", None)]
    got = audit(spark.createDataFrame(made, SCHEMA), {"text": "arrived"}).collect()
    assert sorted((r.doc_id or 0, r.leaf, r.verified) for r in got) == sorted((r[0] or 0, leaf(r[:5]), r[4] == r[5]) for r in made)
    assert {r.root for r in got} == {expected(made, 16)[0][3]}
    assert audit(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("leaves", [1, 2, 3, 9, 16, 27, 28])
def test_positions_follow_the_order_of_completion(leaves):
    sizes = level_sizes(leaves, 1)
    log = append_nodes([str(i) for i in range(leaves)], len(sizes) - 1, 1)
    for level in range(len(sizes)):
        places = [at for at, (own, _) in enumerate(log) if own == level]
        assert log_position(level, np.arange(sizes[level]), sizes, 1).tolist() == places
