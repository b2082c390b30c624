"""The corpus queries as they are run, against plain Python over the same stored tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from adlens.llm import queries
from tests.conftest import data_dir

SPACE = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_frequent_lines(spark, folder, docs):
    keys = {d.doc_id: [line.strip(SPACE) for line in lowered(d.text).split("\n")] for d in docs}
    frequent = {key for key, n in Counter(key for own in keys.values() for key in set(own)).items() if key and n >= 10}
    result = queries.frequent_line_removal(spark, folder)
    assert [t for _, t in result.dtypes] == ["bigint", "bigint", "bigint", "string"]
    got, dropped = by_id(result), 0
    for d in docs:
        kept = [line for line, key in zip((d.text or "").split("\n"), keys[d.doc_id]) if key not in frequent]
        n = len(keys[d.doc_id])
        dropped += n - len(kept)
        assert tuple(got[d.doc_id]) == (d.doc_id, n, n - len(kept), sha("\n".join(kept)))
    assert len(got) == len(docs) and dropped


def test_exact_copies(spark, folder, docs):
    groups = defaultdict(list)
    for d in docs:
        groups[lowered(d.text)].append(d.doc_id)
    got = by_id(queries.exact_copies(spark, folder))
    for text, ids in groups.items():
        for i in ids:
            assert tuple(got[i]) == (i, max(ids), len(ids), i == max(ids), sha(text))
    assert len(got) == len(docs)


def test_balanced_shards(spark, folder, docs):
    result = queries.balanced_shards(spark, folder)
    assert result.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    got = by_id(result)
    for d in docs:
        raw = (d.text or "").encode()
        assert (got[d.doc_id].size, got[d.doc_id].text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    sizes = Counter(r.shard for r in got.values())
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got.values()} == {(s, i) for s, n in sizes.items() for i in range(n)}


@pytest.mark.parametrize("query, threshold", [(queries.quality_scores, 0.3), (queries.toxicity_scores, 0.5)])
def test_scores_lead_to_decisions(spark, folder, docs, query, threshold):
    result = query(spark, folder)
    assert result.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    got = by_id(result)
    assert got.keys() == {d.doc_id for d in docs}
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)


def test_page_articles_equal_the_article_element(spark, folder):
    pages = {p.page_id: p for p in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for r in queries.page_articles(spark, folder).collect():
        page = pages.pop(r.page_id)
        assert r.url == page.url and r.n_chars == len(r.text)
        heading = re.search("<h1>([^<&]*)</h1>", page.html or "")
        assert not heading or r.text.startswith(" ".join(heading[1].split()))
    assert not pages


def test_documents_that_hold_a_benchmark_item(spark, folder, docs):
    words = lambda text: " ".join(re.findall(r"\w+", lowered(text)))
    items = {r.item_id: f" {words(r.text)} " for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.item_id is not None and r.text}
    whole = {(d.doc_id, i) for d in docs for i, text in items.items() if len(text.split()) > 4 and text in f" {words(d.text)} "}
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()}
    assert whole and whole <= found and len(found) <= 2 * len(whole) + 5


def test_words_that_the_mix_takes(spark, folder, docs):
    got = by_id(queries.source_mix(spark, folder))
    size = {d.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for d in docs}
    sources = Counter()
    for d in docs:
        sources[d.source] += size[d.doc_id]
    for d in docs:
        r = got[d.doc_id]
        assert (r.size, r.source_size) == (size[d.doc_id], sources[d.source]) and r.taken in [n * r.size for n in range(4)]
    assert sum({d.source: got[d.doc_id].target for d in docs}.values()) == pytest.approx(sum(size.values()))
