"""Passages that several documents share, found by min-max hashing of paragraphs.

Copied passages rarely keep their line breaks and often stand in the middle of a
sentence. Paragraphs are therefore cut where the words themselves decide: before
a pair of words whose hash is the least for some words around. A passage is cut
alike wherever it stands, apart from its edges.

Paragraphs that share a band key are candidates, full shingle sets confirm them,
and all but the first paragraph of a connected group are marked for removal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.batches import bounded
from adlens.llm.keyfilter import build_filter, passes
from adlens.llm.near import SHINGLE_WORDS, SIMILARITY, similar_sets
from adlens.llm.shingles import Words, band_keys, combine, fingerprints, mix, words
from adlens.operators.skew import join_hot
from adlens.session import ship_package, work_dir

#: A cut has the least hash among this many words on either side, so paragraphs have 9 words on average.
REACH = 4
#: Bands of one value: equal paragraphs always meet, those 80 % similar in 96 of 100 cases.
BANDS, BAND_VALUES = 2, 1
#: Shortest run of shared paragraphs, in words, that counts as a shared passage.
MIN_WORDS = 16


def paragraph_starts(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which words begin a paragraph, for the word hashes of many texts one after another."""
    if not len(hashes):
        return np.zeros(0, bool)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) + (text + 1) * REACH
    padded = np.full(len(hashes) + (len(counts) + 1) * REACH, np.iinfo(np.uint64).max)
    last = np.append(text[1:] != text[:-1], True)
    padded[place] = own = mix(hashes * np.uint64(3) + np.where(last, np.uint64(0), np.append(hashes[1:], hashes[:1])))
    begins = np.append(True, last[:-1])
    least = np.minimum.reduce([padded[place + r] for r in range(-REACH, REACH + 1) if r])
    return begins | (own < least)


def paragraph_sets(texts: list[str | None], known: Words) -> dict[str, np.ndarray]:
    """All paragraphs with a shingle or more: text number, first word, words, shingle count; and the shingles."""
    split = [words(t) for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    hashes = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.uint64, int(counts.sum()))
    starts = np.flatnonzero(paragraph_starts(hashes, counts))
    sizes = np.diff(np.append(starts, len(hashes)))
    owner = np.repeat(np.arange(len(starts)), sizes)
    runs = combine(hashes, SHINGLE_WORDS)
    inside = owner[: len(runs)] == owner[SHINGLE_WORDS - 1 :] if len(runs) else np.zeros(0, bool)
    runs, owner = runs[inside], owner[: len(runs)][inside]
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1]))[: len(runs)]
    runs, owner = runs[new], owner[new]
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(owner)])
    held = owner[first]
    text = np.searchsorted(np.cumsum(counts), starts[held], side="right")
    return {
        "text": text, "start": starts[held] - (np.cumsum(counts) - counts)[text], "n_words": sizes[held],
        "n_shingles": np.diff(np.append(first, len(runs))), "first": first, "shingles": runs,
    }


def _each(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray], np.ndarray]]:
    known = Words()
    for part in (part for whole in batches for part in bounded(whole, "text")):
        found = paragraph_sets(part["text"].to_pylist(), known)
        if len(found["first"]):
            yield part, found, band_keys(found["shingles"], found["first"], BANDS, BAND_VALUES)


def repeated_keys(docs: DataFrame) -> DataFrame:
    """Band keys that more than one paragraph has."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, keys in _each(batches):
            key, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])

    return docs.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key")


PARAGRAPHS = "doc_id long, start long, n_words long, n_shingles long, node long, low long, high long, shingles array<long>"


def candidate_paragraphs(docs: DataFrame, wanted: Broadcast) -> DataFrame:
    """Paragraphs with a band key that the filter lets through; ``node`` is a hash of the shingle set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found, keys in _each(batches):
            chosen = passes(wanted.value, keys).any(axis=1)
            inside = np.repeat(chosen, found["n_shingles"])
            ends = np.append(0, np.cumsum(found["n_shingles"][chosen])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].take(pa.array(found["text"][chosen])),
                    *(pa.array(found[c][chosen]) for c in ("start", "n_words", "n_shingles")),
                    pa.array(fingerprints(found["shingles"], found["first"])[0][chosen].view(np.int64)),
                    *(pa.array(band) for band in keys[chosen].view(np.int64).T),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(found["shingles"][inside].view(np.int64))),
                ],
                names=[c.split()[0] for c in PARAGRAPHS.split(", ")],
            )

    return docs.mapInArrow(run, PARAGRAPHS)


def set_contents(paragraphs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, content``: the shingles of each of the sets ``nodes``, once. A few other sets may be among them."""
    wanted = build_filter(nodes, "node", nodes.count())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield part.filter(pa.array(passes(wanted.value, part["node"].to_numpy().view(np.uint64))))

    found = paragraphs.select("node", "shingles").mapInArrow(run, "node long, shingles array<long>")
    return found.groupBy("node").agg(F.min("shingles").alias("content"))


def _shingle_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().view(np.uint64), np.diff(lists.offsets.to_numpy()).astype(np.int64)


def shared_passages(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, start, n_words, cluster_id, kept`` for each paragraph of a passage that documents share.

    ``start`` is the paragraph's first word, counted from 0. Of a cluster only the
    first paragraph, by id and place, is kept. Texts without shared passages have
    no row, nor have NULL and empty texts, passages repeated in one document only,
    and rows without an id. Rows that share an id are one document.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "passages")
    ship_package(spark)
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    repeated_keys(texts).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    candidate_paragraphs(texts, build_filter(keys, "key", keys.count())).write.parquet(f"{folder}/paragraphs")
    paragraphs = spark.read.parquet(f"{folder}/paragraphs")
    # Copies are folded into their set first; only sets are compared and clustered. Shingles stay behind until then.
    paragraphs.groupBy("node").agg(
        *(F.min(c).alias(c) for c in ("n_shingles", "low", "high")),
        F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last_doc"),
    ).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    components = similar_sets(
        sets.select("node", "n_shingles", F.array("low", "high").alias("bands")),
        lambda nodes: set_contents(paragraphs, nodes), _shingle_lists, similarity, folder,
    )
    sets.select("node", "first", "last_doc").join(components, "node", "left").where(
        "component IS NOT NULL OR first.doc_id < last_doc"
    ).write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")
    alone, linked = named.where("component IS NULL"), named.where("component IS NOT NULL")
    clusters = (
        linked.groupBy("component").agg(F.min("first").alias("first"), F.max("last_doc").alias("last_doc"))
        .where("first.doc_id < last_doc").drop("last_doc")
    )
    members = join_hot(linked.select("node", "component"), clusters, ["component"], "node").unionByName(
        alone.select("node", F.col("node").alias("component"), "first")
    ).withColumnRenamed("component", "cluster_id")
    shared = join_hot(paragraphs.select("doc_id", "start", "n_words", "node"), members, ["node"], "doc_id").select(
        "doc_id", "start", "n_words", "cluster_id", (F.struct("doc_id", "start") == F.col("first")).alias("kept")
    )
    by_place = Window.partitionBy("doc_id").orderBy("start")
    follows = F.coalesce(F.lag(F.col("start") + F.col("n_words")).over(by_place) == F.col("start"), F.lit(False))
    runs = shared.withColumn("breaks", (~follows).cast("int")).withColumn("run", F.sum("breaks").over(by_place))
    return (
        runs.withColumn("run_words", F.sum("n_words").over(Window.partitionBy("doc_id", "run")))
        .where(F.col("run_words") >= MIN_WORDS)
        .select("doc_id", "start", "n_words", "cluster_id", "kept")
    )
