"""Near copies of documents: min-max hashing finds candidates, full sets confirm them.

1. Every text becomes a set of word shingles with a few band keys. Equal sets are
   folded into one node first, so thousands of copies cost one row from there on.
2. Nodes that share a band key are joined to the least one in their bucket. The
   connected components of these edges are clusters of candidates: any two similar
   texts are in one cluster.
3. The sets of a cluster are compared in full, all of them against all, but only a
   spanning forest of the links leaves the task. Clusters too large for one task are
   cut into blocks and every pair of blocks is compared, so no link is lost and the
   output still grows with the number of texts, not of pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from adlens.llm.batches import gather, map_column
from adlens.llm.shingles import Words, band_keys, fingerprints, shingle_sets
from adlens.operators.skew import join_hot
from adlens.operators.identity import connected_components
from adlens.session import work_dir

SHINGLE_WORDS, SIMILARITY = 5, 80
#: At 80 % similarity all 50 bands of 6 values miss one pair in two million.
BANDS, BAND_VALUES = 50, 6
#: Shingles compared in one task: a pack of small clusters, or one block of a large one.
BLOCK = 1 << 19


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, bands``; ``set_a`` and ``set_b`` are NULL for texts without words."""

    def make():
        known = Words()

        def run(texts: list) -> tuple:
            shingles, counts = shingle_sets(texts, size, known)
            full = np.flatnonzero(counts)
            columns = [np.zeros(len(texts), np.int64) for _ in range(2)]
            bands = np.zeros((len(texts), BANDS), np.int64)
            if len(full):
                starts = (np.cumsum(counts) - counts)[full]
                for column, made in zip(columns, fingerprints(shingles, starts)):
                    column[full] = made.view(np.int64)
                bands[full] = band_keys(shingles, starts, BANDS, BAND_VALUES).view(np.int64)
            empty = counts == 0
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))
            return counts, *(pa.array(c, mask=empty) for c in columns), lists

        return run

    long = LongType()
    return map_column(docs, "text", {"n_shingles": long, "set_a": long, "set_b": long, "bands": ArrayType(long)}, make)


def linked_sets(shingles: np.ndarray, counts: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """For each set, the least number of a set that it is connected with by links.

    Two sets are linked when their intersection is ``similarity`` percent of
    their union or more. Only sets that share a shingle are compared.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    holders = np.diff(np.append(first, len(ordered)))
    place = np.empty(len(shingles), np.int64)
    place[order] = np.repeat(np.arange(len(first)), holders)
    owners, root, start = owner[order], np.arange(len(counts)), 0
    for i, n in enumerate(counts.tolist()):
        own = place[start : start + n]
        own = own[holders[own] > 1]
        start += n
        if not len(own):
            continue
        others, common = tally(gather(owners, first[own], holders[own]), i)
        links = others[100 * common >= similarity * (n + counts[others] - common)]
        if len(links):
            groups = np.unique(np.append(_roots(root, links), i))
            root[groups] = groups[0]
    return _roots(root, np.arange(len(counts)))


def tally(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values below ``limit``, and how often each occurs.

    Few values are sorted, many are counted, so the cost follows their number.
    """
    if 16 * len(values) < limit:
        found, times = np.unique(values, return_counts=True)
        below = np.searchsorted(found, limit)
        return found[:below], times[:below]
    times = np.bincount(values, minlength=limit)[:limit]
    found = np.flatnonzero(times)
    return found, times[found]


def _roots(root: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Follow ``root`` from each member to the least number of its group, and remember it."""
    found = root[members]
    while not np.array_equal(found, above := root[found]):
        found = above
    root[members] = found
    return found


def _tasks(clusters: DataFrame) -> DataFrame:
    """``node`` and the task (``cluster, a, b``) or tasks in which its set is compared.

    Small clusters are packed together; their tasks have no cluster.
    """
    weights = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    total = clusters.agg(F.sum("n_shingles")).first()[0] or 0
    packs = -(-total // BLOCK) + 1
    sized = join_hot(clusters, weights, ["cluster"], "node")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    small = F.array(F.struct(
        F.lit(None).cast("long").alias("cluster"), F.pmod(F.xxhash64("cluster"), F.lit(packs)).alias("a"), F.lit(0).cast("long").alias("b")
    ))
    large = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct("cluster", F.least(block, other).alias("a"), F.greatest(block, other).alias("b")),
    )
    return sized.select("node", F.explode(F.when(F.col("blocks") == 1, small).otherwise(large)).alias("task")).select("node", "task.*")


def similar_sets(
    nodes: DataFrame,
    contents: Callable[[DataFrame], DataFrame],
    read: Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]],
    similarity: int,
    folder: str,
) -> DataFrame:
    """``node, component`` for every node of ``nodes`` that may have a similar one.

    ``nodes`` holds ``node, n_shingles, bands``, equal sets folded into one node.
    A component goes by its least node. ``contents`` gets a table of the nodes to
    compare and gives ``node`` and ``content`` for these at least; ``read`` makes the
    shingles and their counts from it. Intermediate tables are written to ``folder``.
    """
    spark = nodes.sparkSession
    keys = nodes.select("node", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").drop("most")
    edges = join_hot(keys, buckets, ["key"], "node").where("node != least").select(F.col("node").alias("u"), F.col("least").alias("v"))
    clusters = connected_components(edges.distinct()).withColumnRenamed("component", "cluster")
    weights = nodes.groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))
    clusters.join(weights, "node").write.parquet(f"{folder}/clusters")
    clusters = spark.read.parquet(f"{folder}/clusters")
    tasks = _tasks(clusters)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        root, node = linked_sets(*read(table["content"]), similarity), table["node"].to_numpy()
        return pa.table({"node": node, "root": node[root], "cluster": table["cluster"]})

    compared = contents(clusters).join(tasks, "node").groupBy("cluster", "a", "b").applyInArrow(compare, "node long, root long, cluster long")
    compared.where("node != root OR cluster IS NULL").write.parquet(f"{folder}/forest")
    forest = spark.read.parquet(f"{folder}/forest")
    across = connected_components(forest.where("cluster IS NOT NULL").select(F.col("node").alias("u"), F.col("root").alias("v")).distinct())
    within = forest.where("cluster IS NULL").select("node", F.col("root").alias("component"))
    return within.unionByName(across).groupBy("node").agg(F.min("component").alias("component"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the least id reachable over links, and only that document
    is kept. NULL, empty and blank texts are linked with nothing. Rows that share
    an id are one document. Rows without an id are kept and have no component.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "near")
    signatures(docs.select(F.col("doc_id").cast("long"), "text"), size).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    known = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("node"), F.col("text").alias("content"))
    sets = known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    # All sets of the ids that stand for a set: repeated ids may have several.
    nodes = (
        known.withColumnRenamed("doc_id", "node").join(sets.select("node").distinct(), "node", "left_semi")
        .dropDuplicates(["node", "set_a", "set_b"]).select("node", "n_shingles", "bands")
    )
    components = similar_sets(nodes, lambda _: texts, lambda column: shingle_sets(column.to_pylist(), size, Words()), similarity, folder)
    named = sets.join(components, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    found = join_hot(known.select("doc_id", "n_shingles", "set_a", "set_b"), named, ["set_a", "set_b"], "doc_id")
    alone = signed.where("doc_id IS NULL OR n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return found.select(*columns).unionByName(alone.select(*columns)).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns.

    Of similar documents the one with the least id stays. Rows that share an id are
    one document and share its fate, whatever their texts. Rows without an id, and
    texts that are NULL, empty or blank, stay.
    """
    gone = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
