"""A Merkle manifest of a dataset: one digest that stands for every row, and a proof for each.

The rows of a group are the leaves of a tree, in which every 16 neighbouring nodes
have a parent. The groups' roots are the leaves of one more tree, whose root stands
for the whole table.

Builders work on aligned blocks of leaves and append each node to a log as soon as
it is complete, children before parents. Where a node stands in the log follows
from the sizes of the subtrees before it, so the siblings that prove a row are
read by position, without any pointers. The roots of one tier of blocks are the
leaves of the next, so a tree of any size takes a few passes and no task sees
more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.ranking import numbered
from adlens.session import ship_package, work_dir

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Characters of a digest in lower-case hex.
HEX = 64
#: Name of the tree over the groups' roots.
WHOLE = "table"

LOG = "tree string, members long, level int, index long, position long, digest string, top boolean"
ABOVE = ["path", "subroot", "root"]


class Shape(NamedTuple):
    """log2 of a node's children, and the levels that one builder completes (blocks of 4096 leaves)."""

    bits: int = 4
    levels: int = 3


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 in hex of the row's values, each as its byte count, a colon and its text, or ``-`` for NULL."""
    parts = []
    for name in columns:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(digest: str, path: list[str]) -> str:
    """The root that follows from a leaf and what stands left and right of it on every level."""
    for left, right in zip(path[::2], path[1::2]):
        digest = digest_of(left + digest + right)
    return digest


def level_sizes(leaves: int, bits: int) -> list[int]:
    """Nodes on each level of a tree, from its leaves to its root."""
    sizes = [leaves]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] >> bits))
    return sizes


def log_position(level: int, index: np.ndarray, sizes: list[int], bits: int) -> np.ndarray:
    """How many nodes are completed before the ``index``-th of ``level``: its place in the tree's log."""
    below = sum(np.minimum((index + 1) << bits * (level - low), sizes[low]) for low in range(level))
    return below + sum(index >> bits * (high - level) for high in range(level, len(sizes)))


def append_nodes(digests: list[str], levels: int, bits: int) -> list[tuple[int, str]]:
    """Level and digest of each node over consecutive leaves, in the order in which nodes are completed."""
    log, runs = [], [[] for _ in range(levels)]
    for count, digest in enumerate(digests, 1):
        for level in range(levels + 1):
            log.append((level, digest))
            if level == levels:
                break
            runs[level].append(digest)
            if len(runs[level]) < 1 << bits and count < len(digests):
                break
            digest = digest_of("".join(runs[level]))
            runs[level].clear()
    return log


def node_log(leaves: DataFrame, folder: str, shape: Shape = Shape()) -> DataFrame:
    """All nodes of many trees, from one row ``tree, members, index, digest`` for each leaf.

    ``position`` is a node's place in the log of its tree and ``top`` marks the
    root. The log is stored in ``folder``, one part for each tier of blocks.
    """
    (bits, levels), spark = shape, leaves.sparkSession
    height = len(level_sizes(leaves.agg(F.max("members")).first()[0] or 1, bits)) - 1
    for tier in range(max(1, -(-height // levels))):
        base = tier * levels

        def build(block: pa.Table) -> pa.Table:
            block = block.sort_by("index")
            sizes, first = level_sizes(block["members"][0].as_py(), bits), block["index"][0].as_py()
            log = append_nodes(block["digest"].to_pylist(), min(levels, len(sizes) - 1 - base), bits)
            level = np.array([step for step, _ in log], np.int32)
            index, position = np.zeros(len(log), np.int64), np.zeros(len(log), np.int64)
            for step in range(level.max() + 1):
                own = np.flatnonzero(level == step)
                index[own] = (first >> bits * step) + np.arange(len(own))
                position[own] = log_position(base + step, index[own], sizes, bits)
            made = pa.table({
                "tree": [block["tree"][0].as_py()] * len(log), "members": np.full(len(log), sizes[0]), "level": level + np.int32(base),
                "index": index, "position": position, "digest": [digest for _, digest in log], "top": level + base == len(sizes) - 1,
            })
            return made.filter(pa.array(level > 0)) if base else made  # an upper tier's leaves are in the log already

        blocks = leaves.select("tree", "members", "index", "digest", F.shiftright("index", bits * levels).alias("block")).groupBy("tree", "block")
        blocks.applyInArrow(build, LOG).write.parquet(f"{folder}/tier={tier}")
        leaves = spark.read.parquet(f"{folder}/tier={tier}").where((F.col("level") == base + levels) & ~F.col("top"))
    return spark.read.schema(f"{LOG}, tier int").parquet(folder)


def _paths(wanted: pa.Table, log: pa.Table, upper: list[str], base: int, shape: Shape) -> Iterator[list[str]]:
    """The path of each wanted node on level ``base``; its siblings in the block's log are found by position."""
    if not len(wanted):
        return
    bits, span = shape.bits, shape.bits * shape.levels
    log = log.sort_by("position")
    sizes = level_sizes(log["members"][0].as_py(), bits)
    first = wanted["index"][0].as_py() >> span << span
    positions, digests, levels = log["position"].to_numpy(), log["digest"].to_pylist(), []
    for step in range(min(shape.levels, len(sizes) - 1 - base)):
        start = first >> bits * step
        index = np.arange(start, min(start + (1 << span - bits * step), sizes[base + step]))
        nodes = [digests[at] for at in np.searchsorted(positions, log_position(base + step, index, sizes, bits)).tolist()]
        levels.append(["".join(nodes[at : at + (1 << bits)]) for at in range(0, len(nodes), 1 << bits)])
    for index in wanted["index"].to_pylist():
        path, place = [], index - first
        for runs in levels:
            text, at = runs[place >> bits], HEX * (place & (1 << bits) - 1)
            path += (text[:at], text[at + HEX :])
            place >>= bits
        yield path + upper


def with_paths(
    wanted: DataFrame, log: DataFrame, ends: DataFrame, made: dict[str, str],
    finish: Callable[[pa.Table, Iterator[list[str]]], dict[str, list]], folder: str, shape: Shape = Shape(),
) -> DataFrame:
    """The wanted leaves (``tree, index, ...``) with ``subroot``, ``root`` and the columns ``made``.

    ``finish`` gets the leaves of one block and their paths, and returns those
    columns. ``ends`` has one row ``tree, path, subroot, root`` for each tree: how
    its root goes on. Paths are handed down from the highest tier, so that a block
    needs only its own nodes and the path above them.
    """
    (bits, levels), spark = shape, log.sparkSession
    tops = log.where("top").select("tree", F.greatest(F.lit(0), F.floor((F.col("level") - 1) / levels)).alias("tier"))
    ends = ends.join(tops, "tree").withColumn("index", F.lit(0).cast("long"))
    highest = log.agg(F.max("tier")).first()[0] or 0

    def by_block(rows: DataFrame, above: DataFrame, tier: int, made: dict[str, str], finish: Callable) -> DataFrame:
        base, names = tier * levels, rows.columns

        def run(rows: pa.Table, block: pa.Table) -> pa.Table:
            node = pc.is_valid(block["position"])
            rows, upper = rows.sort_by("index"), block.filter(pc.invert(node)).select(ABOVE).to_pylist()[0]
            found = finish(rows, _paths(rows, block.filter(node), upper["path"], base, shape))
            fixed = {c: pa.array([upper[c]] * len(rows), pa.string()) for c in ABOVE[1:]}
            return pa.table({**{c: rows[c] for c in names}, **fixed, **found})

        own = F.col("level").between(base, base + levels - 1) & (~F.col("top") | (F.col("level") > base) | F.lit(tier == 0))
        nodes = log.where(own).select(
            "tree", F.expr(f"shiftright(index, {bits} * ({base + levels} - level))").alias("block"), "members", "position", "digest"
        )
        block = nodes.unionByName(above.select("tree", F.col("index").alias("block"), *ABOVE), allowMissingColumns=True)
        keyed = rows.withColumn("block", F.shiftright("index", bits * levels)).groupBy("tree", "block")
        schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
        schema += ["subroot string", "root string", *(f"{name} {kind}" for name, kind in made.items())]
        return keyed.cogroup(block.groupBy("tree", "block")).applyInArrow(run, ", ".join(schema))

    above = ends.where(F.col("tier") == highest)
    for tier in range(highest, 0, -1):
        # Aliases tell these columns from those of the log, which they are grouped with.
        roots = log.where((F.col("level") == tier * levels) & ~F.col("top")).select(*(F.col(c).alias(c) for c in ("tree", "index")))
        by_block(roots, above, tier, {"path": "array<string>"}, _listed).write.parquet(f"{folder}/{tier}")
        above = spark.read.parquet(f"{folder}/{tier}").unionByName(ends.where(F.col("tier") == tier - 1).select("tree", "index", *ABOVE))
    return by_block(wanted, above, 0, made, finish)


def _listed(rows: pa.Table, paths: Iterator[list[str]]) -> dict[str, pa.Array]:
    return {"path": pa.array(list(paths), pa.list_(pa.string()))}


def _audited(rows: pa.Table, paths: Iterator[list[str]]) -> dict[str, pa.Array]:
    pairs = [(digest_of("".join(path)), fold(digest, path)) for digest, path in zip(rows["received"].to_pylist(), paths)]
    return {name: pa.array([pair[at] for pair in pairs], pa.string()) for at, name in enumerate(("proof_sha256", "folded_root"))}


def audit(
    docs: DataFrame, received: dict[str, str] | None = None, columns: Sequence[str] = COLUMNS,
    group: str = "source", order: str = "doc_id", shape: Shape = Shape(),
) -> DataFrame:
    """Build the manifest of ``docs`` and prove each row as it was received.

    ``received`` names, for columns that were sent on, the column that holds the
    value as it arrived; without it, rows are proved as they are. Returns
    ``order``, ``leaf``, ``subroot`` (of the row's group), ``root``,
    ``proof_sha256`` (a digest of the row's proof), ``folded_root`` (what the
    received row leads to) and ``verified``, one row for each input row.

    Any value may be NULL. Groups are ordered by name, NULL first, and leaves by
    ``order``, NULL first, then by digest; equal rows are interchangeable. An empty
    table gives an empty result. Further columns of ``docs`` are ignored.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "manifest")
    ship_package(spark)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    arrived = row_digest([(received or {}).get(c, c) for c in columns])
    docs.select(tree.alias("tree"), F.col(order).alias("id"), row_digest(columns).alias("digest"), arrived.alias("received")).write.parquet(f"{folder}/leaves")
    leaves = numbered(spark.read.parquet(f"{folder}/leaves"), "tree", ["id", "digest"], f"{folder}/numbered")
    log = node_log(leaves, f"{folder}/log", shape)

    subroots = log.where("top").select(F.lit(WHOLE).alias("tree"), F.col("tree").alias("name"), "digest")
    groups = numbered(subroots, "tree", ["name"], f"{folder}/groups")
    whole = node_log(groups, f"{folder}/whole", shape)
    end = whole.where("top").select("tree", F.array().cast("array<string>").alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    proved = with_paths(groups.select("tree", "index", "name", "digest"), whole, end, {"path": "array<string>"}, _listed, f"{folder}/whole-paths", shape)
    proved.select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root").write.parquet(f"{folder}/ends")

    made = {"proof_sha256": "string", "folded_root": "string"}
    wanted = leaves.select("tree", "index", "id", "digest", "received")
    return with_paths(wanted, log, spark.read.parquet(f"{folder}/ends"), made, _audited, f"{folder}/paths", shape).select(
        F.col("id").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
