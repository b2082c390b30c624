"""A uniform random shuffle of a table into shards of exact size.

How many rows each block of the input sends to each shard is drawn first, from
the multivariate hypergeometric law that a uniform shuffle implies. Rows are
then permuted inside their block, the first ones going to shard 0 and so on, and
permuted again inside their shard. No task sees more than one block of the input
or one section of a shard.

Blocks come from a hash of the row rather than from the physical partition, so a
task that is run again after a lost executor deals out the same rows.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of the input and sections of the output; the count matrix has BLOCKS rows.
BLOCKS = 4096


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, taken without replacement, are among the ``good`` ones.

    Inverts the distribution over twelve standard deviations around its mean,
    which holds all but 1e-30 of it, for populations of any size.
    """
    total = good + bad
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mean = draws * good / total
    reach = 12 * (mean * (bad / total) * (total - draws) / max(1, total - 1)) ** 0.5 + 12
    k = np.arange(max(low, int(mean - reach)), min(high, int(mean + reach)) + 1, dtype=float)
    ratio = (good - k[:-1]) * (draws - k[:-1]) / (k[1:] * (bad - draws + k[1:]))
    log_p = np.concatenate([[0.0], np.cumsum(np.log(ratio))])
    cdf = np.cumsum(np.exp(log_p - log_p.max()))
    return int(k[min(np.searchsorted(cdf, rng.random() * cdf[-1], side="right"), len(k) - 1)])


def communication_matrix(block_sizes: list[int], shard_sizes: list[int], seed: int) -> np.ndarray:
    """Rows sent from each block to each shard; row and column sums are the given sizes."""
    rng = np.random.default_rng(seed)
    room = list(shard_sizes)
    matrix = np.zeros((len(block_sizes), len(shard_sizes)), dtype=np.int64)
    for b, size in enumerate(block_sizes):
        left, free = size, sum(room)
        for s in range(len(room)):
            free -= room[s]
            n = hypergeometric(rng, room[s], free, left)
            matrix[b, s] = n
            room[s] -= n
            left -= n
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards-1) and ``slot`` (0, 1, 2, ... inside each shard).

    Shard sizes differ by one row at most. The result depends on the rows and the
    seed, not on how they were partitioned. Columns may hold NULLs; rows that are
    equal in every column are interchangeable. An empty table gives an empty table.
    Columns of ``rows`` named ``shard`` or ``slot`` are replaced.
    """
    spark, rows = rows.sparkSession, rows.drop("shard", "slot")
    draw = {f"_draw{i}": F.xxhash64(F.lit(f"{seed}:{i}"), *[F.col(f"`{c}`") for c in rows.columns]) for i in range(3)}
    blocks = rows.withColumns(draw).withColumn("_block", F.pmod("_draw0", F.lit(BLOCKS)))
    sizes = {r["_block"]: r["n"] for r in blocks.groupBy("_block").agg(F.count("*").alias("n")).collect()}
    order, total = sorted(sizes), sum(sizes.values())
    shard_sizes = [total // shards + (s < total % shards) for s in range(shards)]
    ends = communication_matrix([sizes[b] for b in order], shard_sizes, seed).cumsum(axis=1)
    table = json.dumps([{"_block": int(b), "_ends": e.tolist()} for b, e in zip(order, ends)])
    plan = spark.range(1).select(
        F.inline(F.from_json(F.lit(table), "array<struct<_block: bigint, _ends: array<bigint>>>"))
    )
    in_block = F.row_number().over(Window.partitionBy("_block").orderBy("_draw1", *draw))
    placed = (
        blocks.withColumn("_rank", in_block)
        .join(F.broadcast(plan), "_block")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
        .withColumn("_section", F.shiftrightunsigned("_draw2", 64 - 9))
    )
    earlier = Window.partitionBy("shard").orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
    sections = (
        placed.groupBy("shard", "_section").agg(F.count("*").alias("_n"))
        .select("shard", "_section", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    )
    in_section = F.row_number().over(Window.partitionBy("shard", "_section").orderBy("_draw2", *draw))
    return (
        placed.withColumn("_rank", in_section)
        .join(F.broadcast(sections), ["shard", "_section"])
        .select(*[placed[f"`{c}`"] for c in rows.columns], "shard", (F.col("_start") + F.col("_rank") - 1).alias("slot"))
    )
