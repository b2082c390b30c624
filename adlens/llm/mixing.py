"""Mixing sources to target weights, and dealing the mix out to shards.

Every source gets a share of the mix by its weight, at most a few times what it
holds. Its documents are put on a line in random order, once for each pass over
them, and the mix takes the line up to the source's target.

The line is cut into blocks of equal word counts. A splitting tree halves the set of
shards again and again, and for each half draws how many blocks of every source it
gets, by the multivariate hypergeometric law of a uniform shuffle. Each shard then
takes the next blocks of a source's line and is shuffled by itself.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.ranking import numbered
from adlens.llm.sharding import hypergeometric
from adlens.operators.skew import join_hot
from adlens.session import work_dir

WEIGHTS = (5, 2, 1)
#: Most passes over a source.
MOST = 3
#: Blocks that a shard gets, on average.
SHARD_BLOCKS = 64
#: Documents, about, whose places on their source's line one task works out.
SECTION_ROWS = 1 << 16
#: Sources that fill less than one block share a line under this name.
SMALL = "small"


def split_quotas(quotas: list[int], shards: int, rng: np.random.Generator) -> list[list[int]]:
    """Blocks of each source for each shard; shards get equal sums, up to one block, and no block is left over."""
    if shards == 1:
        return [quotas]
    half, total = shards // 2, sum(quotas)
    draws, rest, left = total * half // shards, total, []
    for quota in quotas:
        rest -= quota
        left.append(hypergeometric(rng, quota, rest, draws))
        draws -= left[-1]
    return split_quotas(left, half, rng) + split_quotas([q - n for q, n in zip(quotas, left)], shards - half, rng)


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``sources`` (``key, source_size, index``) with ``target``: the sizes' total, shared by weight.

    Weights repeat in the order of ``index``. A target above ``most`` times the
    source's size stops there, and the rest is shared again until none is above.
    """
    weighed = sources.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), F.col("index") % len(weights)))
    cap, level, capped = F.col("source_size") * most, 0.0, -1
    while True:
        full = F.col("weight") * level > cap
        state = weighed.agg(
            F.sum("source_size"), F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        total, now, spent, open_weight = (value or 0 for value in state)
        if now == capped or not open_weight:
            return weighed.withColumn("target", F.least(F.col("weight") * level, cap.cast("double"))).drop("weight")
        level, capped = (total - spent) / open_weight, now


def _line_starts(rows: DataFrame, sections: int) -> DataFrame:
    """``rows`` with ``start``: the sizes before a row on its source's line, in the order of ``draw``."""
    rows = rows.withColumn("_section", F.pmod("draw", F.lit(sections)))
    totals = rows.groupBy("key", "_section").agg(F.sum("size").alias("_size"))
    earlier = Window.partitionBy("key").orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("key", "_section", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    before = Window.partitionBy("key", "_section").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return placed.join(offsets, ["key", "_section"]).withColumn("start", F.col("_offset") + F.col("_before")).drop("_section", "_offset", "_before")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST, shards: int = 16, seed: int = 0
) -> DataFrame:
    """``doc_id, size, source_size, target, places`` for each row of ``docs`` (``doc_id, source, size``).

    ``places`` lists the copies of the document in the mix, as ``shard, order``:
    the rows of a shard, sorted by ``order``, are shuffled. It is empty for documents
    that the mix leaves out and has ``most`` copies at most. What the mix takes of a
    source differs from its target by half a document at most.

    Sources are weighed in code-point order, NULL last. A NULL size counts as 0, and
    documents of size 0 are left out. Ids may be NULL or repeat. The result depends
    on the rows and the seed, not on how they are partitioned; equal rows are
    interchangeable. Further columns are ignored, and an empty table gives an
    empty result.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "mix")
    key, size = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("~")), F.coalesce(F.col("size"), F.lit(0)).cast("long")
    docs.select(key.alias("key"), F.col("doc_id").alias("id"), size.alias("size")).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")
    totals = rows.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).withColumn("all", F.lit(""))
    ranked = numbered(totals, "all", ["key"], f"{folder}/sources").select("key", "source_size", "n", "index")
    source_targets(ranked, weights, most).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")

    total, largest = targets.agg(F.sum("target"), F.max("n")).first()
    width = max(1.0, (total or 0) / (shards * SHARD_BLOCKS))
    pool = F.when(F.col("target") >= width, F.col("key")).otherwise(SMALL)
    # At most one pool for each block, and one for the small sources.
    pools = targets.groupBy(pool.alias("pool")).agg(F.sum("target").alias("target")).orderBy("pool").collect()
    quotas = [int(p["target"] // width) + 1 for p in pools]
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0).T
    plan = json.dumps([{"pool": p["pool"], "blocks": q, "ends": e.tolist()} for p, q, e in zip(pools, quotas, ends)])
    dealt = spark.range(1).select(F.inline(F.from_json(F.lit(plan), "array<struct<pool: string, blocks: bigint, ends: array<bigint>>>")))

    draw = F.xxhash64(F.lit(seed), "key", "id", "size")
    lined = _line_starts(rows.withColumn("draw", draw), -(-(largest or 1) // SECTION_ROWS))
    sources = targets.withColumn("pool", pool).join(F.broadcast(dealt), "pool").drop("n", "index")
    joined = join_hot(lined, sources, ["key"], "draw")
    return joined.select(F.col("id").alias("doc_id"), "size", "source_size", "target", _places(width, most, seed).alias("places"))


def _places(width: float, most: int, seed: int) -> Column:
    """Shard and random order of each copy whose middle lies before the source's target."""
    def place(turn: Column) -> Column:
        at = F.col("start") + turn * F.col("source_size")
        own = F.floor(at / width)
        block = F.when(F.col("pool") == SMALL, F.pmod(F.xxhash64(F.lit(seed), "key"), F.col("blocks"))).otherwise(own)
        shard = F.size(F.filter("ends", lambda end: end <= F.least(block, F.col("blocks") - 1)))
        return F.struct(shard.alias("shard"), F.xxhash64(F.lit(seed), "draw", turn).alias("order"))

    turns = F.filter(F.sequence(F.lit(0), F.lit(most - 1)), lambda turn: (F.col("size") > 0) & (
        F.col("start") + F.col("size") / 2 + turn * F.col("source_size") <= F.col("target")
    ))
    return F.transform(turns, place)


def deal_out(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: a row for each copy, by ``shard`` and shuffled inside it.

    ``mixed`` comes from ``mix_sources``. Ids must be unique. A shard may span
    several tasks, whose files follow each other.
    """
    copies = mixed.select("doc_id", F.inline("places"))
    return docs.join(copies, "doc_id").repartitionByRange("shard", "order").sortWithinPartitions("shard", "order")
