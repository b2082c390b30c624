"""Linking device identifiers into identity groups.

Every non-empty identifier on a record (imei, mac, idfa, openudid, androidid)
is a node labelled ``<column>:<value>``. Identifiers on the same record are
linked, and a group is a connected component of those links, named by its
least label in code-point order.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a pair of joins and aggregations over the edge table, the
number of rounds grows with the logarithm of the component size rather than
its diameter, and every round is checkpointed so a lost executor never forces
a recomputation from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.devices import slot_tag
from adlens.schema import DEVICE_ID_COLUMNS
from adlens.session import checkpoint_dir

MAX_ROUNDS = 64


def node_labels() -> Column:
    """Array of the record's identifier labels, NULLs removed."""
    labels = [
        F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.concat(F.lit(f"{c}:"), F.col(c)))
        for c in DEVICE_ID_COLUMNS
    ]
    return F.filter(F.array(*labels), lambda x: x.isNotNull())


def record_nodes(log: DataFrame) -> DataFrame:
    """``labels`` (array) and ``anchor`` (least label) per record with an identifier."""
    return (
        log.select(node_labels().alias("labels"), *[c for c in log.columns if c not in DEVICE_ID_COLUMNS])
        .where(F.size("labels") > 0)
        .withColumn("anchor", F.array_min("labels"))
    )


def star_edges(records: DataFrame) -> DataFrame:
    """Links from every label of a record to the record's least label."""
    return (
        records.where(F.size("labels") > 1)
        .select(F.explode("labels").alias("u"), F.col("anchor").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the least node of its neighbourhood."""
    n = _both_ways(edges)
    least = n.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return n.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach a node and its smaller neighbours to the least of them."""
    lower = _both_ways(edges).where(F.col("v") < F.col("u"))
    least = lower.groupBy("u").agg(F.min("v").alias("m"))
    moved = lower.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).where(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
    return row["n"], row["h"] or 0


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node, component`` for every node that has a link; component is its least node.

    Rounds repeat until the edge table stops changing, at which point every
    component is a star around its least node.
    """
    checkpoint_dir(edges.sparkSession)
    current = edges.select("u", "v").checkpoint(eager=True)
    previous = None
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        fingerprint = _fingerprint(current)
        if fingerprint == previous:
            break
        previous = fingerprint
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = current.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    children = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return children.unionByName(roots)


def identifier_sets(log: DataFrame, *by: str) -> DataFrame:
    """Distinct sets of identifiers (and values of ``by``) with their record count ``cnt``.

    The log is read once; everything after works on this stored, smaller table.
    """
    checkpoint_dir(log.sparkSession)
    return record_nodes(log.groupBy(*DEVICE_ID_COLUMNS, *by).agg(F.count("*").alias("cnt"))).checkpoint(eager=True)


def identity_graph(log: DataFrame) -> DataFrame:
    """One row per identifier: its group, the group's size and the records it appears on."""
    return _grouped_identifiers(identifier_sets(log))


def _grouped_identifiers(sets: DataFrame) -> DataFrame:
    per_node = sets.select(F.explode("labels").alias("node"), "cnt").groupBy("node").agg(F.sum("cnt").alias("rows"))
    linked = connected_components(star_edges(sets))
    nodes = per_node.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = nodes.groupBy("component").agg(F.count("*").alias("component_size"))
    return nodes.join(sizes, "component").select(
        F.substring_index("node", ":", 1).alias("id_type"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("id_value"),
        "component", "component_size", "rows",
    )


def identity_tags(log: DataFrame) -> DataFrame:
    """Tag counts per identity group, merging a device seen under different identifiers.

    Records are counted per (least label, tag) first, so only those counts are
    joined to the group table.
    """
    sets = identifier_sets(log.withColumn("tag", slot_tag()), "tag")
    per_anchor = sets.groupBy("anchor", "tag").agg(F.sum("cnt").alias("cnt"))
    membership = _grouped_identifiers(sets).select(
        F.concat("id_type", F.lit(":"), "id_value").alias("anchor"), "component", "component_size"
    )
    per_group_tag = (
        per_anchor.join(membership, "anchor")
        .groupBy("component", "tag")
        .agg(F.sum("cnt").alias("cnt"), F.first("component_size").alias("identifiers"))
    )
    return per_group_tag.groupBy("component").agg(
        F.sum("cnt").alias("rows"),
        F.first("identifiers").alias("identifiers"),
        F.map_from_entries(F.collect_list(F.when(F.col("tag").isNotNull(), F.struct("tag", "cnt")))).alias("tags"),
    ).select("component", "rows", "identifiers", "tags")
