"""Erasing people from the log under every identifier their devices were seen with.

A request names one IMEI and covers the identity group that it belongs to. A
record is covered if it carries an identifier of the group, or its MD5 or SHA-1
in the column for hashes of that kind.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.identity import identity_graph
from adlens.operators.skew import join_hot
from adlens.schema import DEVICE_ID_COLUMNS
from adlens.session import checkpoint_dir

#: Most covered sets of identifiers that are sent to every task, some 50 MB; beyond it the log is shuffled.
SENT_TO_TASKS = 500_000
HASH_COLUMNS = [f"{column}{kind}" for kind in ("md5", "sha1") for column in DEVICE_ID_COLUMNS]


class Erasure(NamedTuple):
    """``groups``: requests and identifiers per group; ``marks``: what gives a record away; ``hits``: covered carriers."""

    groups: DataFrame
    marks: DataFrame
    hits: DataFrame


def carrier() -> Column:
    """A key for the identifiers and hashes on a record; NULL and '' differ."""
    return F.sha2(F.to_json(F.struct(*DEVICE_ID_COLUMNS, *HASH_COLUMNS)), 256)


def covered(log: DataFrame, marks: DataFrame) -> DataFrame:
    """``carrier, component, cnt``: records that a group covers, counted per set of identifiers that they carry.

    Records with the same identifiers are counted first, so the join sees each set once.
    """
    sets = log.groupBy(*DEVICE_ID_COLUMNS, *HASH_COLUMNS).agg(F.count("*").alias("cnt"))
    carried = [F.struct(F.lit(c).alias("kind"), F.col(c).alias("mark")) for c in DEVICE_ID_COLUMNS]
    hashed = [F.struct(F.lit(c).alias("kind"), F.lower(c).alias("mark")) for c in HASH_COLUMNS]
    traces = sets.select(carrier().alias("carrier"), "cnt", F.inline(F.array(*carried, *hashed))).where("mark <> ''")
    # With the count in it, Spark can't move a condition on this key below the count, where planning it may exhaust memory.
    dealt = traces.withColumn("spread", F.xxhash64("carrier", "cnt"))
    return join_hot(dealt, marks, ["kind", "mark"], "spread").select("carrier", "component", "cnt").distinct()


def find_covered(log: DataFrame, requests: DataFrame) -> Erasure:
    """What the ``requests``, a table with a column ``imei``, cover in the log. Unknown IMEIs cover nothing."""
    checkpoint_dir(log.sparkSession)
    graph = identity_graph(log).checkpoint(eager=True)
    asked = requests.select(F.lit("imei").alias("id_type"), F.col("imei").alias("id_value")).distinct()
    groups = (
        graph.join(asked, ["id_type", "id_value"], "left_semi").groupBy("component")
        .agg(F.count("*").alias("requests"), F.first("component_size").alias("identifiers")).checkpoint(eager=True)
    )
    members = join_hot(graph.select("component", "id_type", "id_value"), groups.select("component"), ["component"], "id_value")
    kinds = [("", F.col("id_value")), ("md5", F.md5("id_value")), ("sha1", F.sha1("id_value"))]
    marks = members.select("component", F.inline(F.array(
        *(F.struct(F.concat("id_type", F.lit(kind)).alias("kind"), value.alias("mark")) for kind, value in kinds)
    ))).checkpoint(eager=True)
    return Erasure(groups, marks, covered(log, marks).checkpoint(eager=True))


def without_covered(log: DataFrame, hits: DataFrame, sent_to_tasks: int = SENT_TO_TASKS) -> DataFrame:
    """The log without covered records; all others stay as they are, repeated ones too.

    Few covered sets of identifiers go to every task, so the log is only scanned.
    """
    erased = hits.select("carrier").distinct()
    keyed = log.withColumn("carrier", carrier())
    if erased.count() <= sent_to_tasks:
        kept = keyed.join(F.broadcast(erased), "carrier", "left_anti")
    else:
        kept = join_hot(keyed, erased, ["carrier"], "sessionid", "left_anti")
    return kept.select(*log.columns)


def erasure_report(found: Erasure) -> DataFrame:
    """One row per group with a request. A record that two groups cover counts for both."""
    erased = found.hits.groupBy("component").agg(F.sum("cnt").alias("rows_erased"))
    return found.groups.join(erased, "component").select("component", "requests", "identifiers", "rows_erased")
