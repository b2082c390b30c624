"""The lasting app dictionary: one current name per app id, updated in batches.

A version is a table ``appid, appname, source_batch, position``. Every entry
carries the batch it came from (0 for the dictionary file) and its line
position; for each app id the entry with the greatest ``(batch, position)``
holds the current name. Merging is therefore a per-id "last writer wins":
applying a batch replaces the names of the ids it holds, adds new ids and
keeps the others, and applying the same lines again, or a batch split over
several deliveries, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_COLUMNS = ["appid", "appname", "source_batch", "position"]


def _as_version(entries: DataFrame, batch: int | None) -> DataFrame:
    source = F.col("batch").cast("int") if batch is None else F.lit(batch)
    return entries.select("appid", "appname", source.alias("source_batch"), F.col("position").cast("bigint"))


def _latest(versions: DataFrame) -> DataFrame:
    order = F.struct("source_batch", "position")
    return versions.groupBy("appid").agg(
        F.max_by("appname", order).alias("appname"),
        F.max_by("source_batch", order).alias("source_batch"),
        F.max_by("position", order).alias("position"),
    )


def initial_version(entries: DataFrame) -> DataFrame:
    """The first version, from the dictionary file's entries (its last line per id wins)."""
    return _latest(_as_version(entries, 0))


def apply_batch(current: DataFrame, batch_entries: DataFrame, batch: int | None = None) -> DataFrame:
    """The next version after merging entries of one or more batches.

    ``batch`` labels the entries; without it they carry their own ``batch`` column.
    """
    return _latest(current.select(*VERSION_COLUMNS).unionByName(_as_version(batch_entries, batch)))


def merged_dictionary(file_entries: DataFrame, batch_entries: DataFrame) -> DataFrame:
    """The final version in one aggregation over the file and every batch."""
    return _latest(_as_version(file_entries, 0).unionByName(_as_version(batch_entries, None)))


def name_history(file_entries: DataFrame, batch_entries: DataFrame) -> DataFrame:
    """Every name an app id has had, the batch that brought it and the one that replaced it (NULL: current)."""
    versions = _as_version(file_entries, 0).unionByName(_as_version(batch_entries, None))
    per_batch = versions.groupBy("appid", "source_batch").agg(F.max_by("appname", "position").alias("appname"))
    in_order = Window.partitionBy("appid").orderBy("source_batch")
    before = per_batch.withColumn("same", F.lag("appname").over(in_order) == F.col("appname"))
    return before.where("same IS NULL OR NOT same").select(
        "appid", "appname", F.col("source_batch").alias("from_batch"), F.lead("source_batch").over(in_order).alias("to_batch")
    )
