"""Applying dictionary update batches as they arrive.

The lasting dictionary is a series of versions under ``root/version=<n>``.
Version 0 is built from the dictionary file. Micro-batch ``n`` of arriving
update lines merges them into version ``n`` to make version ``n + 1``. The
merge keeps, per app id, the entry with the greatest (batch, line position),
so a batch delivered twice, or a micro-batch replayed after a failure,
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.operators.dictionary import apply_batch, initial_version
from adlens.sources.dictionary import parse_dictionary


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def write_initial_version(dictionary_lines: DataFrame, root: str) -> None:
    """Version 0 from the dictionary file; an existing version 0 is kept."""
    (
        initial_version(parse_dictionary(dictionary_lines).entries)
        .write.mode("ignore").parquet(version_path(root, 0))
    )


def current_version(spark: SparkSession, root: str) -> DataFrame:
    """The latest version: ``appid, appname, source_batch``."""
    versions = spark.read.parquet(root)
    latest = versions.agg(F.max("version")).scalar()
    return versions.where(F.col("version") == latest).select("appid", "appname", "source_batch")


class UpsertBatches:
    """``foreachBatch`` function: micro-batch ``n`` turns version ``n`` into version ``n + 1``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        current = spark.read.parquet(version_path(self.root, batch_id))
        merged = apply_batch(current, parse_dictionary(updates).entries)
        merged.write.mode("overwrite").parquet(version_path(self.root, batch_id + 1))


def start_dictionary_upserts(updates: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                             processing_time: str = "1 minute") -> StreamingQuery:
    writer = updates.writeStream.foreachBatch(UpsertBatches(root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
