"""Idempotent micro-batch sinks.

:class:`ChangelogSink` appends each micro-batch's changed rows under
``batch_id=<n>``, replacing that folder if the batch is replayed. The current
table is the last change per key (:func:`read_changelog`), so running
aggregates in update mode can be read back exactly as the engine holds them.
:func:`compact_changelog` folds the changes into a snapshot so that readers
only combine the snapshot with the batches written after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class ChangelogSink:
    """A ``foreachBatch`` function that writes each batch's rows under its batch id."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .parquet(f"{self.path}/batch_id={batch_id}")
        )


def _latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    latest = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.desc("batch_id"))
    return rows.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1).drop("_rn")


def read_changelog(spark: SparkSession, path: str, keys: list[str], snapshot: str | None = None) -> DataFrame:
    """The current table: for every key, its row from the latest batch.

    With ``snapshot`` (written by :func:`compact_changelog`) only the batches
    after the snapshot are read from the changelog. Keys are compared
    null-safely, so a NULL key is a group of its own.
    """
    changes = spark.read.parquet(path)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        upto = base.agg(F.max("batch_id")).scalar()
        changes = base.unionByName(changes.where(F.col("batch_id") > upto))
    return _latest_per_key(changes, keys).drop("batch_id")


def compact_changelog(spark: SparkSession, path: str, keys: list[str], snapshot: str) -> None:
    """Write the latest row per key, with the batch it came from, as a new snapshot table.

    ``snapshot`` must be a new path; the changelog itself is left as it is.
    """
    _latest_per_key(spark.read.parquet(path), keys).write.mode("error").parquet(snapshot)
