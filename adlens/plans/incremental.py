"""Incremental ingest: each arrival file enters the typed table exactly once.

Spark's file source records in ``checkpoint`` which files it has taken, and its
file sink commits the rows of each batch as one. A run lists the arrival folder,
reads new files only, and stops. After a stop midway the next run finishes the
open batch first, so no file is lost or taken twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.streaming import jobs
from adlens.streaming.sources import read_line_stream


def ingest_new_files(spark: SparkSession, arrivals: str, table: str, checkpoint: str,
                     longitude_name: str = "longitude") -> None:
    """Append the typed rows of files not yet ingested from ``arrivals`` to ``table``."""
    jobs.run(jobs.start_ingest(read_line_stream(spark, arrivals), table, checkpoint, longitude_name))


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Committed rows, each with the ``source_file`` it came from."""
    return jobs.read_file_sink(spark, table)
