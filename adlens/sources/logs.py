"""Reading the ad log in its three stored forms.

* Raw text files, plain or bzip2 (Hadoop picks the codec from the suffix).
* A line table: one raw line per row with its arrival file and time.
* The typed 85-column table, whichever name its writer gave field 22.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.schema import LEGACY_LONGITUDE, LINES_SCHEMA, LOG_SCHEMA


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text files as ``value`` rows plus the ``source_file`` they came from."""
    return (
        spark.read.text(path)
        .select(F.col("value"), F.col("_metadata.file_path").alias("source_file"))
    )


def read_log_folders(spark: SparkSession, path: str) -> DataFrame:
    """Log text files as delivered, plain or compressed, in folders ``dt=YYYY-MM-DD/hour=HH``.

    Returns ``value, file_day, file_hour``. Day and hour are partition columns, so a
    filter on them reads only the folders it needs. A line feed or carriage
    return ends a line.
    """
    files = spark.read.schema("value string, dt date, hour int").text(path)
    return files.select("value", F.col("dt").alias("file_day"), F.col("hour").alias("file_hour"))


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored line table: ``line_id, source_file, received_at, value``."""
    return spark.read.parquet(path).select(*LINES_SCHEMA.fieldNames())


def unify_log_columns(log: DataFrame) -> DataFrame:
    """Rename the legacy ``long`` column to ``longitude`` when present."""
    if LEGACY_LONGITUDE in log.columns and "longitude" not in log.columns:
        return log.withColumnRenamed(LEGACY_LONGITUDE, "longitude")
    return log


def read_typed_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed log under one schema: field 22 is always ``longitude``.

    Columns are selected by name in schema order, so a reader that needs two
    columns only scans those two.
    """
    log = unify_log_columns(spark.read.parquet(path))
    return log.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields])
