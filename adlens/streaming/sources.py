"""Streaming sources: raw line files and dictionary update files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adlens.schema import LINES_SCHEMA

UPDATES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("batch", T.IntegerType(), False),
    T.StructField("value", T.StringType(), False),
])


def _file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None,
                 fmt: str) -> DataFrame:
    """Files under ``path`` (partition folders included) as a stream with ``schema``'s columns."""
    reader = (
        spark.readStream.format(fmt).schema(schema)
        # Files are taken oldest first; a file older than the newest by more
        # than this age would otherwise be skipped after the first batch.
        .option("maxFileAge", "3650d")
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Arriving line files as a stream, oldest file first."""
    return _file_stream(spark, path, LINES_SCHEMA, max_files_per_trigger, fmt)


def read_update_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Arriving dictionary update files (``line_no, batch, value``) as a stream."""
    return _file_stream(spark, path, UPDATES_SCHEMA, max_files_per_trigger, fmt)
