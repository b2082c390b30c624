"""Streaming jobs over arriving raw log files.

Every ``start_*`` function builds a streaming query and starts it. With
``available_now=True`` (the default) it processes everything that has
arrived and stops, which is how a scheduled incremental run works; with
``available_now=False`` it keeps running and polls for new files. Progress
and state live under ``checkpoint``: a restarted query resumes after the last
committed micro-batch.

Running aggregates keep their state in Spark's state store and publish
updates through :class:`~adlens.streaming.sinks.ChangelogSink`; row-level
outputs use Spark's file sink, which commits each batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.devices import device_id, slot_tag
from adlens.functions.metrics import METRICS, metric_aggregates
from adlens.functions.timeparse import request_hour, request_time
from adlens.operators import ingest
from adlens.operators.media import UNKNOWN_APP, fill_app_names, identified_apps
from adlens.schema import GEO
from adlens.streaming.sinks import ChangelogSink


def _start(writer, checkpoint: str, available_now: bool, processing_time: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run(query: StreamingQuery, timeout: float | None = None) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# ---------------------------------------------------------------- row outputs

def start_ingest(lines: DataFrame, output: str, checkpoint: str, longitude_name: str = "longitude",
                 available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Typed log rows from arriving lines, appended to a Parquet table exactly once.

    ``source_file`` is carried along so every row can be traced to its file.
    """
    typed = ingest.typed_log(lines, longitude_name, keep=["source_file"])
    writer = typed.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


def start_quarantine(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                     processing_time: str = "1 minute") -> StreamingQuery:
    """Every arriving line too short to parse, with its field count, appended exactly once."""
    writer = ingest.rejected_lines(lines).writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


# ---------------------------------------------------------------- running aggregates

def _changelog(agg: DataFrame, output: str, checkpoint: str, available_now: bool,
               processing_time: str) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(ChangelogSink(output))
    return _start(writer, checkpoint, available_now, processing_time)


def start_region_kpis(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                      processing_time: str = "1 minute") -> StreamingQuery:
    """Running standard metrics per province and city."""
    agg = ingest.typed_log(lines).groupBy(*GEO).agg(*metric_aggregates("standard"))
    return _changelog(agg, output, checkpoint, available_now, processing_time)


def start_hourly_region_kpis(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                             processing_time: str = "1 minute") -> StreamingQuery:
    """Running standard metrics per province, city and request hour.

    No watermark: a late line still updates its hour however late it is, so
    state holds every (region, hour) seen.
    """
    typed = ingest.typed_log(lines).withColumn("request_hour", request_hour())
    agg = typed.groupBy(*GEO, "request_hour").agg(*metric_aggregates("standard"))
    return _changelog(agg, output, checkpoint, available_now, processing_time)


def start_hourly_kpis_watermarked(lines: DataFrame, output: str, checkpoint: str, lateness: str = "6 hours",
                                  available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Hourly regional metrics finalised once the watermark passes an hour.

    The watermark trails the latest request time seen by ``lateness``; an hour
    is written once, when the watermark passes its end, and lines arriving
    for an hour already finalised are dropped. Lines whose request time does
    not parse have no hour and are dropped too.
    """
    typed = ingest.typed_log(lines).withColumn("request_time", request_time()).where(
        F.col("request_time").isNotNull()
    )
    agg = (
        typed.withWatermark("request_time", lateness)
        .groupBy(F.window("request_time", "1 hour").alias("w"), *GEO)
        .agg(*metric_aggregates("standard"))
        .select(*GEO, F.col("w.start").alias("request_hour"), *METRICS)
    )
    writer = agg.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


def start_device_tags(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                      processing_time: str = "1 minute") -> StreamingQuery:
    """Running record counts per (device, ad-slot tag)."""
    tagged = ingest.typed_log(lines).select(device_id().alias("device_id"), slot_tag().alias("tag"))
    agg = tagged.where(F.col("device_id").isNotNull()).groupBy("device_id", "tag").agg(F.count("*").alias("cnt"))
    return _changelog(agg, output, checkpoint, available_now, processing_time)


def start_media_requests(lines: DataFrame, dictionary: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Running cascade request funnel per resolved app name.

    ``dictionary`` is a static table with one row per app id; every micro-batch
    joins its records to it. Spark broadcasts it if its size allows; else an
    app's records are dealt over several tasks, as streams don't split a hot key.
    """
    named = fill_app_names(identified_apps(ingest.typed_log(lines)), dictionary, default=UNKNOWN_APP, spread_by="sessionid")
    agg = named.groupBy("app_name").agg(
        *metric_aggregates("cascade", ["raw_requests", "valid_requests", "ad_requests"])
    )
    return _changelog(agg, output, checkpoint, available_now, processing_time)


def start_late_arrival_monitor(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                               processing_time: str = "1 minute") -> StreamingQuery:
    """Per arrival file: kept lines, late lines, unparsed lines and the largest lateness."""
    return _changelog(ingest.late_arrivals(lines), output, checkpoint, available_now, processing_time)


# ---------------------------------------------------------------- deduplication

def start_dedup_lines(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                      processing_time: str = "1 minute") -> StreamingQuery:
    """One row per distinct line: its earliest copy, then the smallest line id.

    The state store keeps the earliest copy under the SHA-256 of the line
    (``line_key``), so copies re-sent in later files are recognised after a
    restart too. Read the result with ``read_changelog(..., ["line_key"])``: a
    batch that brings another copy of a known line repeats its row unchanged.
    State grows with the distinct lines.
    """
    earliest = F.min(F.struct("received_at", "line_id", "source_file", "value")).alias("line")
    kept = lines.groupBy(F.sha2("value", 256).alias("line_key")).agg(earliest)
    columns = [f"line.{c}" for c in ("line_id", "source_file", "received_at", "value")]
    return _changelog(kept.select("line_key", *columns), output, checkpoint, available_now, processing_time)


def read_file_sink(spark: SparkSession, path: str) -> DataFrame:
    """Rows a file-sink query has committed (uncommitted files are ignored)."""
    return spark.read.parquet(path)
