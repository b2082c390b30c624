"""Matching clicks to the impressions they followed while log files arrive.

Clicks and impressions are two streams that wait for each other in Spark's state
store. A line is forgotten once the stream has moved on so far that no line still to
come could match it. Every click and every match is appended to a table exactly once,
and reading the table picks the match that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.timeparse import request_time
from adlens.operators import ingest
from adlens.operators.campaigns import CLICK, IMPRESSION
from adlens.streaming.jobs import _start

#: How far apart a click and its impression may arrive, and how late a line may be for its own stream.
APART, LATENESS = "24 hours", "1 hour"


def _rows_where(condition: Column, *columns: Column | str) -> Column:
    """``columns`` of the rows that meet ``condition``, chosen where this stands in the plan.

    Spark moves a plain filter down to the scan. There each condition would split the
    line again for every field it names, and clicks and impressions would be read apart.
    """
    return F.inline(F.when(condition, F.array(F.struct(*columns))))


def start_click_attribution(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = True, processing_time: str = "1 minute",
    apart: str = APART, lateness: str = LATENESS,
) -> StreamingQuery:
    """Append clicks and their possible impressions to ``output``; read it with :func:`read_click_attribution`.

    ``lines`` are raw lines with ``line_id`` and ``received_at``. Lines that arrive
    ``lateness`` behind the latest one or earlier may go unmatched. Memory grows with
    the lines of ``apart`` and ``lateness``, not with the age of the stream. Each line
    is read and parsed once; only clicks and impressions are shuffled.
    """
    log = ingest.typed_log(lines, keep=["line_id", "received_at"])
    events = log.select(_rows_where(
        F.expr(f"({CLICK}) OR ({IMPRESSION})"), F.expr(CLICK).alias("clicked"), "line_id", "sessionid", request_time().alias("time"), "received_at",
    )).repartition("line_id")
    chosen = lambda kind: events.select(_rows_where(kind, "line_id", "sessionid", "time", "received_at")).withWatermark("received_at", lateness)
    clicks = chosen(F.col("clicked")).select(
        F.col("line_id").alias("click_line_id"), "sessionid", F.col("time").alias("click_time"), F.col("received_at").alias("clicked_at"))
    shown = chosen(~F.col("clicked")).where("sessionid <> '' AND time IS NOT NULL").select(
        F.col("line_id").alias("impression_line_id"), F.col("sessionid").alias("session"), F.col("time").alias("impression_time"), F.col("received_at").alias("shown_at"))
    near = f"shown_at BETWEEN clicked_at - INTERVAL {apart} AND clicked_at + INTERVAL {apart}"
    matches = clicks.join(shown, F.expr(f"session = sessionid AND {near} AND impression_time <= click_time"))
    columns = ["click_line_id", "sessionid", "click_time"]
    rows = clicks.select(*columns, F.lit(None).cast("long").alias("impression_line_id"), F.lit(None).cast("timestamp").alias("impression_time"))
    every = rows.unionByName(matches.select(*columns, "impression_line_id", "impression_time"))
    writer = every.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


def read_click_attribution(spark: SparkSession, path: str) -> DataFrame:
    """One row per click with the latest impression before it, the least line id among equals, or NULLs."""
    shown = F.when(F.col("impression_time").isNotNull(), F.struct("impression_time", (-F.col("impression_line_id")).alias("order")))
    clicks = spark.read.parquet(path).groupBy("click_line_id", "sessionid", "click_time").agg(F.max(shown).alias("shown"))
    return clicks.select(
        "click_line_id", "sessionid", "click_time", (-F.col("shown.order")).alias("impression_line_id"), F.col("shown.impression_time").alias("impression_time"),
        (F.unix_timestamp("click_time") - F.unix_timestamp("shown.impression_time")).alias("seconds_to_click"),
    )
