"""The nightly run: ingest what arrived, set broken lines aside, correct the regional report.

``folder`` holds five tables, each written by the run of one night:

* ``log``: the typed log, by ``run_day``
* ``quarantine``: lines with too few fields, by ``run_day``
* ``parts``: what each run adds to the metrics of a request day and region
* ``report``: the current totals, one row per request day and region
* ``changes``: the totals that each run corrected, as they stood after it

Late lines change request days long past. Only those days are read from ``parts``
and written to ``report``. A run that is repeated, after a failure or with lines
delivered anew, replaces what it wrote, so nothing counts twice.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.metrics import COUNT_METRICS, METRICS
from adlens.functions.timeparse import request_day
from adlens.operators.kpis import kpis
from adlens.plans.jobs import ingest_lines
from adlens.schema import GEO, log_schema

KEYS = ["request_day", *GEO]
TOTALS = ", ".join(["provincename string", "cityname string", *(f"{m} {'bigint' if m in COUNT_METRICS else 'double'}" for m in METRICS)])


def received_on(lines: DataFrame, day: datetime.date) -> DataFrame:
    """Lines that arrived on a date in UTC."""
    start = datetime.datetime.combine(day, datetime.time(), datetime.timezone.utc)
    return lines.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + datetime.timedelta(days=1))))


def arrival_days(lines: DataFrame) -> list[datetime.date]:
    """The dates in UTC on which lines arrived, in order."""
    day = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    return sorted(r.day for r in lines.select(day.alias("day")).distinct().collect())


def run_night(lines: DataFrame, run_day: datetime.date, folder: str) -> None:
    """Take in the lines that arrived on ``run_day`` and correct the report of every request day they touch."""
    spark, night = lines.sparkSession, f"run_day={run_day}"
    ingest_lines(received_on(lines, run_day), f"{folder}/log/{night}", mode="overwrite", quarantine=f"{folder}/quarantine/{night}")
    log = spark.read.schema(log_schema()).parquet(f"{folder}/log/{night}")
    added = kpis(log.withColumn("request_day", request_day()), KEYS)
    added.write.mode("overwrite").partitionBy("request_day").parquet(f"{folder}/parts/{night}")

    parts = spark.read.schema(f"{TOTALS}, run_day date, request_day date").parquet(f"{folder}/parts")
    # At most one entry for each day of the log; the filter prunes folders.
    touched = [r.request_day for r in parts.where(F.col("run_day") == F.lit(run_day)).select("request_day").distinct().collect()]
    of_days = F.col("request_day").isin([d for d in touched if d]) | (F.col("request_day").isNull() & F.lit(None in touched))
    sums = [F.sum(m).alias(m) for m in METRICS]
    affected = parts.where(of_days)
    (
        affected.groupBy(*KEYS).agg(*sums).hint("rebalance", "request_day")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("request_day").parquet(f"{folder}/report")
    )
    so_far = affected.where(F.col("run_day") <= F.lit(run_day)).groupBy(*KEYS).agg(*sums, F.max("run_day").alias("latest"))
    so_far.where(F.col("latest") == F.lit(run_day)).drop("latest").write.mode("overwrite").parquet(f"{folder}/changes/{night}")


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """The current totals per request day and region."""
    return spark.read.schema(f"{TOTALS}, request_day date").parquet(f"{folder}/report").select(*KEYS, *METRICS)


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each run corrected: the totals of every key it brought lines for, as they stood after it."""
    return spark.read.schema(f"request_day date, {TOTALS}, run_day date").parquet(f"{folder}/changes").select("run_day", *KEYS, *METRICS)
