"""Forecasts of the requests that apps will send, for selling ad space ahead."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.timeparse import request_time
from adlens.session import checkpoint_dir

#: Days after which a day counts half.
HALF_LIFE = 14.0
#: How much more a day counts that falls on the weekday of the forecast.
SAME_WEEKDAY = 3.0
#: Requests that the hours of all provinces together count for in a province's own daily rhythm.
RHYTHM_REQUESTS = 200.0


def request_forecast(log: DataFrame) -> DataFrame:
    """Expected valid requests per province and hour, for the log's last day and the day after it.

    A forecast uses earlier days only, so the last day tests the method: ``actual``
    holds what it brought. A province's requests a day are the mean of its earlier
    days, recent ones and those of the same weekday counting more. They are spread
    over the day by the province's own rhythm, which leans on that of all provinces
    where requests are few. Provinces first seen on the last day are left out, and
    records without a valid time are not counted.
    """
    checkpoint_dir(log.sparkSession)
    valid = log.where("requestmode = 1 AND processnode >= 2").select("provincename", request_time().alias("time"))
    hourly = (
        valid.where("time IS NOT NULL").groupBy(F.to_date("time").alias("day"), "provincename", F.hour("time").alias("hour"))
        .agg(F.count("*").alias("n")).checkpoint(eager=True)
    )
    last = hourly.agg(F.max("day")).first()[0]
    ahead = [F.lit(last and last + datetime.timedelta(days=d)).cast("date") for d in (0, 1)]
    each = F.explode(F.array(*ahead)).alias("forecast_day")
    age = F.datediff("forecast_day", "day")
    alike = F.when(age % 7 == 0, SAME_WEEKDAY).otherwise(1.0)
    weight = F.when(age > 0, alike * F.pow(F.lit(0.5), age / HALF_LIFE)).otherwise(0.0)

    # Two rows, one for each day that is forecast.
    days = hourly.select("day").distinct().select("day", each).groupBy("forecast_day").agg(F.sum(weight).alias("days"))
    seen = hourly.select("*", each).where(age >= 0).select(
        "forecast_day", "provincename", "hour", (F.col("n") * weight).alias("past"), F.when(age == 0, F.col("n")).alias("actual"), F.lit(False).alias("listed")
    )
    known = hourly.where(F.col("day") < ahead[0]).select("provincename").distinct()
    grid = known.select("provincename", each).select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), F.lit(True).alias("listed"))
    cells = seen.unionByName(grid, allowMissingColumns=True).groupBy("forecast_day", "provincename", "hour").agg(
        F.coalesce(F.sum("past"), F.lit(0.0)).alias("past"), F.coalesce(F.sum("actual"), F.lit(0)).alias("actual"), F.max("listed").alias("listed")
    )
    within = lambda *keys: F.sum("past").over(Window.partitionBy("forecast_day", *keys))
    rhythm = (F.col("past") + RHYTHM_REQUESTS * within("hour") / within()) / (within("provincename") + RHYTHM_REQUESTS)
    spread = cells.withColumn("expected", within("provincename") * rhythm).where("listed")
    return spread.join(F.broadcast(days), "forecast_day").select(
        "forecast_day", "provincename", "hour", (F.col("expected") / F.col("days")).alias("forecast"),
        F.when(F.col("forecast_day") == ahead[0], F.col("actual")).alias("actual"),
    )
