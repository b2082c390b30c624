"""Approximate statistics with stated error bounds.

Each estimator is a mergeable sketch that Spark combines per task before the
shuffle (Apache DataSketches HLL for distinct counts, Greenwald-Khanna style
summaries for quantiles), so memory per group is bounded however many
records it holds.

Distinct counts use the DataSketches HLL sketch rather than HyperLogLog++:
it keeps exact hash coupons while a group is small, so small groups come out
exact, and with 2^14 registers the relative standard error of large groups is
about 0.8%, keeping every group well within a 5% bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.devices import device_id
from adlens.functions.metrics import win_record
from adlens.functions.timeparse import request_day
from adlens.schema import GEO

# log2 of the HLL register count: 14 gives about 0.8% relative standard error.
HLL_LG_K = 14
# Quantile summary accuracy; the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(column, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-NULL values; 0 for none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0)).cast("bigint")


def approx_devices(log: DataFrame, by: list[str] | None = None, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact records and estimated distinct devices per group."""
    keys = GEO if by is None else by
    return log.withColumn("_device", device_id()).groupBy(*keys).agg(
        F.count("*").alias("rows"),
        distinct_estimate(F.col("_device"), lg_k).alias("devices_estimate"),
    )


def approx_devices_per_app_day(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    with_ids = log.withColumn("_device", device_id()).where(F.col("_device").isNotNull())
    return with_ids.groupBy("appid", request_day().alias("request_day")).agg(
        F.count("*").alias("rows"),
        distinct_estimate(F.col("_device"), lg_k).alias("devices_estimate"),
    )


def winprice_quantiles(log: DataFrame, by: str = "provincename",
                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile win price per group over won records."""
    won = log.where(win_record() & F.col("winprice").isNotNull())
    q = F.percentile_approx("winprice", [0.5, 0.9, 0.99], accuracy)
    return won.groupBy(by).agg(F.count("*").alias("won_rows"), q.alias("_q")).select(
        by, "won_rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def heavy_hitters(log: DataFrame, column: str = "appid", min_share: float = 0.01) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of all records.

    Counts are exact: per-value partial counts are merged in the shuffle, which
    costs one row per distinct value and task. The total comes from a scalar
    subquery, not from the driver.
    """
    total = log.agg(F.count("*").alias("n")).scalar()
    counts = log.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows_estimate"))
    return (
        counts.withColumn("share", F.col("rows_estimate") / total)
        .where(F.col("share") >= min_share)
    )


def winprice_summary(log: DataFrame, by: str = "adspacetype") -> DataFrame:
    """Count, min, max, mean and total win price per group over won records."""
    won = log.where(win_record() & F.col("winprice").isNotNull())
    return won.groupBy(by).agg(
        F.count("*").alias("won_rows"),
        F.min("winprice").alias("min_winprice"),
        F.max("winprice").alias("max_winprice"),
        F.avg("winprice").alias("avg_winprice"),
        F.sum("winprice").alias("sum_winprice"),
    )
