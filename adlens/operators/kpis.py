"""Ad-funnel metrics grouped by any keys.

All eleven metrics come out of one aggregation: Spark computes partial sums
per task before the shuffle, so the shuffle carries one row per key and task
no matter how skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.metrics import COUNT_METRICS, METRICS, metric_aggregates, metric_flags
from adlens.functions.timeparse import request_day, request_hour
from adlens.schema import GEO


def kpis(log: DataFrame, by: list[str] | None = None, dialect: str = "standard") -> DataFrame:
    """The eleven metrics per group of ``by`` (province and city by default)."""
    keys = GEO if by is None else by
    return log.groupBy(*keys).agg(*metric_aggregates(dialect))


def request_funnel(log: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Raw and valid requests per group, standard dialect; groups without requests show zeros."""
    keys = GEO if by is None else by
    return log.groupBy(*keys).agg(*metric_aggregates("standard", ["raw_requests", "valid_requests"]))


def hourly_kpis(log: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Standard metrics per group and request hour."""
    keys = GEO if by is None else by
    return kpis(log.withColumn("request_hour", request_hour()), [*keys, "request_hour"])


def daily_kpis(log: DataFrame) -> DataFrame:
    """Standard metrics per request day."""
    return kpis(log.withColumn("request_day", request_day()), ["request_day"])


def with_metric_flags(log: DataFrame, dialect: str = "standard", metrics: list[str] | None = None) -> DataFrame:
    """Append per-record metric columns: 0/1 flags for counts, amounts for money."""
    return log.withColumns(metric_flags(dialect, metrics))


def with_request_flags(log: DataFrame, dialect: str = "cascade") -> DataFrame:
    return with_metric_flags(log, dialect, ["raw_requests", "valid_requests", "ad_requests"])


def with_bid_flags(log: DataFrame, dialect: str = "cascade") -> DataFrame:
    return with_metric_flags(log, dialect, ["bids", "wins"])


def with_ad_flags(log: DataFrame, dialect: str = "cascade") -> DataFrame:
    return with_metric_flags(log, dialect, ["impressions", "clicks"])


def with_media_flags(log: DataFrame, dialect: str = "cascade") -> DataFrame:
    return with_metric_flags(log, dialect, ["media_impressions", "media_clicks"])


def with_spend(log: DataFrame) -> DataFrame:
    return with_metric_flags(log, "standard", ["spend", "cost"])


def kpi_rates(log: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Click, win and valid-request rates per group; NULL where a denominator is 0."""
    keys = GEO if by is None else by
    base = log.groupBy(*keys).agg(
        *metric_aggregates("standard", ["impressions", "clicks", "bids", "wins", "raw_requests", "valid_requests"])
    )

    def ratio(num: str, den: str):
        return F.when(F.col(den) != 0, F.col(num) / F.col(den))

    return base.select(
        *keys, "impressions", "clicks", "bids", "wins", "raw_requests", "valid_requests",
        ratio("clicks", "impressions").alias("click_rate"),
        ratio("wins", "bids").alias("win_rate"),
        ratio("valid_requests", "raw_requests").alias("valid_rate"),
    )


def dialect_reconciliation(log: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Standard and cascade values side by side, one row per group and metric.

    Both dialects are computed in the same aggregation, then unpivoted.
    """
    keys = GEO if by is None else by
    std = [a for a in metric_aggregates("standard")]
    cas = [
        agg.alias(f"c_{name}")
        for agg, name in zip(metric_aggregates("cascade"), METRICS)
    ]
    wide = log.groupBy(*keys).agg(*std, *cas)
    stack = ", ".join(f"'{m}', CAST({m} AS DOUBLE), CAST(c_{m} AS DOUBLE)" for m in METRICS)
    return wide.selectExpr(
        *[f"`{k}`" for k in keys],
        f"stack({len(METRICS)}, {stack}) AS (metric, standard_value, cascade_value)",
    ).withColumn("difference", F.col("standard_value") - F.col("cascade_value"))


__all__ = [
    "COUNT_METRICS", "METRICS", "kpis", "request_funnel", "hourly_kpis", "daily_kpis",
    "with_metric_flags", "with_request_flags", "with_bid_flags", "with_ad_flags",
    "with_media_flags", "with_spend", "kpi_rates", "dialect_reconciliation",
]
