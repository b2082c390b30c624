"""Estimating regional metrics from a random sample of the log.

Each record is kept independently with probability ``fraction`` (Bernoulli
sampling with a fixed seed). A metric total is estimated as the sample total
divided by the fraction (Horvitz-Thompson), with variance estimated as
``(1 - fraction) / fraction**2`` times the sample sum of squares. The 95%
interval is the estimate plus or minus 1.96 standard errors.

A sample without a hit says little about a rare metric, so its interval isn't
closed at zero: a count reaches up to the number of hits that would be missed
in one sample of twenty, and an amount has no upper end.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.metrics import COUNT_METRICS, METRICS, metric_flags
from adlens.schema import GEO

Z95 = 1.959963984540054


def sampled_kpis(log: DataFrame, fraction: float = 0.1, by: list[str] | None = None, seed: int = 17) -> DataFrame:
    """Estimated standard metrics per group with standard errors and 95% intervals, one row per metric.

    Every group of the log has its rows, also one without a sampled record: the
    keys are read from all records, the metrics from the sample.
    """
    keys = GEO if by is None else by
    flagged = log.withColumns(metric_flags("standard")).withColumn("_sampled", F.rand(seed) < fraction)
    inside = lambda value: F.coalesce(F.sum(F.when(F.col("_sampled"), value)), F.lit(0))
    sums = [inside(F.col(m)).alias(f"s_{m}") for m in METRICS]
    squares = [inside(F.col(m) * F.col(m)).alias(f"q_{m}") for m in METRICS]
    per_group = flagged.groupBy(*keys).agg(F.count_if("_sampled").alias("sample_rows"), *sums, *squares)
    stack = ", ".join(f"'{m}', CAST(s_{m} AS DOUBLE), CAST(q_{m} AS DOUBLE)" for m in METRICS)
    long = per_group.selectExpr(
        *[f"`{k}`" for k in keys], "sample_rows",
        f"stack({len(METRICS)}, {stack}) AS (metric, sample_total, sample_squares)",
    )
    estimate = F.col("sample_total") / fraction
    std_error = F.sqrt(F.col("sample_squares") * (1 - fraction) / (fraction * fraction))
    unseen = math.log(0.05) / math.log(1 - fraction) if fraction < 1 else 0.0
    high = F.when(F.col("sample_squares") > 0, estimate + Z95 * std_error).when(
        F.col("metric").isin(COUNT_METRICS), F.lit(unseen)
    )
    return long.select(
        *keys, "metric", "sample_rows",
        estimate.alias("estimate"), std_error.alias("std_error"),
        (estimate - Z95 * std_error).alias("ci_low"), high.alias("ci_high"),
        F.lit(fraction).alias("fraction"),
    )
