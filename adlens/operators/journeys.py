"""Device journeys: what ad-slot types contribute to clicks, and the paths that many devices take."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.timeparse import request_time
from adlens.operators.devices import identified_devices, with_device_id
from adlens.session import checkpoint_dir

#: Ends of a step besides slot types.
START, CLICK, NONE = "start", "click", "none"
#: Most slot types that the transition graph is solved for.
MAX_TYPES = 2000


def journey_steps(log: DataFrame) -> DataFrame:
    """``origin, target, steps``: how often journeys step from one place to another.

    A journey starts with a device's first impression, or the first one after a
    click, and ends with the next click or with the device's last impression. Times
    are read exactly; at the same time impressions come before clicks.
    """
    events = identified_devices(with_device_id(log.where("iseffective = 1 AND (requestmode = 3 OR requestmode = 2 AND adspacetype IS NOT NULL)")))
    timed = events.select("device_id", "requestmode", request_time().alias("time"), F.when(F.col("requestmode") == 2, F.col("adspacetype")).alias("type"))
    order = Window.partitionBy("device_id").orderBy("time", "requestmode", "type")
    place = F.when(F.col("requestmode") == 3, CLICK).otherwise(F.col("type").cast("string"))
    around = timed.where("time IS NOT NULL").withColumn("place", place).withColumns({
        "before": F.lag("place").over(order), "after": F.coalesce(F.lead("place").over(order), F.lit(NONE)),
    })
    shown = around.where(F.col("requestmode") == 2)
    first = F.coalesce(F.col("before") == CLICK, F.lit(True))
    onward = F.array(F.struct(F.col("place").alias("origin"), F.col("after").alias("target")))
    entry = F.array(F.struct(F.lit(START).alias("origin"), F.col("place").alias("target")))
    steps = shown.select(F.inline(F.when(first, F.concat(entry, onward)).otherwise(onward)))
    return steps.groupBy("origin", "target").agg(F.count("*").alias("steps"))


def removal_effects(steps: list[tuple[str, str, int]]) -> dict[str, float | None]:
    """For each slot type, the share of clicks lost if every step into it led nowhere; None without clicks."""
    types = sorted({origin for origin, _, _ in steps} - {START})
    at = {name: i for i, name in enumerate([START, *types])}
    moves, clicks, total = np.zeros((len(at), len(at))), np.zeros(len(at)), np.zeros(len(at))
    for origin, target, count in steps:
        total[at[origin]] += count
        if target in at:
            moves[at[origin], at[target]] += count
        elif target == CLICK:
            clicks[at[origin]] += count
    moves, clicks = moves / np.maximum(total, 1)[:, None], clicks / np.maximum(total, 1)

    def chance(kept: np.ndarray) -> float:
        return float(np.linalg.solve(np.eye(len(at)) - moves * kept, clicks)[0])

    whole = chance(np.ones(len(at)))
    without = lambda name: np.arange(len(at)) != at[name]
    return {name: 1 - chance(without(name)) / whole if whole > 0 else None for name in types}


def placement_contribution(log: DataFrame) -> DataFrame:
    """``adspacetype, removal_effect, contribution`` for every slot type in a journey.

    Journeys are a random walk over slot types, whose steps have the chances seen in
    the log. A type's removal effect is the share of clicks that the walk loses
    without it, and its contribution the share of that in the sum over all types.
    Only the table of steps between slot types reaches the driver. A log with more
    than MAX_TYPES types is refused; without clicks both values are NULL.
    """
    steps = [tuple(r) for r in journey_steps(log).limit((MAX_TYPES + 1) ** 2).collect()]
    if len({origin for origin, _, _ in steps}) > MAX_TYPES + 1:
        raise ValueError(f"more than {MAX_TYPES} ad-slot types")
    effects = removal_effects(steps)
    total = sum(e or 0.0 for e in effects.values())
    rows = [(int(name), effect, None if effect is None else effect / total) for name, effect in effects.items()]
    return log.sparkSession.createDataFrame(rows, "adspacetype int, removal_effect double, contribution double")


def device_moments(log: DataFrame) -> DataFrame:
    """``device_id, moments``: a device's impressions and clicks in order of time, those of one second together."""
    events = identified_devices(with_device_id(log.where("iseffective = 1 AND requestmode IN (2, 3) AND adspacetype IS NOT NULL")))
    kind = F.when(F.col("requestmode") == 2, "impression:").otherwise("click:")
    steps = events.select("device_id", request_time().alias("time"), F.concat(kind, F.col("adspacetype").cast("string")).alias("step"))
    moments = steps.where("time IS NOT NULL").groupBy("device_id", "time").agg(F.collect_set("step").alias("steps"))
    ordered = F.sort_array(F.collect_list(F.struct("time", "steps")))
    return moments.groupBy("device_id").agg(F.transform(ordered, lambda m: m["steps"]).alias("moments"))


def frequent_paths(log: DataFrame, min_devices: int = 5, min_share: float = 0.005) -> DataFrame:
    """``path, devices, share``: sequences of two or more steps that many devices go through, other steps in between.

    Steps follow each other at strictly increasing times. ``share`` is taken of all
    devices with a step. Repeated records change nothing. A journey has at most one
    moment a second. If as many devices as ``min_share`` asks for repeat the same
    long journey, every part of it is a path, so raise the share for such a log.
    """
    checkpoint_dir(log.sparkSession)
    journeys = device_moments(log).checkpoint(eager=True)
    longer = journeys.where(F.size("moments") > 1).select("moments")
    total, candidates = journeys.count(), longer.count()
    needed = max(min_devices, math.ceil(min_share * total))
    # Half a device less than needed, so that rounding doesn't ask for one more.
    support = min(1.0, (needed - 0.5) / max(candidates, 1))
    miner = PrefixSpan(minSupport=support, maxPatternLength=2**31 - 1, sequenceCol="moments")
    found = miner.findFrequentSequentialPatterns(longer).where(F.size("sequence") > 1).where(F.col("freq") >= needed)
    return found.where(F.forall("sequence", lambda steps: F.size(steps) == 1)).select(
        F.array_join(F.flatten("sequence"), ">").alias("path"), F.col("freq").alias("devices"), (F.col("freq") / F.lit(max(total, 1))).alias("share")
    )
