"""Reports for running ad campaigns: reach, spend over time, keywords, audiences and click attribution."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.devices import slot_tag
from adlens.functions.timeparse import request_day, request_hour, request_time
from adlens.operators.devices import identified_devices, with_device_id
from adlens.session import checkpoint_dir

HAS_ORDER = "adorderid <> 0"
IMPRESSION, CLICK = "requestmode = 2 AND iseffective = 1", "requestmode = 3 AND iseffective = 1"


def reach_and_frequency(log: DataFrame) -> DataFrame:
    """How many devices saw an order's ads once, twice and so on, and how many saw them at all."""
    shown = identified_devices(with_device_id(log.where(IMPRESSION).where(HAS_ORDER)))
    per_device = shown.groupBy("adorderid", "device_id").agg(F.count("*").alias("frequency"))
    return (
        per_device.groupBy("adorderid", "frequency").agg(F.count("*").alias("devices"))
        .withColumn("reach", F.sum("devices").over(Window.partitionBy("adorderid")))
    )


def spend_pacing(log: DataFrame) -> DataFrame:
    """Wins and spend per order and hour, with the order's total up to that hour."""
    won = log.where("iseffective = 1 AND isbilling = 1 AND iswin = 1").where(HAS_ORDER)
    hourly = (
        won.withColumn("request_hour", request_hour()).where("request_hour IS NOT NULL").groupBy("adorderid", "request_hour")
        .agg(F.count("*").alias("wins"), F.sum(F.coalesce("winprice", F.lit(0.0)) / 1000).alias("spend"))
    )
    return hourly.withColumn("running_spend", F.sum("spend").over(Window.partitionBy("adorderid").orderBy("request_hour")))


def keyword_performance(log: DataFrame) -> DataFrame:
    """Impressions, clicks and click rate per keyword; a record counts once under each of its keywords."""
    keywords = F.array_distinct(F.array_remove(F.split("keywords", "[|]"), ""))
    return (
        log.select(F.explode(keywords).alias("keyword"), "requestmode", "iseffective").groupBy("keyword")
        .agg(F.count_if(F.expr(IMPRESSION)).alias("impressions"), F.count_if(F.expr(CLICK)).alias("clicks"))
        .withColumn("click_rate", F.try_divide("clicks", "impressions"))
    )


def device_retention(log: DataFrame) -> DataFrame:
    """Of the devices first seen on a day, how many were seen again so many days later.

    A device is reduced to its set of days, which the calendar bounds, so busy devices cost no more than others.
    """
    seen = identified_devices(with_device_id(log)).withColumn("day", request_day()).where("day IS NOT NULL")
    days = seen.groupBy("device_id").agg(F.collect_set("day").alias("days")).withColumn("cohort_day", F.array_min("days"))
    cohorts = (
        days.select("cohort_day", F.explode("days").alias("day"))
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(F.count("*").alias("active_devices"))
    )
    # Every device is active on its first day, so that row holds the size of the cohort.
    size = F.max(F.when(F.col("days_after") == 0, F.col("active_devices"))).over(Window.partitionBy("cohort_day"))
    return cohorts.select(
        "cohort_day", "days_after", size.alias("cohort_devices"), "active_devices", (F.col("active_devices") / size).alias("retention")
    )


def tag_changes(log: DataFrame, earlier: datetime.date | None = None, later: datetime.date | None = None) -> DataFrame:
    """Ad-slot tags whose record count for a device differs between two days, by default the log's last two.

    A log with fewer than two days gives no rows.
    """
    dated = log.withColumn("day", request_day())
    if earlier is None or later is None:
        last = dated.where("day IS NOT NULL").select("day").distinct().orderBy(F.desc("day")).limit(2).collect()
        later, earlier = (r.day for r in last) if len(last) == 2 else (None, None)
    days = {"earlier": F.lit(earlier).cast("date"), "later": F.lit(later).cast("date")}
    tagged = identified_devices(with_device_id(dated)).withColumn("tag", slot_tag())
    counts = (
        tagged.where(F.col("day").isin(*days.values())).where("tag IS NOT NULL").groupBy("device_id", "tag")
        .agg(*(F.count_if(F.col("day") == day).alias(f"{name}_cnt") for name, day in days.items()))
    )
    return counts.where("earlier_cnt <> later_cnt").select(
        "device_id", "tag", *(day.alias(f"{name}_day") for name, day in days.items()), "earlier_cnt", "later_cnt",
        (F.col("later_cnt") - F.col("earlier_cnt")).alias("change"),
    )


def click_attribution(log: DataFrame) -> DataFrame:
    """Each effective click with the latest impression of its session that is not after it.

    ``log`` carries ``line_id``. Of impressions at the same time the one with the
    least line id is taken. Clicks without a session or a valid time match nothing.
    """
    events = log.where("iseffective = 1 AND requestmode IN (2, 3)").select(
        "line_id", "sessionid", "requestmode", request_time().alias("time")
    )
    matchable = "sessionid <> '' AND time IS NOT NULL"
    shown = F.when(F.col("requestmode") == 2, F.struct("time", (-F.col("line_id")).alias("order")))
    # Rows with equal times are peers, so an impression in the same second counts.
    latest = F.max(shown).over(Window.partitionBy("sessionid").orderBy("time"))
    matched = events.where(matchable).withColumn("shown", latest).where("requestmode = 3")
    alone = events.where(f"requestmode = 3 AND NOT coalesce({matchable}, false)")
    return matched.unionByName(alone, allowMissingColumns=True).select(
        F.col("line_id").alias("click_line_id"), "sessionid", F.col("time").alias("click_time"),
        (-F.col("shown.order")).alias("impression_line_id"), F.col("shown.time").alias("impression_time"),
        (F.unix_timestamp("time") - F.unix_timestamp("shown.time")).alias("seconds_to_click"),
    )


#: Report levels by the grouping id of (advertiser, order, creative).
LEVELS = {7: "total", 3: "advertiser", 1: "order", 0: "creative"}


def campaign_totals(log: DataFrame) -> DataFrame:
    """Impressions, clicks, spend and reach per creative, order, advertiser and overall, from one scan.

    Records are first added up per creative and device, so the subtotals are formed
    from far fewer rows. ``level`` tells a subtotal's NULL from a key that is NULL.
    """
    keys = ["advertisersid", "adorderid", "adcreativeid"]
    won = F.expr("coalesce(iseffective = 1 AND isbilling = 1 AND iswin = 1, false)")
    per_device = with_device_id(log).groupBy(*keys, "device_id").agg(
        F.count_if(F.expr(IMPRESSION)).alias("impressions"), F.count_if(F.expr(CLICK)).alias("clicks"),
        F.sum(F.when(won, F.coalesce("winprice", F.lit(0.0)) / 1000).otherwise(0.0)).alias("spend"),
    )
    totals = per_device.rollup(*keys).agg(
        F.grouping_id().alias("id"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"),
        F.count_distinct(F.when(F.col("impressions") > 0, F.col("device_id"))).alias("reach"),
    )
    level = F.coalesce(*(F.when(F.col("id") == n, name) for n, name in LEVELS.items()))
    return totals.select(level.alias("level"), *keys, "impressions", "clicks", "spend", "reach")


#: Wins that the rhythm of all orders counts for in an order's own rhythm.
RHYTHM_WINS = 48.0


def _hourly_spend(log: DataFrame) -> DataFrame:
    """``adorderid, request_hour, hour, day, spend, wins, squares`` for every hour between an order's first and last one."""
    won = log.where("iseffective = 1 AND isbilling = 1 AND iswin = 1").where(HAS_ORDER).where("winprice > 0")
    price = F.col("winprice") / 1000
    spent = won.select("adorderid", request_hour().alias("request_hour"), price.alias("price")).where("request_hour IS NOT NULL")
    hours = spent.groupBy("adorderid", "request_hour").agg(
        F.sum("price").alias("spend"), F.count("*").alias("wins"), F.sum(F.col("price") * F.col("price")).alias("squares"))
    span = hours.groupBy("adorderid").agg(F.min("request_hour").alias("first"), F.max("request_hour").alias("last"))
    grid = span.select("adorderid", F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("request_hour"))
    filled = grid.join(hours, ["adorderid", "request_hour"], "left").na.fill(0, ["spend", "wins", "squares"])
    return filled.withColumns({"hour": F.hour("request_hour"), "day": F.to_date("request_hour")})


def spend_anomalies(log: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Hours in which an order spent far more or less than its usual daily rhythm.

    ``expected`` is the median spend of the order's other days, times the share of a
    day's wins that this hour has on those days. Orders with few wins lean on the
    rhythm of all orders. ``deviation`` counts spreads from it: wins arrive at
    random, so the spread follows from what is expected and from the usual price of
    a win, and is never less than one win. Hours beyond ``threshold`` are returned.
    Orders seen on one day only have no usual day and are left out.
    """
    checkpoint_dir(log.sparkSession)
    hourly = _hourly_spend(log).checkpoint(eager=True)
    rhythm = hourly.groupBy("hour").agg(F.sum("wins").alias("all_hour")).withColumn("all_share", F.col("all_hour") / F.sum("all_hour").over(Window.partitionBy()))
    by_hour = hourly.groupBy("adorderid", "hour").agg(F.sum("wins").alias("hour_wins"))
    days = hourly.groupBy("adorderid", "day").agg(F.sum("spend").alias("day_spend"), F.sum("wins").alias("day_wins"), F.sum("squares").alias("squares"))
    # One entry for each day of the log at most.
    orders = days.groupBy("adorderid").agg(
        F.collect_list(F.struct("day", "day_spend")).alias("days"), F.sum("day_wins").alias("order_wins"),
        (F.sum("squares") / F.sum("day_spend")).alias("win_price"),
    )
    joined = hourly.drop("squares").join(by_hour, ["adorderid", "hour"]).join(days.drop("squares"), ["adorderid", "day"]).join(orders, "adorderid")
    others = F.array_sort(F.transform(F.filter("days", lambda d: d["day"] != F.col("day")), lambda d: d["day_spend"]))
    middle = lambda shift: F.get(others, F.floor((F.size(others) - shift) / 2).cast("int"))
    share = (F.col("hour_wins") - F.col("wins") + RHYTHM_WINS * F.col("all_share")) / (F.col("order_wins") - F.col("day_wins") + RHYTHM_WINS)
    judged = joined.join(F.broadcast(rhythm), "hour").withColumn("expected", (middle(1) + middle(0)) / 2 * share)
    spread = F.sqrt(F.col("expected") * F.col("win_price") + F.col("win_price") * F.col("win_price"))
    return judged.select(
        "adorderid", "request_hour", "spend", "expected", ((F.col("spend") - F.col("expected")) / spread).alias("deviation")
    ).where(F.abs("deviation") > threshold)
