"""Learned reports checked on held-out data and made-up traffic, and the sampled estimates."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.functions.metrics import COUNT_METRICS
from adlens.operators import kpis, models, sampling
from adlens.plans import tables
from tests.conftest import data_dir


def test_every_impression_is_scored_and_sessions_stay_on_one_side(spark):
    log = tables.typed(spark, data_dir("sf0.01"))
    scored = models.click_propensity(log)
    assert scored.count() == log.where("requestmode = 2 AND iseffective = 1").count()
    assert scored.groupBy("sessionid").agg(F.countDistinct("split").alias("n")).where("n > 1").count() == 0


def test_click_model_learns_which_app_is_clicked(spark):
    """Made-up sessions: one app is clicked in 3 of 5 impressions, the others in 1 of 20."""
    chance = F.when(F.col("id") % 4 == 0, 60).otherwise(5)
    sessions = spark.range(4000).select(
        "id", F.concat(F.lit("s"), "id").alias("sessionid"), F.concat(F.lit("A"), F.col("id") % 4).alias("appid"),
        (F.pmod(F.xxhash64("id"), F.lit(100)) < chance).alias("clicked"),
    )
    shown = sessions.select("sessionid", "appid", F.lit(2).alias("requestmode"), F.lit("2026-12-01 10:00:00").alias("requestdate"))
    clicks = sessions.where("clicked").select("sessionid", "appid", F.lit(3).alias("requestmode"), F.lit("2026-12-01 10:00:05").alias("requestdate"))
    log = tables.typed(spark, data_dir("sf0.001")).where("false").unionByName(
        shown.unionByName(clicks).withColumn("iseffective", F.lit(1)), allowMissingColumns=True
    ).na.fill(0).na.fill("")
    metrics = models.click_metrics(models.click_propensity(log))
    assert metrics["auc"] > 0.75 and metrics["log_loss"] < 0.9 * metrics["base_log_loss"]


def test_segments_cover_every_device_once(spark):
    log = tables.typed(spark, data_dir("sf0.01"))
    seg = models.device_segments(log, k=4)
    devices = log.select(models.device_id().alias("d")).where("d IS NOT NULL").distinct().count()
    assert seg.count() == devices == seg.select("device_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_segments_tell_regions_and_tags_apart(spark):
    """Made-up devices of two habits: where they are, and which slots and apps they use."""
    i = F.col("id")
    habit = (i % 40 < 20).cast("int")
    log = spark.range(800).select(
        F.concat(F.lit("d"), i % 40).alias("imei"), *(F.lit("").alias(c) for c in ("mac", "idfa", "openudid", "androidid")),
        (habit * 3 + 1).alias("adspacetype"), F.concat(F.lit("A"), habit).alias("appid"), F.concat(F.lit("P"), habit).alias("provincename"),
    )
    found = models.device_segments(log, k=2)
    assert found.select("segment", "main_province").distinct().count() == 2 == found.select("segment").distinct().count()


def test_devices_that_keep_their_address_are_flagged_and_busy_ones_are_not(spark):
    log = tables.typed(spark, data_dir("odd"))

    def device(name, records, addresses):
        """A made-up device with its records spread over a week."""
        i = F.col("id")
        return spark.range(records).select(
            F.lit(name).alias("imei"),
            F.format_string("2026-12-0%d %02d:%02d:00", (i % 7 + 1).cast("int"), (i % 24).cast("int"),
                            (i % 60).cast("int")).alias("requestdate"),
            F.lit("A1").alias("appid"), F.lit("P1").alias("provincename"),
            F.format_string("10.0.%d.%d", (i % addresses / 250).cast("int"), (i % addresses % 250).cast("int")).alias("ip"),
        )

    full = log
    for part in (device("quiet-sender", 15, 1), device("loud-sender", 300, 3), device("busy-phone", 400, 390)):
        full = full.unionByName(part, allowMissingColumns=True)
    flags = models.bot_devices(full)
    flagged = {r.device_id for r in flags.where("is_bot").collect()}
    assert {"quiet-sender", "loud-sender"} <= flagged and "busy-phone" not in flagged
    assert len(flagged) <= 0.05 * flags.count()
    assert models.bot_devices(log.where("false")).count() == 0


def test_every_region_is_estimated_with_an_honest_interval(spark):
    log = tables.typed(spark, data_dir("sf0.1"))
    est = sampling.sampled_kpis(log, fraction=0.1)
    exact = kpis.kpis(log)
    regions = ["provincename", "cityname"]
    assert est.select(*regions).distinct().exceptAll(exact.select(*regions)).count() == 0
    assert exact.select(*regions).exceptAll(est.select(*regions).distinct()).count() == 0
    clicks = est.where("metric = 'clicks'").join(exact.select(*regions, "clicks"), regions)
    total = clicks.count()
    assert clicks.where("clicks BETWEEN ci_low AND ci_high").count() >= 0.85 * total


def test_sampled_estimates_cover_exact_values(spark):
    log = tables.typed(spark, data_dir("sf0.1"))
    est = sampling.sampled_kpis(log, fraction=0.3)
    exact = kpis.kpis(log)
    long_exact = exact.selectExpr(
        "provincename", "cityname",
        "stack(9, " + ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in COUNT_METRICS) + ") AS (metric, exact)")
    joined = est.join(long_exact, ["provincename", "cityname", "metric"], "inner").where("exact >= 30")
    total = joined.count()
    inside = joined.where("exact BETWEEN ci_low AND ci_high").count()
    assert total > 50
    assert inside / total >= 0.85
