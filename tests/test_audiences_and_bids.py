"""Audience, bidding, journey and campaign reports on made-up logs with a known answer."""

from __future__ import annotations

import bz2
import os
import random

import pytest
from pyspark.sql import functions as F

from adlens.operators import audiences, bidding, campaigns, journeys
from adlens.operators.ingest import kpi_extract
from adlens.plans import commands, report_sql, reports, tables
from adlens.sources.logs import read_log_folders
from tests.conftest import assert_same_rows, data_dir, duck, rows

def made_up(spark, events):
    """A log with the given columns; every other one is NULL, the other device ids ''."""
    empty = tables.typed(spark, data_dir("sf0.001")).where("false")
    others = [F.lit("").alias(c) for c in ("mac", "idfa", "openudid", "androidid")]
    return empty.unionByName(events.select("*", *others), allowMissingColumns=True)


@pytest.mark.parametrize("packed", [True, False])
def test_log_files_give_the_fields_of_their_lines(spark, scratch, packed):
    tables_dir = data_dir("odd")
    con, folders = duck(tables_dir), {}
    for source, value in con.sql("SELECT source_file, value FROM adlog_lines ORDER BY line_id").fetchall():
        folders.setdefault(os.path.dirname(source), []).append(value)
    for folder, lines in folders.items():
        os.makedirs(f"{scratch}/{folder}")
        text = "\r\n".join(lines).encode()
        with open(f"{scratch}/{folder}/part.log{'.bz2' if packed else ''}", "wb") as file:
            file.write(bz2.compress(text) if packed else text)
    expected = con.sql(report_sql.LOG_FILES_KPI_EXTRACT_SQL)
    got = commands.kpi_extract_job(spark, f"{scratch}/logs", f"{scratch}/extract")
    assert got.columns == expected.columns
    assert_same_rows(rows(got), expected.fetchall())


def test_a_day_of_log_files_reads_only_its_folder(spark, scratch):
    for day in (1, 2):
        os.makedirs(f"{scratch}/dt=2026-12-0{day}/hour=05")
        with open(f"{scratch}/dt=2026-12-0{day}/hour=05/a.log", "w") as file:
            file.write(",".join(["7"] * 85) + "\nshort\n" + ",".join(["x"] * 90))
    one = kpi_extract(read_log_folders(spark, scratch)).where("file_day = DATE'2026-12-02'")
    assert [(r.file_hour, r.provincename, r.iswin) for r in one.orderBy("provincename").collect()] == [(5, "7", 7), (5, "x", 0)]
    assert "PartitionFilters: [isnotnull(dt" in one._jdf.queryExecution().toString()


def test_slot_tags_of_audience_profiles_agree_with_tag_profiles(spark):
    log = tables.typed(spark, data_dir("odd"))
    slots = {(r.device_id, r.tag): r.cnt for r in audiences.audience_profile(log).where("tag_type = 'slot'").collect()}
    profiles = reports.device_tag_profiles(spark, data_dir("odd")).collect()
    assert slots == {(r.device_id, tag): cnt for r in profiles for tag, cnt in r.tags.items()}


def test_audience_profiles_name_tag_types_after_the_shuffle(spark):
    """Made-up records: one twice, one with a repeated keyword, and some without tags or a device."""
    events = [("d", 5, "A", "x|y|x"), ("d", 5, "A", "x|y|x"), ("d", 12, "a", "|x "), ("e", None, "", None), ("f", -1, None, ""), ("", 5, "A", "x"), (None, 5, "A", "x")]
    profile = audiences.audience_profile(made_up(spark, spark.createDataFrame(events, "imei string, adspacetype int, appid string, keywords string")))
    assert sorted(rows(profile)) == [
        ("d", "appid", "A", 2), ("d", "appid", "a", 1), ("d", "keyword", "x", 2), ("d", "keyword", "x ", 1), ("d", "keyword", "y", 2),
        ("d", "slot", "LC05", 2), ("d", "slot", "LC12", 1), ("f", "slot", "LC0-1", 1),
    ]
    shuffles = [step for step in profile._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in step]
    assert shuffles and not any("tag_type" in step for step in shuffles)


def test_lookalikes_beat_a_popularity_ranking(spark):
    """Made-up devices: those with odd numbers use other apps, and some of them click the advertiser's ads."""
    device, odd = F.col("id") % 1500, F.col("id") % 2
    traffic = spark.range(1500 * 12).select(
        F.concat(F.lit("d"), device).alias("imei"), F.lit(1).alias("requestmode"), F.lit(1).alias("iseffective"), F.lit(5).alias("advertisersid"),
        F.concat(F.lit("A"), odd * 3 + F.pmod(F.xxhash64("id"), F.lit(5))).alias("appid"),
    ).where(F.pmod(F.hash("imei"), F.lit(11)) * 1500 <= F.col("id"))
    clicks = spark.range(1, 1500, 10).select(
        F.concat(F.lit("d"), "id").alias("imei"), F.lit(3).alias("requestmode"), F.lit(1).alias("iseffective"), F.lit(9).alias("advertisersid"), F.lit("A1").alias("appid"))
    log = made_up(spark, traffic.unionByName(clicks))
    found = audiences.lookalikes(log)
    member = F.substring("device_id", 2, 9).cast("int") % 2
    others = found.where("NOT clicked")
    assert {r.advertisersid for r in found.select("advertisersid").distinct().collect()} == {9}
    popular = log.groupBy(F.col("imei").alias("device_id")).count().join(others, "device_id").orderBy(F.desc("count"), "device_id").limit(130)
    best = others.where("top_percent <= 10")
    assert 100 <= best.count() <= 170
    assert best.agg(F.avg(member)).first()[0] > 0.95 > 0.7 > popular.agg(F.avg(member)).first()[0]
    assert audiences.lookalikes(log.where("false")).count() == audiences.lookalikes(log, advertiser=1).count() == 0


def test_win_chances_follow_a_planted_effect_and_are_calibrated(spark):
    """Made-up bids that win more often at higher prices, and everywhere more often in one province."""
    draw = lambda n: F.pmod(F.xxhash64("id", F.lit(n)), F.lit(10_000)) / 10_000
    price, easy = 1 + 9 * draw(1), F.col("id") % 3 == 0
    bids = spark.range(12_000).select(
        F.concat(F.lit("s"), "id").alias("sessionid"), F.lit(1).alias("isbid"), price.alias("bidprice"), F.lit(0.5).alias("bidfloor"),
        F.when(easy, "P1").otherwise("P2").alias("provincename"), (draw(2) < F.when(easy, 0.5).otherwise(0.1) + price / 25).cast("int").alias("iswin"),
        F.lit("").alias("imei"),
    )
    scored = bidding.win_chances(made_up(spark, bids))
    metrics = bidding.win_metrics(scored)
    assert scored.count() == 12_000
    assert metrics["log_loss"] < 0.9 * metrics["base_log_loss"] and metrics["calibration_error"] < 0.05
    assert scored.where("raised_chance > win_chance").count() > 4000
    assert scored.where("raised_chance < win_chance").count() == 0
    assert bidding.win_chances(made_up(spark, bids.limit(0))).count() == 0


def test_audience_overlaps_are_exact_for_small_orders_and_close_for_large_ones(spark):
    i = F.col("id")
    shown = lambda order, ids: ids.select(
        F.concat(F.lit("d"), i).alias("imei"), F.lit(2).alias("requestmode"), F.lit(1).alias("iseffective"), F.lit(None).cast("int").alias("advertisersid"), F.lit(order).alias("adorderid"))
    log = shown(1, spark.range(60_000)).unionByName(shown(2, spark.range(40_000, 100_000))).unionByName(shown(3, spark.range(59_990, 60_005)))
    got = {(r.adorderid, r.other_adorderid): (r.devices, r.other_devices, r.shared_devices) for r in audiences.audience_overlap(made_up(spark, log.unionByName(log))).collect()}
    assert got.keys() == {(1, 2), (1, 3), (2, 3)}
    large, other, shared = got[1, 2]
    assert abs(large - 60_000) < 3000 and abs(other - 60_000) < 3000 and abs(shared - 20_000) < 5000
    assert got[1, 3][1] == 15


def test_removal_effects_of_a_hand_solved_walk(spark):
    """Half of the journeys start at 1, half at 2. From 1 half click, half go to 2; from 2 half click, half end."""
    steps = [("start", "1", 2), ("start", "2", 2), ("1", "click", 1), ("1", "2", 1), ("2", "click", 1), ("2", "none", 1)]
    effects = journeys.removal_effects(steps)
    # P = (1/2)(1/2 + 1/4) + (1/2)(1/2) = 5/8; without 1: 1/4; without 2: 1/4.
    assert effects == pytest.approx({"1": 0.6, "2": 0.6})
    assert journeys.removal_effects([("start", "1", 3), ("1", "none", 3)]) == {"1": None}


def test_journeys_end_with_clicks_and_repeated_rows_change_nothing(spark):
    at = "2026-12-01 10:00:0"
    events = [("d", 3, 9, "0"), ("d", 2, 4, "1"), ("d", 3, 9, "2"), ("d", 2, 1, "2"), ("d", 3, 9, "3"), ("d", 2, 7, "5"), ("e", 2, 4, "x"), ("", 2, 4, "1")]
    log = made_up(spark, spark.createDataFrame([(d, m, s, at + t, 1) for d, m, s, t in events], "imei string, requestmode int, adspacetype int, requestdate string, iseffective int"))
    steps = {(r.origin, r.target): r.steps for r in journeys.journey_steps(log).collect()}
    assert steps == {("start", "4"): 1, ("4", "1"): 1, ("1", "click"): 1, ("start", "7"): 1, ("7", "none"): 1}
    once, twice = (sorted(map(tuple, journeys.placement_contribution(x).collect())) for x in (log, log.unionByName(log)))
    assert [r[0] for r in once] == [1, 4, 7] and sum(r[2] for r in once) == pytest.approx(1)
    assert [v for r in once for v in r] == pytest.approx([v for r in twice for v in r])
    assert journeys.placement_contribution(log.where("false")).count() == 0


def test_spend_jumps_are_found_and_the_daily_rhythm_is_not(spark):
    """A made-up order that wins much more by day than by night, with one runaway and one silent hour."""
    rng, events = random.Random(4), []
    for day in range(1, 8):
        for hour in range(24):
            wins = rng.randint(70, 100) if 8 <= hour < 20 else rng.randint(2, 6)
            wins = {(4, 3): 90, (5, 12): 0}.get((day, hour), wins)
            events += [(f"2026-12-0{day} {hour:02d}:10:00", 1, rng.uniform(500, 1500)) for _ in range(wins)]
        events.append((f"2026-12-0{day} 0{day}:30:00", 2, 9000.0))  # an order with one win a day
    log = spark.createDataFrame(events, "requestdate string, adorderid int, winprice double").select(
        "*", *(F.lit(1).alias(c) for c in ("iseffective", "isbilling", "iswin")), F.lit("").alias("imei"))
    found = campaigns.spend_anomalies(made_up(spark, log)).orderBy("request_hour").collect()
    assert [(r.adorderid, r.request_hour.day, r.request_hour.hour, r.deviation > 0) for r in found] == [(1, 4, 3, True), (1, 5, 12, False)]
    assert campaigns.spend_anomalies(made_up(spark, log.limit(0))).count() == 0
