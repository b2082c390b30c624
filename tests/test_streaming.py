"""Streaming jobs: results after several arrivals and restarts equal the batch reports.

The test lands the stored line table in three arrivals (by arrival time),
restarts the query after each, and once replays a committed micro-batch as
a crash before its commit would.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adlens.functions.timeparse import request_time
from adlens.operators import devices, ingest, kpis, media
from adlens.sources.dictionary import latest_entries, parse_dictionary
from adlens.plans import report_sql
from adlens.streaming import attribution
from adlens.streaming import dictionary as stream_dict
from adlens.streaming import jobs
from adlens.streaming.sinks import read_changelog
from adlens.streaming.sources import read_line_stream, read_update_stream
from tests.conftest import assert_same_rows, data_dir, duck, rows

ARRIVALS = 3


def _arrivals(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/adlog_lines.parquet")
    cut = F.ntile(ARRIVALS).over(Window.orderBy("received_at", "line_id"))
    return lines, lines.withColumn("_arrival", cut)


def _run(spark, scratch, start, replay_last=False):
    lines, tagged = _arrivals(spark)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    for arrival in range(1, ARRIVALS + 1):
        tagged.where(F.col("_arrival") == arrival).drop("_arrival").coalesce(2).write.mode("append").parquet(landing)
        jobs.run(start(read_line_stream(spark, landing, 1), out, ckpt))
    if replay_last:
        commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
        # As if the job stopped after writing the batch but before committing it.
        os.remove(f"{ckpt}/commits/{commits[-1]}")
        if os.path.exists(f"{ckpt}/commits/.{commits[-1]}.crc"):
            os.remove(f"{ckpt}/commits/.{commits[-1]}.crc")
        jobs.run(start(read_line_stream(spark, landing, 1), out, ckpt))
    return lines, out


@pytest.mark.parametrize("replay", [False, True])
def test_running_region_kpis(spark, scratch, replay):
    lines, out = _run(spark, scratch, jobs.start_region_kpis, replay)
    assert_same_rows(rows(read_changelog(spark, out, ["provincename", "cityname"])),
                     rows(kpis.kpis(ingest.typed_log(lines))))


@pytest.mark.parametrize("replay", [False, True])
def test_clicks_meet_their_impressions_across_arrivals(spark, scratch, replay):
    _, out = _run(spark, scratch, attribution.start_click_attribution, replay)
    got = attribution.read_click_attribution(spark, out)
    expected = duck(data_dir("sf0.001")).sql(report_sql.STREAM_CLICK_ATTRIBUTION_SQL)
    assert got.columns == expected.columns
    assert got.where("impression_line_id IS NOT NULL").count() > 0
    assert_same_rows(rows(got), expected.fetchall())


def test_lines_that_can_no_longer_match_are_forgotten(spark, scratch):
    """Made-up lines: a click within a day of its impression, one after it, and days later one more arrival."""
    def line(number, mode, at, arrived):
        fields = [""] * 85
        fields[0], fields[8], fields[11], fields[30] = "s", str(mode), f"2026-12-01 10:00:{at:02d}", "1"
        return number, "f", arrived, ",".join(fields)

    batches = [
        [line(1, 2, 1, "2026-12-01 10:00:00"), line(2, 2, 1, "2026-12-01 10:00:00")], [line(3, 3, 5, "2026-12-02 09:00:00")],
        [line(4, 3, 6, "2026-12-03 12:00:00")],
        *([line(n, 2, 7, f"2026-12-09 12:00:0{n}"), line(n + 1, 3, 8, f"2026-12-09 12:00:0{n}")] for n in (5, 7)),
    ]
    for batch in batches:
        spark.createDataFrame(batch, "line_id long, source_file string, at string, value string").selectExpr(
            "line_id", "source_file", "CAST(at AS timestamp) AS received_at", "value").coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        query = attribution.start_click_attribution(read_line_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/checkpoint")
        jobs.run(query)
    found = {r.click_line_id: (r.impression_line_id, r.seconds_to_click) for r in attribution.read_click_attribution(spark, f"{scratch}/out").collect()}
    assert found == {3: (1, 4), 4: (None, None), 6: (5, 1), 8: (5, 1)}
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4  # the lines of the last day


def test_lines_are_read_once_for_clicks_and_impressions(spark, scratch, capsys):
    """Made-up lines: re-sent ones, and some without a session, a valid time, enough fields or any text."""
    def line(number, mode, session="s", time="2026-12-01 10:00:05", effective="1"):
        fields = [""] * 85
        fields[0], fields[8], fields[11], fields[30] = session, str(mode), time, effective
        return number, ",".join(fields)

    lines = [
        line(1, 2, time="2026-12-01 10:00:01"), line(2, 2, time="2026-12-01 10:00:01"), line(3, 3), line(4, 3), line(5, 3, session=""), line(6, 2, session=""),
        line(7, 3, time="today"), line(8, 2, time=""), line(9, 3, effective="0"), line(10, 1), (11, "3,1"), (12, ""), (13, None), line(14, 3, session="t"),
    ]
    spark.createDataFrame(lines, "line_id long, value string").selectExpr(
        "line_id", "'f' AS source_file", "TIMESTAMP'2026-12-01 11:00:00' AS received_at", "value").write.parquet(f"{scratch}/landing")
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")  # the last plan is then that of the lines
    try:
        query = attribution.start_click_attribution(read_line_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/checkpoint")
        jobs.run(query)
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    found = {r.click_line_id: (r.impression_line_id, r.seconds_to_click) for r in attribution.read_click_attribution(spark, f"{scratch}/out").collect()}
    assert found == {3: (1, 4), 4: (1, 4), 5: (None, None), 7: (None, None), 14: (None, None)}
    assert sum(batch["numInputRows"] for batch in query.recentProgress) == len(lines)
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert "split(value" in plan and "RLIKE(split(" not in plan  # fields come from a line that is already split


def test_running_hourly_kpis_accept_late_lines(spark, scratch):
    lines, out = _run(spark, scratch, jobs.start_hourly_region_kpis)
    got = read_changelog(spark, out, ["provincename", "cityname", "request_hour"])
    assert_same_rows(rows(got), rows(kpis.hourly_kpis(ingest.typed_log(lines))))


def test_running_device_tags(spark, scratch):
    lines, out = _run(spark, scratch, jobs.start_device_tags, replay_last=True)
    assert_same_rows(rows(read_changelog(spark, out, ["device_id", "tag"])),
                     rows(devices.device_tags(ingest.typed_log(lines))))


def test_running_media_requests(spark, scratch):
    entries = parse_dictionary(spark.read.parquet(f"{data_dir('sf0.001')}/appdict_lines.parquet")).entries
    current = latest_entries(entries)

    def start(stream, out, ckpt):
        return jobs.start_media_requests(stream, current, out, ckpt)

    lines, out = _run(spark, scratch, start)
    batch = media.media_requests(media.fill_app_names(media.identified_apps(ingest.typed_log(lines)), current))
    assert_same_rows(rows(read_changelog(spark, out, ["app_name"])), rows(batch))


def test_ingest_and_quarantine_exactly_once(spark, scratch):
    lines, out = _run(spark, f"{scratch}/a", jobs.start_ingest, replay_last=True)
    typed = jobs.read_file_sink(spark, out)
    assert_same_rows(rows(typed.drop("source_file")), rows(ingest.typed_log(lines)))
    lines, out = _run(spark, f"{scratch}/b", jobs.start_quarantine, replay_last=True)
    assert_same_rows(rows(jobs.read_file_sink(spark, out)), rows(ingest.rejected_lines(lines)))


def test_dedup_keeps_earliest_copy_once(spark, scratch):
    lines, out = _run(spark, scratch, jobs.start_dedup_lines, replay_last=True)
    got = read_changelog(spark, out, ["line_key"])
    first = Window.partitionBy("value").orderBy("received_at", "line_id")
    expected = lines.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn")
    assert_same_rows(rows(got.select(*expected.columns)), rows(expected))


def test_watermarked_hours_are_final_and_subset_of_all(spark, scratch):
    lines, out = _run(spark, scratch, jobs.start_hourly_kpis_watermarked)
    final = jobs.read_file_sink(spark, out)
    assert final.count() > 0
    keys = ["provincename", "cityname", "request_hour"]
    assert final.groupBy(*keys).count().where("count > 1").count() == 0
    full = kpis.hourly_kpis(ingest.typed_log(lines)).where(F.col("request_hour").isNotNull())
    joined = final.alias("f").join(full.alias("a"), keys)
    assert joined.where(F.col("f.raw_requests") > F.col("a.raw_requests")).count() == 0
    # No line is late for an hour whose lines all came with the first arrival: its values are exact.
    arrived = ingest.typed_log(_arrivals(spark)[1], keep=["_arrival"]).withColumn("request_hour", F.date_trunc("hour", request_time()))
    early = arrived.where("request_hour IS NOT NULL").groupBy("request_hour").agg(F.max("_arrival").alias("last")).where("last = 1").drop("last")
    exact = final.join(early, "request_hour").select(final.columns)
    assert exact.count() > 0
    assert_same_rows(rows(exact), rows(full.join(early, "request_hour").select(final.columns)))


def test_dictionary_upserts_ignore_redelivered_batches(spark, scratch):
    file_lines = spark.createDataFrame([(1, "a1:One"), (2, "a2:Two"), (3, "bad line")], "line_no bigint, value string")
    updates = [(1, 1, "a2:Deux"), (2, 1, "a3:Trois"), (3, 2, "a3:Drei"), (4, 2, "a1:Eins"), (5, 2, "a1:")]
    root, landing, ckpt = f"{scratch}/versions", f"{scratch}/landing", f"{scratch}/ckpt"
    stream_dict.write_initial_version(file_lines, root)
    for b in (1, 2, 1):
        batch = [u for u in updates if u[1] == b]
        spark.createDataFrame(batch, "line_no bigint, batch int, value string").write.mode("append").parquet(landing)
        jobs.run(stream_dict.start_dictionary_upserts(read_update_stream(spark, landing, 1), root, ckpt))
    got = rows(stream_dict.current_version(spark, root))
    assert sorted(got) == [("a1", "", 2), ("a2", "Deux", 1), ("a3", "Drei", 2)]


def test_compacted_changelog_reads_the_same(spark, scratch):
    from adlens.streaming.sinks import compact_changelog

    lines, out = _run(spark, scratch, jobs.start_device_tags)
    keys = ["device_id", "tag"]
    compact_changelog(spark, out, keys, f"{scratch}/snapshot")
    # One more arrival after the snapshot: a repeat of the first lines.
    extra = lines.orderBy("line_id").limit(40)
    extra.write.mode("append").parquet(f"{scratch}/landing")
    jobs.run(jobs.start_device_tags(read_line_stream(spark, f"{scratch}/landing", 1), out, f"{scratch}/checkpoint"))
    everything = lines.unionByName(extra)
    expected = rows(devices.device_tags(ingest.typed_log(everything)))
    assert_same_rows(rows(read_changelog(spark, out, keys, snapshot=f"{scratch}/snapshot")), expected)
    assert_same_rows(rows(read_changelog(spark, out, keys)), expected)
