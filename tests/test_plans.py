"""Physical plans: pruned scans, no Python in the hot path, broadcast only small sides."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from adlens.operators import ingest, media
from adlens.plans import jobs, reports, tables
from adlens.sources.dictionary import latest_entries
from tests.conftest import data_dir


def plan(df) -> str:
    """The formatted physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_region_kpis_scan_reads_only_used_columns(spark):
    text = plan(reports.region_kpis(spark, data_dir("sf0.01")))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "title" not in read_schema and "keywords" not in read_schema
    for used in ("requestmode", "processnode", "winprice", "provincename"):
        assert used in read_schema
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_ingest_is_one_stage_without_shuffle(spark):
    lines = tables.lines(spark, data_dir("sf0.01"))
    text = plan(ingest.typed_log(lines))
    assert "Exchange" not in text
    assert "EvalPython" not in text


def test_small_dictionary_is_broadcast(spark):
    d = data_dir("sf0.01")
    current = latest_entries(tables.dictionary_entries(spark, d))
    joined = media.fill_app_names(tables.typed(spark, d), current)
    assert "BroadcastHashJoin" in plan(joined)


def test_media_report_aggregates_before_joining(spark):
    d = data_dir("sf0.01")
    report = jobs.media_kpis_current(tables.typed(spark, d), tables.dictionary_entries(spark, d))
    tree = plan(report).split("\n\n")[0]
    # The tree prints top-down: a partial aggregate must sit below (after) the join.
    assert "HashAggregate" in tree[tree.index("Join"):]


def test_device_reports_read_the_log_once(spark):
    d = data_dir("sf0.001")
    for report in (reports.heavy_devices_top100, reports.device_identity_graph, reports.device_identity_tags):
        # What is left to run starts from the stored table of devices.
        assert "Scan parquet" not in plan(report(spark, d)), report.__name__


def test_records_of_a_hot_app_are_dealt_over_several_tasks(spark):
    """Made-up log: half of all records are of one app, and the dictionary is too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        i = F.col("id")
        log = spark.range(40_000).select(
            F.concat(F.lit("A"), F.when(i % 2 == 0, 0).otherwise(i)).alias("appid"), F.lit("").alias("appname"), F.concat(F.lit("s"), i).alias("sessionid"))
        names = spark.range(30_000).select(F.concat(F.lit("A"), "id").alias("appid"), F.concat(F.lit("n"), "id").alias("appname"))
        joined = media.fill_app_names(log, names, spread_by="sessionid")
        assert joined.columns == [*log.columns, "app_name"] and joined.count() == 40_000
        assert joined.where("app_name <> CASE WHEN substring(appid, 2) < 30000 THEN concat('n', substring(appid, 2)) ELSE '不明确' END").count() == 0
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        tasks = joined.where("appid = 'A0'").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 1 and max(r["count"] for r in tasks) < 15_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
