"""Sinks: written files read back, layouts, reruns and the database and key-value stores."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from adlens.operators.ingest import typed_log
from adlens.plans import jobs
from adlens.sinks import files
from adlens.sinks.keyvalue import write_key_values
from tests.conftest import assert_same_rows, rows
from tests.golden import dictionary_lines, golden_lines, golden_log


def test_json_export_by_region_replaces_stale_partitions(spark, scratch):
    out = f"{scratch}/json"
    stale = spark.createDataFrame([("旧省", "旧市", 9)], "provincename string, cityname string, cnt bigint")
    files.write_json(stale, out)
    counts = jobs.export_geo_counts_json(golden_log(spark), out)
    assert not glob.glob(f"{out}/provincename=旧省")
    schema = T.StructType([T.StructField("cnt", T.LongType()), T.StructField("provincename", T.StringType()),
                           T.StructField("cityname", T.StringType())])
    back = files.read_partitioned(spark, out, "json", schema, ["provincename", "cityname"])
    assert_same_rows(rows(back.select("provincename", "cityname", "cnt")), rows(counts))
    body = open(glob.glob(f"{out}/provincename=广东省/cityname=深圳市/*.json")[0], encoding="utf-8").read()
    assert body.strip() == '{"cnt":4}'


def test_delimited_text_lines(spark, scratch):
    out = f"{scratch}/text"
    jobs.export_geo_counts_text(golden_log(spark), out)
    lines = sorted(spark.read.text(out).collect())
    assert "广东省\t深圳市\t4" in {r.value for r in lines}
    jobs.export_geo_counts_text(golden_log(spark).where("row_no < 3"), out)
    assert {r.value for r in spark.read.text(out).collect()} == {"广东省\t深圳市\t2"}


def test_one_sorted_file_per_province(spark, scratch):
    out = f"{scratch}/provinces"
    log = golden_log(spark).unionByName(golden_log(spark).where("row_no = 5"))
    ranked = jobs.export_province_files(log, out)
    folders = glob.glob(f"{out}/provincename=*")
    assert len(folders) == 3
    for folder in folders:
        parts = [p for p in glob.glob(f"{folder}/*.txt")]
        assert len(parts) == 1
    gd = open(glob.glob(f"{out}/provincename=广东省/*.txt")[0], encoding="utf-8").read().splitlines()
    assert gd == ["(广东省,(深圳市,4))", "(广东省,(广州市,3))"]
    assert dict(((r[1], r[3]) for r in rows(ranked)))["深圳市"] == 1


def test_media_report_files(spark, scratch):
    out = f"{scratch}/media"
    jobs.export_media_requests_broadcast(typed_log(golden_lines(spark)), dictionary_lines(spark), out)
    parts = glob.glob(f"{out}/part-*")
    assert len(parts) == 1
    content = open(parts[0], encoding="utf-8").read().splitlines()
    assert "(Game,List(1.0, 1.0, 1.0))" in content and "(不明确,List(0.0, 0.0, 0.0))" in content

    store = spark.createDataFrame([("a1", "Daily"), ("a2", "Game")], "appid string, appname string")
    out2 = f"{scratch}/media-store"
    jobs.export_media_requests_store(typed_log(golden_lines(spark)), store, out2)
    content = open(glob.glob(f"{out2}/part-*")[0], encoding="utf-8").read().splitlines()
    assert "null\t0.0,0.0,0.0" in content and "Game\t1.0,1.0,1.0" in content
    with pytest.raises(Exception):
        jobs.export_media_requests_store(typed_log(golden_lines(spark)), store, out2)


def test_key_value_publish_is_idempotent(spark, scratch):
    def connect():
        class Client:
            """One file per key, enough to see what tasks have written."""

            def set(self, key, value):
                with open(f"{scratch}/{key}", "w", encoding="utf-8") as file:
                    file.write(value)

            def close(self):
                pass

        return Client()

    pairs = {"a1": "Daily", "a2": "", "a3": "名字 😀"}
    table = spark.createDataFrame(list(pairs.items()), "appid string, appname string")
    connect().set("other", "kept")
    write_key_values(table.repartition(3), "appid", "appname", connect)
    write_key_values(table, "appid", "appname", connect)
    assert {key: open(f"{scratch}/{key}", encoding="utf-8").read() for key in os.listdir(scratch)} == pairs | {"other": "kept"}


def test_empty_and_missing_region_names_have_folders_of_their_own(spark, scratch):
    counts = spark.createDataFrame([("", "", 1), (None, "", 2), ("", None, 3), (None, None, 4)],
                                   "provincename string, cityname string, cnt bigint")
    files.write_json(counts, f"{scratch}/json")
    back = files.read_partitioned(spark, f"{scratch}/json", "json", counts.schema, ["provincename", "cityname"])
    assert_same_rows(rows(back.select(*counts.columns)), rows(counts))


def test_parquet_sink_refuses_existing_path(spark, scratch):
    df = spark.range(3)
    files.write_parquet(df, f"{scratch}/p")
    with pytest.raises(Exception):
        files.write_parquet(df, f"{scratch}/p")
    files.write_parquet(df.where(F.col("id") > 0), f"{scratch}/p", mode="overwrite")
    assert spark.read.parquet(f"{scratch}/p").count() == 2
    assert os.path.isdir(f"{scratch}/p")
