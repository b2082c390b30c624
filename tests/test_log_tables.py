"""Rewritten and enriched copies of the typed log, against DuckDB over the same rows."""

from __future__ import annotations

import glob
import os

import pytest

from adlens.plans import reports, tables
from adlens.plans.report_sql import _DEVICE_ID, _DICT, _REQUEST_TIME, _TAG
from tests.conftest import assert_same_rows, data_dir, duck, rows


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


def test_repeated_rows_are_removed_and_nothing_else(spark, folder):
    cleaned = reports.typed_log_dedup(spark, folder)
    expected = duck(folder).sql("SELECT DISTINCT * FROM adlog_typed").fetchall()
    assert len(expected) < tables.typed(spark, folder).count()
    assert_same_rows(rows(cleaned), expected)


def test_days_have_their_own_folders(spark, folder):
    by_day = reports.typed_log_partition_by_day(spark, folder)
    con = duck(folder)
    expected = con.sql(f"SELECT ({_REQUEST_TIME})::DATE AS day, count(*) FROM adlog_typed GROUP BY ALL").fetchall()
    assert_same_rows(rows(by_day.groupBy("request_day").count()), expected)
    assert_same_rows(rows(by_day.drop("request_day")), con.sql("SELECT * FROM adlog_typed").fetchall())
    path = os.path.dirname(by_day.inputFiles()[0].removeprefix("file://"))
    assert {os.path.basename(p).split("=")[1] for p in glob.glob(f"{os.path.dirname(path)}/request_day=*")} == {
        str(day) if day else "__HIVE_DEFAULT_PARTITION__" for day, _ in expected}


def test_every_record_gets_its_app_name(spark, folder):
    enriched = reports.enrich_log_with_app_names(spark, folder)
    expected = duck(folder).sql(
        f"WITH {_DICT} SELECT l.*, coalesce(nullif(l.appname, ''), d.appname, '不明确') FROM adlog_typed l LEFT JOIN latest d ON d.appid = l.appid")
    assert enriched.columns[-1] == "app_name"
    assert_same_rows(rows(enriched), expected.fetchall())


def test_tag_profiles_count_each_tag(spark, folder):
    got = reports.device_tag_profiles(spark, folder)
    counts = duck(folder).sql(f"SELECT {_DEVICE_ID} AS d, {_TAG} AS tag, count(*) FROM adlog_typed WHERE d IS NOT NULL GROUP BY ALL").fetchall()
    expected = {}
    for device, tag, n in counts:
        total, tags = expected.setdefault(device, [0, {}])
        expected[device][0] = total + n
        if tag is not None:
            tags[tag] = n
    assert {r.device_id: [r["rows"], r.tags] for r in got.collect()} == expected
