"""Reports over the eight hand-made records, checked against worked-out answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.functions.metrics import METRICS
from adlens.operators import devices, ingest, kpis, media
from adlens.sources.dictionary import latest_entries, parse_dictionary
from tests.conftest import assert_same_rows, rows
from tests.golden import dictionary_lines, golden_lines, golden_log

KPIS = {
    ("深圳市", "standard"): (4, 3, 1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
    ("深圳市", "cascade"): (3, 2, 1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
    ("广州市", "standard"): (0, 0, 0, 1, 2, 1, 1, 1, 1, 2.5, 1.25),
    ("广州市", "cascade"): (0, 0, 0, 2, 1, 2, 1, 2, 1, 2.5, 1.25),
    ("北京市", "standard"): (0, 0, 0, 0, 0, 0, 1, 0, 0, 0.0, 0.0),
    ("北京市", "cascade"): (0, 0, 0, 0, 0, 1, 1, 0, 0, 0.0, 0.0),
    ("", "standard"): (0,) * 9 + (0.0, 0.0),
    ("", "cascade"): (0,) * 9 + (0.0, 0.0),
}


def test_both_dialects(spark):
    for source in (golden_log(spark), ingest.typed_log(golden_lines(spark))):
        for dialect in ("standard", "cascade"):
            got = kpis.kpis(source, dialect=dialect).select("cityname", *METRICS).collect()
            assert {r["cityname"]: tuple(r[m] for m in METRICS) for r in got} == {
                city: values for (city, d), values in KPIS.items() if d == dialect}


def test_app_name_policies(spark):
    log = golden_log(spark)
    entries = parse_dictionary(dictionary_lines(spark)).entries
    current = latest_entries(entries)
    filled = media.fill_app_names(media.identified_apps(log), current).select("row_no", "app_name")
    assert dict(rows(filled)) == {1: "News", 2: "Daily", 3: "Game", 4: "不明确", 5: "Solo", 7: "Kept", 8: ""}
    stored = media.fill_app_names(media.identified_apps(log), current, default=None).select("row_no", "app_name")
    assert dict(rows(stored))[4] is None
    override = media.override_app_names(log, entries).select("row_no", "newname")
    assert sorted(rows(override)) == sorted([(1, "Daily"), (2, "Daily"), (3, "Old"), (3, "Game"), (4, ""), (5, "Solo"),
                                             (6, ""), (7, ""), (8, "")])
    assert golden_log(spark).count() == media.fill_app_names(log, current).count()


def test_media_requests_have_one_row_per_name(spark):
    log = golden_log(spark)
    current = latest_entries(parse_dictionary(dictionary_lines(spark)).entries)
    report = media.media_requests(media.fill_app_names(media.identified_apps(log), current))
    got = {r["app_name"]: (r["raw_requests"], r["valid_requests"], r["ad_requests"]) for r in report.collect()}
    assert got == {"News": (1, 0, 0), "Daily": (1, 1, 0), "Game": (1, 1, 1), "不明确": (0, 0, 0),
                   "Solo": (0, 0, 0), "Kept": (0, 0, 0), "": (0, 0, 0)}


def test_device_tags(spark):
    got = rows(devices.device_tags(golden_log(spark)))
    assert_same_rows(got, [("i1", "LC01", 2), ("i1", "LC02", 1), ("m1", "LC09", 1), ("f1", "LC10", 1),
                           ("o1", "LC100", 1), ("d1", "LC0-1", 1)])
    lines = {r["value"] for r in devices.device_tag_lines(devices.device_tags(golden_log(spark))).collect()}
    assert "i1,LC01->2" in lines and "d1,LC0-1->1" in lines


def test_results_do_not_depend_on_partitioning(spark):
    log = golden_log(spark)
    one = rows(kpis.kpis(log.repartition(1), dialect="cascade"))
    many = rows(kpis.kpis(log.repartition(7, F.col("row_no")), dialect="cascade"))
    assert_same_rows(one, many)
    assert_same_rows(rows(devices.device_tags(log.repartition(5))), rows(devices.device_tags(log.coalesce(1))))


def test_dictionary_parsing_rules(spark):
    lines = dictionary_lines(spark, ["a1:Daily", "a2:Old", "a2:Game:Pro", "a3:", "no colon", "", " a4 :x"])
    parsed = parse_dictionary(lines)
    assert sorted(rows(parsed.entries)) == sorted([
        ("a1", "Daily", 1), ("a2", "Old", 2), ("a2", "Game", 3), ("a3", "", 4), (" a4 ", "x", 7)])
    assert sorted(r[0] for r in rows(parsed.malformed)) == [5, 6]
    assert dict((r[0], r[1]) for r in rows(latest_entries(parsed.entries)))["a2"] == "Game"
    strict = parse_dictionary(lines, strict=True).entries
    try:
        strict.collect()
    except Exception as err:
        assert "without a colon" in str(err)
    else:
        raise AssertionError("strict parsing accepted a line without a colon")
