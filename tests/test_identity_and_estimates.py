"""Identity groups against union-find, and estimates against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adlens.operators import approx, devices, identity
from adlens.plans import tables
from adlens.schema import DEVICE_ID_COLUMNS
from tests.conftest import data_dir


def _union_find(records):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for labels in records:
        for label in labels:
            parent.setdefault(label, label)
        for label in labels[1:]:
            a, b = find(labels[0]), find(label)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for label in parent:
        groups.setdefault(find(label), []).append(label)
    return {label: (min(groups[find(label)]), len(groups[find(label)])) for label in parent}


def test_chain_of_identifiers_is_one_group(spark):
    # A device seen under a chain of identifiers, plus an unrelated one (made-up ids).
    data = [("i1", "m1", "", "", ""), ("", "m1", "f1", "", ""), ("", "", "f1", "o1", ""),
            ("", "", "", "o1", "d1"), ("i9", "", "", "", ""), ("", "", "", "", "")]
    log = spark.createDataFrame(data, ", ".join(f"{c} string" for c in DEVICE_ID_COLUMNS)).withColumn(
        "adspacetype", F.lit(3))
    got = {(r.id_type, r.id_value): (r.component, r.component_size, r.rows)
           for r in identity.identity_graph(log).collect()}
    assert got[("androidid", "d1")] == ("androidid:d1", 5, 1)
    assert got[("mac", "m1")] == ("androidid:d1", 5, 2)
    assert got[("imei", "i9")] == ("imei:i9", 1, 1)
    tags = {r.component: (r.rows, r.identifiers, dict(r.tags)) for r in identity.identity_tags(log).collect()}
    assert tags == {"androidid:d1": (4, 5, {"LC03": 4}), "imei:i9": (1, 1, {"LC03": 1})}


def test_identity_graph_matches_union_find(spark):
    log = tables.typed(spark, data_dir("odd"))
    records = []
    for r in log.select(*DEVICE_ID_COLUMNS).collect():
        records.append([f"{c}:{r[c]}" for c in DEVICE_ID_COLUMNS if r[c] not in (None, "")])
    expected = _union_find([labels for labels in records if labels])
    got = {f"{r.id_type}:{r.id_value}": (r.component, r.component_size)
           for r in identity.identity_graph(log).collect()}
    assert got == expected


@pytest.mark.parametrize("table_set", ["odd", "sf0.1"])
def test_distinct_device_estimates_within_five_percent(spark, table_set):
    log = tables.typed(spark, data_dir(table_set))
    exact = {(r[0], r[1]): r[3] for r in devices.devices_per_group(log).collect()}
    for r in approx.approx_devices(log).collect():
        e = exact[(r[0], r[1])]
        assert (r[3] == 0) == (e == 0)
        assert abs(r[3] - e) <= 0.05 * e
    exact = {(r[0], r[1]): r[2] for r in devices.app_daily_devices(log).collect()}
    got = approx.approx_devices_per_app_day(log).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r[3] - exact[(r[0], r[1])]) <= 0.05 * exact[(r[0], r[1])]


def test_quantiles_within_one_percent_of_rank(spark):
    log = tables.typed(spark, data_dir("sf0.01"))
    won = log.where("iseffective = 1 AND isbilling = 1 AND iswin = 1 AND winprice IS NOT NULL")
    prices = {}
    for r in won.select("provincename", "winprice").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in approx.winprice_quantiles(log).collect():
        values = sorted(prices[r.provincename])
        n = len(values)
        assert r.won_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= max(0.01 * n, 1) for k in ranks), (r.provincename, q)


def test_heavy_hitters_cover_the_one_percent_apps(spark):
    log = tables.typed(spark, data_dir("odd"))
    n = log.count()
    exact = {r[0]: r[1] for r in log.where("appid IS NOT NULL").groupBy("appid").count().collect()}
    got = {r.appid: (r.rows_estimate, r.share) for r in approx.heavy_hitters(log).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    for app, (estimate, share) in got.items():
        assert exact[app] >= 0.009 * n
        assert abs(estimate - exact[app]) <= 0.001 * n
        assert math.isclose(share, estimate / n)
