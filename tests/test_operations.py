"""Invoices, erasure, the nightly run, forecasts and frequent paths, against plain Python and on made-up records."""

from __future__ import annotations

import contextlib
import datetime
import glob
import hashlib
import io
import os
from collections import defaultdict

from pyspark.sql import functions as F

from adlens.functions.timeparse import request_time
from adlens.operators import billing, erasure, forecast, journeys, kpis
from adlens.operators.devices import with_device_id
from adlens.plans import jobs, nightly, tables
from adlens.schema import DEVICE_ID_COLUMNS, LOG_FIELDS
from tests.conftest import assert_same_rows, data_dir, rows


def log_line(**values) -> str:
    """A made-up log line with the given fields set."""
    return ",".join(str(values.get(name, "")) for name, _ in LOG_FIELDS)


def line_table(spark, lines: list[str], received: str = "2026-12-01 01:00:00"):
    data = [(i, f"logs/{i % 2}.log", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "line_id bigint, source_file string, value string").withColumn("received_at", F.lit(received).cast("timestamp"))


def test_lines_sent_again_are_billed_once_and_odd_prices_go_to_review(spark, scratch):
    won = {"iseffective": 1, "isbilling": 1, "iswin": 1, "advertisersid": 5}
    priced = [log_line(**won, adorderid=8, cnywinprice=p, sessionid=s) for s, p in (("a", 2000), ("b", -500), ("c", "NaN"), ("d", "Infinity"))]
    lines = line_table(spark, [priced[0], *priced, priced[0], priced[2], log_line(**won, cnywinprice=1000), log_line(advertisersid=6), "too,short"])
    assert sorted(rows(jobs.bill_advertisers(lines, scratch))) == [(5, 0, 1, 1.0, 0, 0.0, 0), (5, 8, 4, 1.5, 3, 4.0, 2)]
    assert os.listdir(f"{scratch}/invoices").count("advertisersid=5") == 1 == len(glob.glob(f"{scratch}/invoices/*/*.json"))
    assert sorted(rows(spark.read.parquet(f"{scratch}/review").select("line_id", "copies"))) == [(3, 2), (4, 1)]
    assert billing.invoices(billing.won_ads(lines.where("false"))).isEmpty()


def plan_of(df) -> str:
    """The physical plan as ``explain`` prints it, the log's side of a join first."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def erased_by_hand(records: list[dict], asked: set[str]) -> tuple[dict, list[int]]:
    """Requests, identifiers and erased rows per group, and the places of the rows that stay."""
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    carried = [[f"{c}:{r[c]}" for c in DEVICE_ID_COLUMNS if r[c]] for r in records]
    for ids in carried:
        for x in ids:
            low, high = sorted((root(ids[0]), root(x)))
            parent[high] = low
    members = defaultdict(set)
    for x in list(parent):
        members[root(x)].add(x)
    report, erased = {}, set()
    for name, ids in members.items():
        requests = sum(x.startswith("imei:") and x[5:] in asked for x in ids)
        if requests:
            hashes = {(x.split(":", 1)[0] + kind, getattr(hashlib, kind)(x.split(":", 1)[1].encode()).hexdigest()) for x in ids for kind in ("md5", "sha1")}
            hit = {i for i, r in enumerate(records) if ids & set(carried[i]) or any((c, (r[c] or "").lower()) in hashes for c in erasure.HASH_COLUMNS)}
            report[name] = (requests, len(ids), len(hit))
            erased |= hit
    return report, [i for i in range(len(records)) if i not in erased]


def test_erasure_matches_a_search_record_by_record(spark, scratch):
    """Stored records, and made-up ones that carry only a hash, in capitals, or belong to two groups."""
    log = tables.typed(spark, data_dir("odd"))
    asked = log.where("imei LIKE '%77'").select("imei").distinct()
    one, two = (r[0] for r in asked.orderBy("imei").limit(2).collect())
    hashed = [(None, hashlib.md5(one.encode()).hexdigest().upper(), ""), ("", "", hashlib.sha1(two.encode()).hexdigest()), (one, hashlib.md5(two.encode()).hexdigest(), "")]
    made_up = spark.createDataFrame([(*h, "s") for h in hashed + hashed[:1]], "imei string, imeimd5 string, imeisha1 string, sessionid string")
    log = log.unionByName(made_up, allowMissingColumns=True)
    records = [r.asDict() for r in log.collect()]
    report, stay = erased_by_hand(records, {r[0] for r in asked.collect()})

    got = jobs.erase_devices(log, asked, f"{scratch}/log")
    assert sorted(rows(got)) == sorted((name, *counts) for name, counts in report.items())
    written = spark.read.schema(log.schema).parquet(f"{scratch}/log")
    assert_same_rows(rows(written), [tuple(records[i].values()) for i in stay])
    assert jobs.erase_devices(written, asked, f"{scratch}/again").isEmpty()
    hits = erasure.find_covered(log, asked).hits
    assert_same_rows(rows(erasure.without_covered(log, hits, sent_to_tasks=0)), rows(written))
    assert "Exchange hashpartitioning" not in plan_of(erasure.without_covered(log, hits)).split("BroadcastExchange")[0]


def test_the_search_for_covered_records_puts_no_join_condition_below_the_count(spark):
    columns = ", ".join(f"{c} string" for c in (*DEVICE_ID_COLUMNS, *erasure.HASH_COLUMNS))
    log = spark.createDataFrame([("made up",) + ("",) * 14, (None,) * 15], columns)
    marks = spark.createDataFrame([("group", "imei", "made up")], "component string, kind string, mark string")
    found = erasure.covered(log.unionByName(log), marks)
    counted = plan_of(found).split("partial_count(1)")
    assert len(counted) == 2 and "pmod" not in counted[1]
    assert [(r.component, r.cnt) for r in found.collect()] == [("group", 2)]


def test_nights_correct_only_the_days_they_touch_and_can_be_repeated(spark, scratch):
    """Made-up deliveries: the second night brings a late line for the first day, and a line without a time."""
    request = {"requestmode": 1, "processnode": 2, "provincename": "P", "cityname": ""}
    at = lambda day: log_line(**request, requestdate=f"2026-12-0{day} 23:59:59")
    first = line_table(spark, [at(1), at(1), at(2), "broken"], "2026-12-02 23:59:59")
    second = line_table(spark, [at(1), at(3), log_line(**request)], "2026-12-03 00:00:00")
    lines, nights = first.unionByName(second), [datetime.date(2026, 12, d) for d in (2, 3)]
    assert nightly.arrival_days(lines) == nights

    nightly.run_night(lines, nights[0], scratch)
    untouched = glob.glob(f"{scratch}/report/request_day=2026-12-02/*.parquet")
    nightly.run_night(lines, nights[1], scratch)
    day = lambda d: datetime.date(2026, 12, d)
    totals = {(day(1), 3), (day(2), 1), (day(3), 1), (None, 1)}
    changed = {(nights[0], day(1), 2), (nights[0], day(2), 1), (nights[1], day(1), 3), (nights[1], day(3), 1), (nights[1], None, 1)}
    for repeated in (None, *nights):
        if repeated:
            nightly.run_night(lines, repeated, scratch)
        assert set(rows(nightly.read_report(spark, scratch).select("request_day", "valid_requests"))) == totals
        assert set(rows(nightly.read_changes(spark, scratch).select("run_day", "request_day", "valid_requests"))) == changed
        if repeated != nights[0]:
            assert repeated or untouched == glob.glob(f"{scratch}/report/request_day=2026-12-02/*.parquet")
    assert spark.read.parquet(f"{scratch}/quarantine").select("value").collect() == [("broken",)]
    assert spark.read.parquet(f"{scratch}/log").count() == 6


def test_forecast_beats_repeating_the_day_before(spark):
    log = tables.typed(spark, data_dir("sf0.1"))
    found = forecast.request_forecast(log).collect()
    test_day = min(r.forecast_day for r in found)
    tested = [r for r in found if r.forecast_day == test_day]
    before = {
        (r.provincename, r.hour): r["count"] for r in kpis.with_request_flags(log, "standard").where("valid_requests = 1")
        .select("provincename", request_time().alias("t")).where(F.to_date("t") == test_day - datetime.timedelta(days=1))
        .groupBy("provincename", F.hour("t").alias("hour")).count().collect()
    }
    error = sum(abs(r.forecast - r.actual) for r in tested)
    assert error < 0.9 * sum(abs(before.get((r.provincename, r.hour), 0) - r.actual) for r in tested)
    assert len(found) == 2 * len(tested) == 48 * len({r.provincename for r in found})
    assert all(r.forecast >= 0 and (r.actual is None) == (r.forecast_day > test_day) for r in found)


def test_the_tested_day_does_not_inform_its_own_forecast(spark):
    """Made-up requests on three days; the last one also brings a province not seen before."""
    seen = [("A", d, h) for d in (1, 2, 3) for h in (5, 5, 6)] + [(None, 1, 0)]
    columns = "provincename string, requestdate string, requestmode int, processnode int"
    table = lambda items: spark.createDataFrame([(p, f"2026-12-0{d} 0{h}:00:00", 1, 2) for p, d, h in items], columns)
    ahead = lambda items: {(r.provincename, r.hour): r.forecast for r in forecast.request_forecast(table(items)).where("forecast_day = '2026-12-03'").collect()}
    plain = ahead(seen)
    assert plain == ahead(seen + [("A", 3, 9)] * 50 + [("new", 3, 1)]) and set(plain) == {(p, h) for p in ("A", None) for h in range(24)}
    assert forecast.request_forecast(table(seen).where("false")).isEmpty()


def follows(moments: list[set], path: tuple) -> bool:
    place = 0
    for steps in moments:
        place += place < len(path) and path[place] in steps
    return place == len(path)


def test_paths_match_a_search_step_by_step(spark):
    """Every path grows from a shorter one that at least as many devices follow."""
    log = tables.typed(spark, data_dir("odd"))
    journeys_by_device = defaultdict(lambda: defaultdict(set))
    steps = with_device_id(log).where("requestmode IN (2, 3) AND iseffective = 1 AND adspacetype IS NOT NULL AND device_id IS NOT NULL")
    for r in steps.select("device_id", request_time().alias("t"), "requestmode", "adspacetype").where("t IS NOT NULL").collect():
        journeys_by_device[r.device_id][r.t].add(f"{'impression' if r.requestmode == 2 else 'click'}:{r.adspacetype}")
    moments = [[steps for _, steps in sorted(j.items())] for j in journeys_by_device.values()]
    kinds = {step for journey in moments for steps in journey for step in steps}
    needed, expected, open_paths = max(5, 0.005 * len(moments)), {}, [()]
    while open_paths:
        counted = {(*p, k): sum(follows(m, (*p, k)) for m in moments) for p in open_paths for k in kinds}
        open_paths = [p for p, n in counted.items() if n >= needed]
        expected |= {">".join(p): counted[p] for p in open_paths if len(p) > 1}
    found = rows(journeys.frequent_paths(log.unionByName(log)))
    assert expected and {path: n for path, n, _ in found} == expected and len(found) == len(expected)
    assert all(abs(share * len(moments) - n) < 1e-6 for _, n, share in found)
    assert journeys.frequent_paths(log.where("false")).isEmpty()
