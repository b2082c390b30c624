"""Every report as a function of ``(spark, tables_dir)``.

``tables_dir`` holds the stored tables as ``<name>.parquet``: the raw line
table ``adlog_lines``, the typed log ``adlog_typed``, the dictionary file
``appdict_lines`` and its update batches ``appdict_updates``. Each function
returns the report as a DataFrame. Reports whose job includes a sink write it
to a new folder under the session's work area (see
:func:`adlens.session.work_dir`) and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import approx, audiences, bidding, campaigns, devices, dictionary, forecast, geo, ingest, journeys, kpis, media
from adlens.plans import jobs, nightly, tables
from adlens.session import work_dir
from adlens.sinks import jdbc
from adlens.sources.dictionary import latest_entries, parse_dictionary


def _typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed log parsed from raw lines (incomplete lines dropped)."""
    return ingest.typed_log(tables.lines(spark, tables_dir))


# ---------------------------------------------------------------- ingest and audits

def ingest_log_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines to the typed table, field 22 named ``long`` as earlier writers stored it."""
    out = work_dir(spark, "typed-log")
    jobs.ingest_lines(tables.lines(spark, tables_dir), out, longitude_name="long")
    return spark.read.parquet(out)


def ingest_log_parquet_longitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines to the typed table with field 22 named ``longitude``."""
    out = work_dir(spark, "typed-log")
    jobs.ingest_lines(tables.lines(spark, tables_dir), out, longitude_name="longitude")
    return spark.read.parquet(out)


def ingest_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line ingest drops, with its field count, kept in a quarantine table."""
    out = work_dir(spark, "quarantine")
    jobs.write_quarantine(tables.lines(spark, tables_dir), out)
    return spark.read.parquet(out)


def ingest_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.control_totals(tables.lines(spark, tables_dir))


def log_field_token_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.token_audit(tables.lines(spark, tables_dir))


def late_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.late_arrivals(tables.lines(spark, tables_dir))


def line_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.line_duplicates(tables.lines(spark, tables_dir))


def scan_typed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.typed(spark, tables_dir)


def typed_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed log without exact repeated rows and return the cleaned table."""
    out = work_dir(spark, "typed-dedup")
    jobs.files.write_parquet(tables.typed(spark, tables_dir).distinct(), out)
    return spark.read.parquet(out)


def typed_log_partition_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the typed log under ``request_day=`` folders so day filters prune files."""
    from adlens.functions.timeparse import request_day

    out = work_dir(spark, "typed-by-day")
    # Rebalancing gathers a day in few files and splits a day too large for one task.
    log = tables.typed(spark, tables_dir).withColumn("request_day", request_day()).hint("rebalance", "request_day")
    jobs.files.write_parquet(log, out, partition_by=["request_day"])
    return spark.read.parquet(out)


# ---------------------------------------------------------------- dictionary

def parse_app_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary entries; lines without a colon are counted, logged and kept in the work area."""
    parsed = parse_dictionary(tables.dictionary_lines(spark, tables_dir))
    jobs.report_malformed(parsed.malformed, work_dir(spark, "dictionary-malformed"))
    return parsed.entries


def latest_app_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_entries(tables.dictionary_entries(spark, tables_dir))


def app_dictionary_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media.dictionary_conflicts(tables.dictionary_entries(spark, tables_dir))


def _dictionary_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "dictionary")
    final, _, malformed = jobs.build_dictionary_versions(
        spark, tables.dictionary_lines(spark, tables_dir), tables.update_lines(spark, tables_dir), root,
    )
    jobs.report_malformed(malformed, f"{root}/malformed")
    return final


def app_dictionary_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the update batches in order, each version a new table; return the last one."""
    return _dictionary_store(spark, tables_dir)


def unresolved_app_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media.unresolved_apps(tables.typed(spark, tables_dir), tables.dictionary_entries(spark, tables_dir))


def app_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media.app_name_drift(tables.typed(spark, tables_dir), tables.dictionary_entries(spark, tables_dir))


# ---------------------------------------------------------------- regions

def geo_counts_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = jobs.materialize(geo.traffic_counts(tables.typed(spark, tables_dir)))
    jobs.files.write_json(counts, work_dir(spark, "geo-json"))
    return counts


def geo_counts_database_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = jobs.materialize(geo.traffic_counts(tables.typed(spark, tables_dir)))
    url, props = jdbc.session_jdbc_target(spark)
    jdbc.write_jdbc(counts, url, spark.conf.get("spark.adlens.jdbc.geoTable", "geo_counts"), props)
    return counts


def geo_counts_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = jobs.materialize(geo.traffic_counts(_typed_lines(spark, tables_dir)))
    jobs.files.write_delimited(counts, work_dir(spark, "geo-text"), ["provincename", "cityname"], ["cnt"])
    return counts


def city_ordinals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City ordinals per province; a 50-row preview is shown, ordered by province and ordinal."""
    report = jobs.materialize(geo.city_ordinals(tables.typed(spark, tables_dir)))
    jobs.show_preview(report, ["provincename", "city_ordinal"], 50)
    return report


def province_sorted_city_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = jobs.materialize(geo.traffic_counts(_typed_lines(spark, tables_dir)))
    line = F.format_string("(%s,(%s,%d))", "provincename", "cityname", "cnt")
    jobs.files.write_sorted_partitions(counts, work_dir(spark, "province-files"), "provincename",
                                       [F.desc("cnt"), F.asc("cityname")], line)
    return geo.ranked_city_counts(counts)


def count_by_province_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per province and city, written as SQL over the registered log view."""
    from adlens.sources.views import sql_traffic_counts

    return sql_traffic_counts(spark, tables.typed(spark, tables_dir))


def distinct_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provinces present in the log."""
    return geo.distinct_values(tables.typed(spark, tables_dir), "provincename")


def sort_cities_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All province and city counts, busiest first, ties broken by key."""
    return geo.by_traffic(geo.traffic_counts(tables.typed(spark, tables_dir)))


def top_cities_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.top_cities(tables.typed(spark, tables_dir), 3)


def city_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.city_traffic_share(tables.typed(spark, tables_dir))


def region_request_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and valid requests per region; a 20-row preview is shown."""
    report = jobs.materialize(kpis.request_funnel(tables.typed(spark, tables_dir)))
    jobs.show_preview(report, ["provincename", "cityname"], 20)
    return report


def region_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report: eleven standard metrics per province and city."""
    return kpis.kpis(tables.typed(spark, tables_dir), dialect="standard")


def log_record_kpi_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each kept log line adds to the eleven cascade metrics, to trace a region's totals to its lines."""
    flagged = ingest.typed_log(tables.lines(spark, tables_dir), keep=["line_id"])
    for add in (kpis.with_request_flags, kpis.with_bid_flags, kpis.with_ad_flags, kpis.with_media_flags, kpis.with_spend):
        flagged = add(flagged)
    return flagged.select("line_id", "provincename", "cityname", *kpis.METRICS)


def region_kpis_database_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = jobs.materialize(region_kpis(spark, tables_dir))
    url, props = jdbc.session_jdbc_target(spark)
    jdbc.write_jdbc(report, url, spark.conf.get("spark.adlens.jdbc.kpiTable", "region_kpis"), props)
    return report


def region_kpis_cascade_from_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpis(tables.typed(spark, tables_dir), dialect="cascade")


def region_kpis_cascade_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpis(_typed_lines(spark, tables_dir), dialect="cascade")


def combined_region_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard metrics over stored history plus newly ingested raw lines."""
    history = tables.typed(spark, tables_dir)
    fresh = _typed_lines(spark, tables_dir)
    return kpis.kpis(history.unionByName(fresh), dialect="standard")


def region_kpis_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.hourly_kpis(tables.typed(spark, tables_dir))


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_kpis(tables.typed(spark, tables_dir))


def province_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpis(tables.typed(spark, tables_dir), ["provincename"])


def app_region_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpis(tables.typed(spark, tables_dir), ["appid", "provincename"])


def order_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpis(tables.typed(spark, tables_dir), ["advertisersid", "adorderid"])


def isp_network_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpis(tables.typed(spark, tables_dir), ["ispname", "networkmannername"])


def terminal_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpis(tables.typed(spark, tables_dir), ["client", "devicetype", "osversion"])


def slot_type_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpis(tables.typed(spark, tables_dir), ["adspacetype"])


def region_kpi_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_rates(tables.typed(spark, tables_dir))


def dialect_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.dialect_reconciliation(tables.typed(spark, tables_dir))


def winprice_summary_by_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.winprice_summary(tables.typed(spark, tables_dir), "adspacetype")


# ---------------------------------------------------------------- media

def media_request_report_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request funnel per app name filled from the dictionary file; one text file written."""
    report = jobs.export_media_requests_broadcast(
        _typed_lines(spark, tables_dir), tables.dictionary_lines(spark, tables_dir), work_dir(spark, "media-file")
    )
    return report


def media_request_report_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request funnel per app name filled from the lasting dictionary; misses stay NULL."""
    store = _dictionary_store(spark, tables_dir)
    return jobs.export_media_requests_store(_typed_lines(spark, tables_dir), store, work_dir(spark, "media-store"))


def media_kpis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard metrics per (appid, dictionary-first name); a 20-row preview is shown."""
    report = jobs.materialize(
        jobs.media_kpis_with_duplicates(_typed_lines(spark, tables_dir), tables.dictionary_lines(spark, tables_dir))
    )
    jobs.show_preview(report, ["appid", "newname"], 20)
    return report


def media_kpis_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.media_kpis_current(tables.typed(spark, tables_dir), tables.dictionary_entries(spark, tables_dir))


def top_apps_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five apps with most effective impressions per province, by resolved name, ties kept.

    Impressions are counted per (province, appid, appname) first; names are
    resolved on those counts and summed again per resolved name.
    """
    log = tables.typed(spark, tables_dir)
    shown = (F.col("requestmode") == 2) & (F.col("iseffective") == 1)
    pairs = log.where(shown).groupBy("provincename", "appid", "appname").agg(F.count("*").alias("n"))
    current = latest_entries(tables.dictionary_entries(spark, tables_dir))
    named = media.fill_app_names(pairs, current, default=media.UNKNOWN_APP)
    counts = named.groupBy("provincename", "app_name").agg(F.sum("n").alias("impressions"))
    return geo.rank_within(counts, ["provincename"], "impressions").where(F.col("rank") <= 5)


def enrich_log_with_app_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed log once with a resolved ``app_name`` on every record."""
    out = work_dir(spark, "enriched-log")
    current = latest_entries(tables.dictionary_entries(spark, tables_dir))
    enriched = media.fill_app_names(tables.typed(spark, tables_dir), current, default=media.UNKNOWN_APP, spread_by="sessionid")
    jobs.files.write_parquet(enriched, out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- devices

def device_tag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.export_device_tags(_typed_lines(spark, tables_dir), work_dir(spark, "device-tags"))


def device_tag_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.device_tag_profiles(tables.typed(spark, tables_dir))


def devices_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.devices_per_group(tables.typed(spark, tables_dir))


def device_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.device_activity_span(tables.typed(spark, tables_dir))


def app_daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.app_daily_devices(tables.typed(spark, tables_dir))


def heavy_devices_top100(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.heavy_devices(tables.typed(spark, tables_dir), 100)


def session_funnel_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.session_funnel(tables.typed(spark, tables_dir))


def device_id_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.device_id_sources(tables.typed(spark, tables_dir))


# ---------------------------------------------------------------- approximate

def approx_devices_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_devices(tables.typed(spark, tables_dir))


def approx_devices_per_app_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_devices_per_app_day(tables.typed(spark, tables_dir))


def approx_winprice_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.winprice_quantiles(tables.typed(spark, tables_dir))


def approx_top_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_hitters(tables.typed(spark, tables_dir), "appid", 0.01)



# ---------------------------------------------------------------- identity

def device_identity_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adlens.operators.identity import identity_graph

    return identity_graph(tables.typed(spark, tables_dir))


def device_identity_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adlens.operators.identity import identity_tags

    return identity_tags(tables.typed(spark, tables_dir))


# ---------------------------------------------------------------- models and samples

def click_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored effective impressions: the learned chance that the session goes on to a click."""
    from adlens.operators.models import click_propensity

    return click_propensity(tables.typed(spark, tables_dir))


def device_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adlens.operators.models import device_segments as segments

    return segments(tables.typed(spark, tables_dir))


def bot_device_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adlens.operators.models import bot_devices

    return bot_devices(tables.typed(spark, tables_dir))


def sampled_region_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard regional metrics estimated from a 10% sample, with standard errors."""
    from adlens.operators.sampling import sampled_kpis

    return sampled_kpis(tables.typed(spark, tables_dir), fraction=0.1)


# ---------------------------------------------------------------- app coverage

def app_hourly_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cascade request funnel per resolved app name and request hour, from the typed log.

    The name is the record's own if not empty, else the dictionary's current
    name, else '不明确'. Records are counted per (appid, appname, hour) first,
    so the dictionary join sees distinct triples.
    """
    from adlens.functions.metrics import metric_aggregates
    from adlens.functions.timeparse import request_hour

    counts = ["raw_requests", "valid_requests", "ad_requests"]
    log = tables.typed(spark, tables_dir).withColumn("request_hour", request_hour())
    per_app = log.groupBy("appid", "appname", "request_hour").agg(*metric_aggregates("cascade", counts))
    current = latest_entries(tables.dictionary_entries(spark, tables_dir))
    named = media.fill_app_names(per_app, current, default=media.UNKNOWN_APP)
    return named.groupBy("app_name", "request_hour").agg(*[F.sum(c).alias(c) for c in counts])


def dictionary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request day: records and effective impressions, and the share whose app id the dictionary knows."""
    from adlens.functions.timeparse import request_day

    log = tables.typed(spark, tables_dir)
    shown = (F.col("requestmode") == 2) & (F.col("iseffective") == 1)
    per_app = log.groupBy("appid", request_day().alias("request_day")).agg(
        F.count("*").alias("rows"), F.count_if(shown).alias("impressions"))
    known = tables.dictionary_entries(spark, tables_dir).select("appid").distinct().withColumn("known", F.lit(True))
    flagged = per_app.join(known, "appid", "left")
    hit = F.col("known").isNotNull()
    totals = flagged.groupBy("request_day").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(hit, F.col("rows")).otherwise(0)).alias("resolved_rows"),
        F.sum("impressions").alias("impressions"),
        F.sum(F.when(hit, F.col("impressions")).otherwise(0)).alias("resolved_impressions"),
    )
    return totals.select(
        "request_day", "rows", "resolved_rows", (F.col("resolved_rows") / F.col("rows")).alias("row_share"),
        "impressions", "resolved_impressions",
        F.when(F.col("impressions") > 0, F.col("resolved_impressions") / F.col("impressions")).alias("impression_share"),
    )


# ---------------------------------------------------------------- campaigns

def order_reach_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.reach_and_frequency(tables.typed(spark, tables_dir))


def order_spend_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.spend_pacing(tables.typed(spark, tables_dir))


def keyword_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.keyword_performance(tables.typed(spark, tables_dir))


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.device_retention(tables.typed(spark, tables_dir))


def device_tag_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.tag_changes(tables.typed(spark, tables_dir))


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.click_attribution(ingest.typed_log(tables.lines(spark, tables_dir), keep=["line_id"]))


def campaign_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.campaign_totals(tables.typed(spark, tables_dir))


def spend_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.spend_anomalies(tables.typed(spark, tables_dir))


def placement_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.placement_contribution(tables.typed(spark, tables_dir))


# ---------------------------------------------------------------- audiences and bids

def device_audience_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audiences.audience_profile(tables.typed(spark, tables_dir))


def order_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audiences.audience_overlap(tables.typed(spark, tables_dir))


def lookalike_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices like those that clicked the ads of the advertiser with most clicking devices."""
    return audiences.lookalikes(tables.typed(spark, tables_dir))


def bid_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bidding.win_chances(tables.typed(spark, tables_dir))


def app_dictionary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dictionary.name_history(tables.dictionary_entries(spark, tables_dir), tables.update_entries(spark, tables_dir))


def session_path_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.frequent_paths(tables.typed(spark, tables_dir))


# ---------------------------------------------------------------- operations

def nightly_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run for each date on which lines arrived, and what each run corrected."""
    lines, folder = tables.lines(spark, tables_dir), work_dir(spark, "nightly")
    for day in nightly.arrival_days(lines):
        nightly.run_night(lines, day, folder)
    return nightly.read_changes(spark, folder)


def advertiser_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.bill_advertisers(tables.lines(spark, tables_dir), work_dir(spark, "billing"))


def device_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase every device whose IMEI ends in 77, a stand-in for the people who asked for it."""
    log = tables.typed(spark, tables_dir)
    return jobs.erase_devices(log, log.where("imei LIKE '%77'").select("imei"), work_dir(spark, "erased-log"))


def inventory_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.request_forecast(tables.typed(spark, tables_dir))
