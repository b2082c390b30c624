"""Per-device reports: ad-slot tags, activity, reach and identifier sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.devices import device_id, device_id_source, slot_tag
from adlens.functions.timeparse import request_day, request_time
from adlens.session import checkpoint_dir
from adlens.schema import GEO


def with_device_id(log: DataFrame, name: str = "device_id") -> DataFrame:
    return log.withColumn(name, device_id())


def with_slot_tag(log: DataFrame, name: str = "tag") -> DataFrame:
    return log.withColumn(name, slot_tag())


def identified_devices(log: DataFrame) -> DataFrame:
    """Records that carry a device id."""
    return log.where(F.col("device_id").isNotNull())


def device_tags(log: DataFrame) -> DataFrame:
    """Records per (device, ad-slot tag); records without a device id are dropped."""
    tagged = identified_devices(with_slot_tag(with_device_id(log)))
    return tagged.groupBy("device_id", "tag").agg(F.count("*").alias("cnt"))


def device_tag_lines(tags: DataFrame) -> DataFrame:
    """Render tag counts as export lines ``device,LC01->2``."""
    return tags.select(F.format_string("%s,%s->%d", "device_id", "tag", "cnt").alias("value"))


def tag_profiles(tagged: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: its records and a map from tag to records.

    Records are first counted per (key, tag); a NULL tag only adds to ``rows``.
    The map has at most one entry per ad-slot type, so it stays small.
    """
    per_tag = tagged.groupBy(key, "tag").agg(F.count("*").alias("cnt"))
    return per_tag.groupBy(key).agg(
        F.sum("cnt").alias("rows"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("tag").isNotNull(), F.struct("tag", "cnt")))
        ).alias("tags"),
    )


def device_tag_profiles(log: DataFrame) -> DataFrame:
    tagged = identified_devices(with_slot_tag(with_device_id(log)))
    return tag_profiles(tagged, "device_id")


def devices_per_group(log: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Records and exact distinct devices per group."""
    keys = GEO if by is None else by
    return with_device_id(log).groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.count_distinct("device_id").alias("devices"),
    )


def device_activity_span(log: DataFrame) -> DataFrame:
    """First and last request time, records and distinct apps per device."""
    devices = identified_devices(with_device_id(log)).withColumn("_t", request_time())
    app = F.when(F.col("appid") != "", F.col("appid"))
    return devices.groupBy("device_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct(app).alias("apps"),
        F.min("_t").alias("earliest_seen"),
        F.max("_t").alias("latest_seen"),
    )


def app_daily_devices(log: DataFrame) -> DataFrame:
    """Distinct devices and records per app id and request day."""
    devices = identified_devices(with_device_id(log)).withColumn("request_day", request_day())
    return devices.groupBy("appid", "request_day").agg(
        F.count_distinct("device_id").alias("devices"),
        F.count("*").alias("rows"),
    )


def heavy_devices(log: DataFrame, n: int = 100) -> DataFrame:
    """Devices ranked by record count, every device with rank <= ``n`` kept.

    Ranking all devices with one window would sort them in a single task.
    Instead the distinct record counts are tallied; only the ``n`` largest
    counts can carry a rank <= ``n``, and those few rows get their rank from
    a running sum of how many devices hold each larger count. The table of
    devices is used twice and therefore stored, so the log is read once.
    """
    checkpoint_dir(log.sparkSession)
    ip = F.when(F.col("ip") != "", F.col("ip"))
    per_device = identified_devices(with_device_id(log)).groupBy("device_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct(ip).alias("distinct_ips"),
    ).checkpoint(eager=True)
    tallies = (
        per_device.groupBy("rows").agg(F.count("*").alias("devices"))
        .orderBy(F.desc("rows")).limit(n)
    )
    above = Window.orderBy(F.desc("rows")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        tallies.withColumn("rank", (F.coalesce(F.sum("devices").over(above), F.lit(0)) + 1).cast("int"))
        .where(F.col("rank") <= n)
        .select("rows", "rank")
    )
    # ``ranks`` holds at most ``n`` rows, so broadcasting it is bounded.
    return per_device.join(F.broadcast(ranks), "rows").select("device_id", "rows", "rank", "distinct_ips")


def session_funnel(log: DataFrame) -> DataFrame:
    """Per app id: distinct sessions, and those that reached request, impression and click.

    Records are reduced to one row per (app, session) before counting, so a
    busy app never sends its raw records through one task.
    """
    rm = F.col("requestmode")
    sessions = log.groupBy("appid", "sessionid").agg(
        F.max((rm == 1).cast("int")).alias("r"),
        F.max((rm == 2).cast("int")).alias("s"),
        F.max((rm == 3).cast("int")).alias("c"),
    )
    return sessions.groupBy("appid").agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("r") == 1).alias("requested"),
        F.count_if(F.col("s") == 1).alias("shown"),
        F.count_if(F.col("c") == 1).alias("clicked"),
    )


def device_id_sources(log: DataFrame) -> DataFrame:
    """Records per client platform and the identifier column that supplies the device id."""
    return log.groupBy("client", device_id_source().alias("id_source")).agg(F.count("*").alias("rows"))
