"""App names: resolving them through the dictionary and reporting per app.

Three name policies exist, all left outer equi-joins on ``appid``:

* :func:`fill_app_names` keeps the log's own name and fills an empty one from
  the dictionary; a miss gives a default (``'不明确'``, "unknown") or NULL.
* :func:`override_app_names` prefers the dictionary name and keeps the log
  name on a miss; duplicate dictionary ids multiply log rows.
* :func:`resolve_current_names` prefers the current (deduplicated) dictionary
  name and keeps the log name on a miss.

Spark broadcasts the dictionary when its measured size allows; otherwise it
joins by shuffle. Spark doesn't split a hot app id there, because the dictionary
is itself grouped by id, so single records are dealt over several tasks
(``spread_by``) and reports join counts instead of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.metrics import metric_aggregates
from adlens.operators.skew import join_hot
from adlens.sources.dictionary import latest_entries

UNKNOWN_APP = "不明确"  # "unknown": the name given to apps the dictionary does not know


def identified_apps(log: DataFrame) -> DataFrame:
    """Drop records whose app id and app name are both ''."""
    both_empty = (F.col("appid") == "") & (F.col("appname") == "")
    return log.where(~F.coalesce(both_empty, F.lit(False)))


def fill_app_names(
    log: DataFrame, dictionary: DataFrame, default: str | None = UNKNOWN_APP, name: str = "app_name",
    spread_by: str | None = None,
) -> DataFrame:
    """Add ``name``: the log's app name if not empty, else the dictionary name, else ``default``.

    ``dictionary`` must hold one row per app id (see :func:`latest_entries`);
    a dictionary name of '' is a hit. The row count of ``log`` is unchanged.

    With ``spread_by``, a column that differs between records, the records of one
    app are dealt over several tasks. Single records need this where a few apps
    hold most of them; counts per app don't.
    """
    d = dictionary.select("appid", F.col("appname").alias("_d_appname"))
    joined = join_hot(log, d, ["appid"], spread_by, "left") if spread_by else log.join(d, "appid", "left")
    resolved = F.coalesce(F.nullif(F.col("appname"), F.lit("")), F.col("_d_appname"), F.lit(default))
    return joined.select(*log.columns, resolved.alias(name))


def override_app_names(log: DataFrame, dictionary: DataFrame, name: str = "newname") -> DataFrame:
    """Add ``name``: the dictionary name when the app id is listed, else the log name.

    Every dictionary line with a matching id pairs with the record, so
    duplicate ids multiply records.
    """
    d = dictionary.select(F.col("appid").alias("_d_appid"), F.col("appname").alias("_d_appname"))
    joined = log.join(d, log["appid"] == d["_d_appid"], "left")
    resolved = F.when(F.col("_d_appid").isNotNull(), F.col("_d_appname")).otherwise(F.col("appname"))
    return joined.withColumn(name, resolved).drop("_d_appid", "_d_appname")


def resolve_current_names(log: DataFrame, entries: DataFrame, name: str = "newname") -> DataFrame:
    """Add ``name``: the current dictionary name of the app id, else the log name."""
    return override_app_names(log, latest_entries(entries), name)


def media_requests(named_log: DataFrame, name: str = "app_name") -> DataFrame:
    """Cascade request funnel per resolved app name."""
    return named_log.groupBy(name).agg(
        *metric_aggregates("cascade", ["raw_requests", "valid_requests", "ad_requests"])
    )


def dictionary_conflicts(entries: DataFrame) -> DataFrame:
    """App ids whose lines carry two or more distinct names."""
    return (
        entries.groupBy("appid")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("appname").alias("n_names"),
            F.array_sort(F.collect_set("appname")).alias("names"),
            F.max_by("appname", "position").alias("current_name"),
        )
        .where(F.col("n_names") >= 2)
    )


def unresolved_apps(log: DataFrame, entries: DataFrame) -> DataFrame:
    """App ids in the log that no dictionary line names, with their traffic.

    The log is aggregated per app id first, so the anti join sees one row per id.
    """
    per_app = (
        log.where(F.col("appid").isNotNull() & (F.col("appid") != ""))
        .groupBy("appid")
        .agg(
            F.count("*").alias("rows"),
            F.count_if((F.col("requestmode") == 2) & (F.col("iseffective") == 1)).alias("impressions"),
        )
    )
    known = entries.select("appid").distinct()
    return per_app.join(known, "appid", "left_anti")


def app_name_drift(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Log app names that differ from the dictionary's current name for the same id.

    Records are first reduced to (appid, appname) counts, so the join carries
    one row per distinct pair rather than one per record.
    """
    pairs = (
        log.where(F.col("appname").isNotNull() & (F.col("appname") != "") & F.col("appid").isNotNull())
        .groupBy("appid", F.col("appname").alias("log_appname"))
        .agg(F.count("*").alias("rows"))
    )
    current = latest_entries(entries).select("appid", F.col("appname").alias("dictionary_appname"))
    return (
        pairs.join(current, "appid", "inner")
        .where(F.col("log_appname") != F.col("dictionary_appname"))
        .select("appid", "log_appname", "dictionary_appname", "rows")
    )
