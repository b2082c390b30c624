"""Jobs: read stored inputs, build a report and write it to a sink.

Each job takes its input and output locations as arguments and returns the
report it wrote, so callers can chain or inspect it. Reports that feed more
than one sink are checkpointed first, so the input is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.metrics import metric_aggregates
from adlens.operators import dictionary as dict_ops
from adlens.operators import billing, erasure, geo, ingest, media
from adlens.operators.devices import device_tag_lines, device_tags
from adlens.operators.kpis import kpis
from adlens.session import checkpoint_dir
from adlens.sinks import files, jdbc
from adlens.sinks.keyvalue import write_key_values
from adlens.sources.dictionary import latest_entries, parse_dictionary

REQUEST_COUNTS = ["raw_requests", "valid_requests", "ad_requests"]


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def preview(df: DataFrame, order: list[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows of a report in a stated order."""
    return df.orderBy(*order).limit(n)


def show_preview(df: DataFrame, order: list[str | Column], n: int = 20) -> None:
    preview(df, order, n).show(n, truncate=False)


# ---------------------------------------------------------------- ingest

def ingest_lines(lines: DataFrame, output: str, longitude_name: str = "longitude",
                 mode: str = "error", quarantine: str | None = None) -> DataFrame:
    """Raw lines to the typed log; optionally keep the dropped lines in ``quarantine``."""
    typed = ingest.typed_log(lines, longitude_name)
    files.write_parquet(typed, output, mode=mode)
    if quarantine is not None:
        files.write_parquet(ingest.rejected_lines(lines), quarantine, mode=mode)
    return typed


def write_quarantine(lines: DataFrame, output: str, mode: str = "error") -> DataFrame:
    rejected = ingest.rejected_lines(lines)
    files.write_parquet(rejected, output, mode=mode)
    return rejected


# ---------------------------------------------------------------- regions

def export_geo_counts_json(log: DataFrame, output: str) -> DataFrame:
    """Counts per province and city as JSON lines under province and city folders."""
    counts = geo.traffic_counts(log)
    files.write_json(counts, output, by=("provincename", "cityname"), mode="overwrite")
    return counts


def export_geo_counts_jdbc(log: DataFrame, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    counts = geo.traffic_counts(log)
    jdbc.write_jdbc(counts, url, table, properties)
    return counts


def export_geo_counts_text(typed_lines: DataFrame, output: str) -> DataFrame:
    """Counts per province and city as ``province⇥city⇥count`` lines."""
    counts = geo.traffic_counts(typed_lines)
    files.write_delimited(counts, output, ["provincename", "cityname"], ["cnt"], mode="overwrite")
    return counts


def export_province_files(typed_lines: DataFrame, output: str) -> DataFrame:
    """One file per province, cities by descending count, lines ``(province,(city,count))``."""
    counts = geo.traffic_counts(typed_lines)
    line = F.format_string("(%s,(%s,%d))", "provincename", "cityname", "cnt")
    files.write_sorted_partitions(counts, output, "provincename", [F.desc("cnt"), F.asc("cityname")], line)
    return geo.ranked_city_counts(counts)


def export_region_kpis_jdbc(log: DataFrame, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    report = kpis(log, dialect="standard")
    jdbc.write_jdbc(report, url, table, properties)
    return report


# ---------------------------------------------------------------- media

def media_request_counts(typed_lines: DataFrame, dictionary: DataFrame, default: str | None) -> DataFrame:
    """Cascade request funnel per resolved app name.

    Records are reduced to one row per (appid, appname) before names are
    resolved, so the dictionary join touches distinct pairs, not records.
    """
    pairs = (
        media.identified_apps(typed_lines)
        .groupBy("appid", "appname")
        .agg(*metric_aggregates("cascade", REQUEST_COUNTS))
    )
    named = media.fill_app_names(pairs, dictionary, default=default)
    return named.groupBy("app_name").agg(*[F.sum(c).alias(c) for c in REQUEST_COUNTS])


def export_media_requests_broadcast(typed_lines: DataFrame, dictionary_lines: DataFrame, output: str) -> DataFrame:
    """Names filled from the dictionary file; one text file of ``(name,List(r, v, a))`` lines."""
    current = latest_entries(parse_dictionary(dictionary_lines).entries)
    report = materialize(media_request_counts(typed_lines, current, media.UNKNOWN_APP))
    line = F.format_string("(%s,%s)", F.col("app_name"), files.vector_text(REQUEST_COUNTS))
    files.write_formatted(report, output, line, mode="overwrite", single_file=True)
    return report


def export_media_requests_store(typed_lines: DataFrame, store: DataFrame, output: str) -> DataFrame:
    """Names filled from the lasting dictionary, misses NULL; ``name⇥r,v,a`` in one file.

    Fails if ``output`` exists.
    """
    report = materialize(media_request_counts(typed_lines, store.select("appid", "appname"), None))
    lines = files.delimited_lines(report, ["app_name"], REQUEST_COUNTS, as_double=True)
    files.write_text(lines, output, mode="error", single_file=True)
    return report


def media_kpis_with_duplicates(typed_lines: DataFrame, dictionary_lines: DataFrame) -> DataFrame:
    """Standard metrics per (appid, dictionary-first name); duplicate ids multiply records."""
    entries = parse_dictionary(dictionary_lines).entries
    pairs = typed_lines.groupBy("appid", "appname").agg(*metric_aggregates("standard"))
    named = media.override_app_names(pairs, entries)
    return named.groupBy("appid", "newname").agg(*_resum())


def _resum() -> list[Column]:
    from adlens.functions.metrics import METRICS

    return [F.sum(m).alias(m) for m in METRICS]


def media_kpis_current(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Standard metrics per (appid, current dictionary name, else log name)."""
    pairs = log.groupBy("appid", "appname").agg(*metric_aggregates("standard"))
    named = media.resolve_current_names(pairs, entries)
    return named.groupBy("appid", "newname").agg(*_resum())


def export_device_tags(typed_lines: DataFrame, output: str) -> DataFrame:
    tags = materialize(device_tags(typed_lines))
    files.write_text(device_tag_lines(tags), output, mode="overwrite")
    return tags


# ---------------------------------------------------------------- dictionary store

def build_dictionary_versions(spark: SparkSession, dictionary_lines: DataFrame, update_lines: DataFrame,
                              root: str) -> tuple[DataFrame, list[str], DataFrame]:
    """Write the file's version, then one new version per update batch, in batch order.

    Returns the final version (read back), the version paths and the
    malformed lines of file and updates. Each version is its own table, so a
    version is never overwritten while it is being read.
    """
    file_parse = parse_dictionary(dictionary_lines)
    upd_parse = parse_dictionary(update_lines)
    paths = [f"{root}/version=0"]
    files.write_parquet(dict_ops.initial_version(file_parse.entries), paths[0])
    batches = [r[0] for r in upd_parse.entries.select("batch").distinct().orderBy("batch").collect()]
    for b in batches:
        current = spark.read.parquet(paths[-1])
        nxt = dict_ops.apply_batch(current, upd_parse.entries.where(F.col("batch") == b), int(b))
        paths.append(f"{root}/version={len(paths)}")
        files.write_parquet(nxt, paths[-1])
    malformed = file_parse.malformed.withColumn("batch", F.lit(0)).unionByName(
        upd_parse.malformed.withColumn("batch", F.col("batch").cast("int"))
    )
    final = spark.read.parquet(paths[-1]).select("appid", "appname", "source_batch")
    return final, paths, malformed


def report_malformed(malformed: DataFrame, output: str | None = None) -> int:
    """Count dictionary lines without a colon, log the count and keep them in ``output``."""
    import logging

    if output is not None:
        files.write_parquet(malformed, output, mode="overwrite")
        count = malformed.sparkSession.read.parquet(output).count()
    else:
        count = malformed.count()
    logging.getLogger(__name__).warning("%d dictionary lines without a colon", count)
    return count


def publish_dictionary(store: DataFrame, client_factory) -> DataFrame:
    """Write every (appid, appname) pair of the final dictionary to a key-value store."""
    pairs = store.select("appid", "appname")
    write_key_values(pairs, "appid", "appname", client_factory)
    return pairs


# ---------------------------------------------------------------- billing and erasure

def bill_advertisers(lines: DataFrame, folder: str) -> DataFrame:
    """Write one invoice per advertiser to ``folder/invoices``, and wins without a finite price to ``folder/review``."""
    spark, won = lines.sparkSession, materialize(billing.won_ads(lines))
    invoices = billing.invoices(won).repartition("advertisersid").sortWithinPartitions("advertisersid", "adorderid")
    invoices.write.partitionBy("advertisersid").json(f"{folder}/invoices")
    files.write_parquet(won.where(~billing.has_price()), f"{folder}/review")
    stored = spark.read.schema(f"{billing.INVOICE}, advertisersid int").json(f"{folder}/invoices")
    return stored.select("advertisersid", *(c for c in stored.columns if c != "advertisersid"))


def erase_devices(log: DataFrame, requests: DataFrame, output: str) -> DataFrame:
    """Write the log without the people who asked for it to ``output``, and return what was erased per identity group.

    The written log is searched once more. A covered record that is left in it is an error.
    """
    found = erasure.find_covered(log, requests)
    files.write_parquet(erasure.without_covered(log, found.hits), output)
    left = erasure.covered(log.sparkSession.read.schema(log.schema).parquet(output), found.marks)
    if not left.isEmpty():
        raise RuntimeError(f"covered records are left in {output}")
    return erasure.erasure_report(found)
