"""Path-to-path job entry points, one per report job, and a command line for them.

Each function takes a session plus input and output locations, so it can be
scheduled as a batch step; ``python -m adlens.plans.commands <job> <paths…>``
runs one from a shell or ``spark-submit``. Raw log input is either a stored
line table (Parquet) or text files, plain or bzip2 (``--text``).
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import geo, ingest, kpis
from adlens.plans import jobs
from adlens.sinks import jdbc
from adlens.sinks.keyvalue import client_factory
from adlens.sources.dictionary import parse_dictionary, read_dictionary_lines, read_dictionary_text
from adlens.sources.logs import read_line_table, read_log_folders, read_text_lines, read_typed_log

log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """Raw lines from a line table, or from text files with a per-file position as ``line_id``."""
    if not text:
        return read_line_table(spark, path)
    return read_text_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_id"), "source_file",
        F.current_timestamp().alias("received_at"), "value",
    )


def read_dictionary(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    return read_dictionary_text(spark, path) if text else read_dictionary_lines(spark, path)


def ingest_job(spark, lines_path, output, longitude_name="longitude", quarantine=None, text=False):
    """Raw lines to the typed table (fails if ``output`` exists); short lines optionally quarantined."""
    return jobs.ingest_lines(read_lines(spark, lines_path, text), output, longitude_name, quarantine=quarantine)


def kpi_extract_job(spark, files_path, output):
    """Extract the regional reports' fields from log files in ``dt=…/hour=…`` folders, plain or compressed."""
    ingest.kpi_extract(read_log_folders(spark, files_path)).write.parquet(output)
    return spark.read.parquet(output)


def geo_counts_json_job(spark, typed_path, output):
    """Counts per province and city as JSON under province and city folders, replacing ``output``."""
    return jobs.export_geo_counts_json(read_typed_log(spark, typed_path), output)


def geo_counts_jdbc_job(spark, typed_path, url, table, properties=None):
    return jobs.export_geo_counts_jdbc(read_typed_log(spark, typed_path), url, table, properties or {})


def geo_counts_text_job(spark, lines_path, output, text=False):
    return jobs.export_geo_counts_text(ingest.typed_log(read_lines(spark, lines_path, text)), output)


def city_ordinals_job(spark, typed_path, rows=50):
    report = geo.city_ordinals(read_typed_log(spark, typed_path))
    jobs.show_preview(report, ["provincename", "city_ordinal"], rows)
    return report


def province_files_job(spark, lines_path, output, text=False):
    return jobs.export_province_files(ingest.typed_log(read_lines(spark, lines_path, text)), output)


def request_funnel_job(spark, typed_path, rows=20):
    report = kpis.request_funnel(read_typed_log(spark, typed_path))
    jobs.show_preview(report, ["provincename", "cityname"], rows)
    return report


def region_kpis_jdbc_job(spark, typed_path, url, table, properties=None):
    return jobs.export_region_kpis_jdbc(read_typed_log(spark, typed_path), url, table, properties or {})


def cascade_kpis_job(spark, path, from_text_lines=False, text=False, rows=20):
    source = (ingest.typed_log(read_lines(spark, path, text)) if from_text_lines
              else read_typed_log(spark, path))
    report = kpis.kpis(source, dialect="cascade")
    jobs.show_preview(report, ["provincename", "cityname"], rows)
    return report


def media_file_job(spark, lines_path, dictionary_path, output, text=False):
    """Request funnel per app name filled from the dictionary file, one text file in ``output``."""
    return jobs.export_media_requests_broadcast(
        ingest.typed_log(read_lines(spark, lines_path, text)), read_dictionary(spark, dictionary_path, text), output)


def media_store_job(spark, lines_path, store_path, output, text=False):
    """Request funnel per app name filled from the lasting dictionary; fails if ``output`` exists."""
    return jobs.export_media_requests_store(
        ingest.typed_log(read_lines(spark, lines_path, text)), spark.read.parquet(store_path), output)


def media_kpis_job(spark, lines_path, dictionary_path, text=False, rows=20):
    report = jobs.media_kpis_with_duplicates(
        ingest.typed_log(read_lines(spark, lines_path, text)), read_dictionary(spark, dictionary_path, text))
    jobs.show_preview(report, ["appid", "newname"], rows)
    return report


def device_tags_job(spark, lines_path, output, text=False):
    return jobs.export_device_tags(ingest.typed_log(read_lines(spark, lines_path, text)), output)


def dictionary_parse_job(spark, dictionary_path, output, text=False, strict=False):
    """Write the dictionary's entries to ``output``; with ``strict``, a line without a colon fails the job."""
    entries = parse_dictionary(read_dictionary(spark, dictionary_path, text), strict=strict).entries
    entries.write.parquet(output)
    return spark.read.parquet(output)


def dictionary_upsert_job(spark, dictionary_path, updates_path, root):
    """Write the dictionary's versions under ``root``; returns the final one."""
    final, paths, malformed = jobs.build_dictionary_versions(
        spark, read_dictionary_lines(spark, dictionary_path), read_dictionary_lines(spark, updates_path), root)
    jobs.report_malformed(malformed, f"{root}/malformed")
    return final


def dictionary_publish_job(spark, store_path, client):
    """Publish a dictionary version's pairs to the store that the factory ``client`` (``module:function``) opens."""
    return jobs.publish_dictionary(spark.read.parquet(store_path), client_factory(client))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adlens", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--text", action="store_true", help="raw input is text files, not a line table")
    parser.add_argument("--strict", action="store_true", help="dictionary-parse fails on a line without a colon")
    parser.add_argument("--longitude-name", default="longitude")
    parser.add_argument("--quarantine")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"adlens-{args.job}").getOrCreate()
    p = args.paths
    runners = {
        "ingest": lambda: ingest_job(spark, p[0], p[1], args.longitude_name, args.quarantine, args.text),
        "kpi-extract": lambda: kpi_extract_job(spark, p[0], p[1]),
        "geo-json": lambda: geo_counts_json_job(spark, p[0], p[1]),
        "geo-jdbc": lambda: geo_counts_jdbc_job(spark, p[0], *jdbc_target(spark, p)),
        "geo-text": lambda: geo_counts_text_job(spark, p[0], p[1], args.text),
        "city-ordinals": lambda: city_ordinals_job(spark, p[0]),
        "province-files": lambda: province_files_job(spark, p[0], p[1], args.text),
        "request-funnel": lambda: request_funnel_job(spark, p[0]),
        "region-kpis-jdbc": lambda: region_kpis_jdbc_job(spark, p[0], *jdbc_target(spark, p)),
        "cascade-kpis": lambda: cascade_kpis_job(spark, p[0]),
        "cascade-kpis-text": lambda: cascade_kpis_job(spark, p[0], True, args.text),
        "media-file": lambda: media_file_job(spark, p[0], p[1], p[2], args.text),
        "media-store": lambda: media_store_job(spark, p[0], p[1], p[2], args.text),
        "media-kpis": lambda: media_kpis_job(spark, p[0], p[1], args.text),
        "device-tags": lambda: device_tags_job(spark, p[0], p[1], args.text),
        "dictionary-parse": lambda: dictionary_parse_job(spark, p[0], p[1], args.text, args.strict),
        "dictionary-upsert": lambda: dictionary_upsert_job(spark, p[0], p[1], p[2]),
        "dictionary-publish": lambda: dictionary_publish_job(spark, p[0], p[1]),
    }
    if args.job not in runners:
        parser.error(f"unknown job {args.job!r}; one of {', '.join(runners)}")
    runners[args.job]()


def jdbc_target(spark: SparkSession, paths: list[str]) -> tuple[str, str, dict[str, str]]:
    """``<url> <table>`` from the command line, credentials from the session settings."""
    _, props = jdbc.session_jdbc_target(spark)
    props = {k: v for k, v in props.items() if not (k == "driver" and v == jdbc.EMBEDDED_DRIVER)}
    return paths[1], paths[2], props


if __name__ == "__main__":
    main()
