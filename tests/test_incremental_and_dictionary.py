"""Incremental ingest once per file, and dictionary versions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adlens.operators import dictionary as dict_ops
from adlens.operators.ingest import typed_log
from adlens.plans import incremental, jobs
from adlens.sources.dictionary import parse_dictionary
from tests.conftest import assert_same_rows, data_dir, rows


def test_incremental_ingest_takes_each_file_once_and_survives_a_stop(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('odd')}/adlog_lines.parquet")
    arrivals, table, checkpoint = (f"{scratch}/{name}" for name in ("arrivals", "table", "checkpoint"))
    for part in range(3):
        lines.where(F.pmod(F.hash("source_file"), F.lit(3)) == part).write.mode("append").parquet(arrivals)
        incremental.ingest_new_files(spark, arrivals, table, checkpoint)
        # As if the run stopped after writing its rows but before recording that it was done.
        os.remove(f"{checkpoint}/commits/{part}")
        os.remove(f"{checkpoint}/commits/.{part}.crc")
        incremental.ingest_new_files(spark, arrivals, table, checkpoint)
    files = len(os.listdir(table))
    incremental.ingest_new_files(spark, arrivals, table, checkpoint)
    assert len(os.listdir(table)) == files
    assert_same_rows(rows(incremental.read_ingested(spark, table).drop("source_file")), rows(typed_log(lines)))


def test_dictionary_versions_match_one_pass_merge(spark, scratch):
    d = data_dir("odd")
    file_lines = spark.read.parquet(f"{d}/appdict_lines.parquet")
    update_lines = spark.read.parquet(f"{d}/appdict_updates.parquet")
    final, paths, malformed = jobs.build_dictionary_versions(spark, file_lines, update_lines, f"{scratch}/dict")
    assert len(paths) == 1 + update_lines.select("batch").distinct().count()
    closed = dict_ops.merged_dictionary(parse_dictionary(file_lines).entries, parse_dictionary(update_lines).entries)
    assert_same_rows(rows(final), rows(closed.select("appid", "appname", "source_batch")))
    assert malformed.count() == file_lines.where(~F.col("value").contains(":")).count() + \
        update_lines.where(~F.col("value").contains(":")).count()
    # Applying the last batch again changes nothing.
    last = spark.read.parquet(paths[-1])
    again = dict_ops.apply_batch(last, parse_dictionary(update_lines).entries.where(F.col("batch") == 3), 3)
    assert_same_rows(rows(again.select("appid", "appname", "source_batch")), rows(final))
