"""Path-to-path job entry points, with raw input as bzip2 text files."""

from __future__ import annotations

import bz2
import glob
import os

import pytest

from adlens.operators import ingest, kpis
from adlens.plans import commands
from tests.conftest import assert_same_rows, rows
from tests.golden import DICTIONARY_LINES, golden_lines


def _write_bz2(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with bz2.open(path, "wt", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(lines) + "\r\n")


def test_text_ingest_then_reports(spark, scratch):
    raw = [r.value for r in golden_lines(spark).orderBy("line_id").collect()] + ["too,short", ""]
    _write_bz2(f"{scratch}/raw/part-0.log.bz2", raw[:5])
    _write_bz2(f"{scratch}/raw/part-1.log.bz2", raw[5:])
    typed = commands.ingest_job(spark, f"{scratch}/raw", f"{scratch}/typed", text=True,
                                quarantine=f"{scratch}/quarantine")
    assert typed.count() == 8
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 2
    stored = spark.read.parquet(f"{scratch}/typed")
    assert_same_rows(rows(kpis.kpis(stored, dialect="cascade")),
                     rows(kpis.kpis(ingest.typed_log(golden_lines(spark)), dialect="cascade")))

    commands.geo_counts_json_job(spark, f"{scratch}/typed", f"{scratch}/geo")
    assert len(glob.glob(f"{scratch}/geo/provincename=*/cityname=*/*.json")) == 4

    with open(f"{scratch}/dict.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(DICTIONARY_LINES) + "\n")
    report = commands.media_file_job(spark, f"{scratch}/raw", f"{scratch}/dict.txt", f"{scratch}/media", text=True)
    assert {r.app_name for r in report.collect()} == {"News", "Daily", "Game", "不明确", "Solo", "Kept", ""}
    assert len(glob.glob(f"{scratch}/media/part-*")) == 1


def test_command_line_runs_a_job(spark, scratch):
    from tests.conftest import data_dir

    typed = f"{data_dir('odd')}/adlog_typed.parquet"
    commands.main(["geo-json", typed, f"{scratch}/geo"])
    written = spark.read.json(f"{scratch}/geo")
    assert written.agg({"cnt": "sum"}).first()[0] == spark.read.parquet(typed).count()
    commands.main(["dictionary-upsert", f"{data_dir('odd')}/appdict_lines.parquet",
                   f"{data_dir('odd')}/appdict_updates.parquet", f"{scratch}/dict"])
    assert os.path.isdir(f"{scratch}/dict/malformed")


def test_strict_dictionary_run_fails_on_a_line_without_a_colon(spark, scratch):
    with open(f"{scratch}/dict.txt", "w", encoding="utf-8") as fh:
        fh.write("A1:News\nno colon here\nA2:Game:extra\n")
    commands.main(["dictionary-parse", f"{scratch}/dict.txt", f"{scratch}/lenient", "--text"])
    assert_same_rows(rows(spark.read.parquet(f"{scratch}/lenient").select("appid", "appname")), [("A1", "News"), ("A2", "Game")])
    with pytest.raises(Exception, match="without a colon"):
        commands.main(["dictionary-parse", f"{scratch}/dict.txt", f"{scratch}/strict", "--text", "--strict"])
