"""Where the stored tables live inside a tables folder, and how to load them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sources.dictionary import parse_dictionary, read_dictionary_lines
from adlens.sources.logs import read_line_table, read_typed_log

LINES = "adlog_lines"
TYPED = "adlog_typed"
DICTIONARY = "appdict_lines"
UPDATES = "appdict_updates"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(tables_dir, LINES))


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_typed_log(spark, table_path(tables_dir, TYPED))


def dictionary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_dictionary_lines(spark, table_path(tables_dir, DICTIONARY))


def dictionary_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_dictionary(dictionary_lines(spark, tables_dir)).entries


def update_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_dictionary_lines(spark, table_path(tables_dir, UPDATES))


def update_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_dictionary(update_lines(spark, tables_dir)).entries
