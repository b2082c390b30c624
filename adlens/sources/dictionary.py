"""The app dictionary: ``appid:appname`` lines.

The app id is the text before the first colon and the name the text after it
up to the next colon, or to the end; both are kept exactly as written, so
``a:b:c`` gives ``(a, b)`` and ``a:`` gives ``(a, '')``. A line without a
colon (blank and comment lines included) is malformed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ParsedDictionary(NamedTuple):
    entries: DataFrame  # appid, appname, position
    malformed: DataFrame  # position, value


def read_dictionary_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stored dictionary line table: ``line_no, value`` (and ``batch`` for updates)."""
    return spark.read.parquet(path)


def read_dictionary_text(spark: SparkSession, path: str) -> DataFrame:
    """Dictionary text files as ``line_no, value``.

    ``line_no`` is a struct of file path, split start and a per-split sequence
    number, so ordering by it gives file order and "the last line wins" holds
    across several files without numbering lines in one task.
    """
    return spark.read.text(path).select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
        ).alias("line_no"),
        "value",
    )


def has_colon(value: str = "value"):
    return F.instr(F.col(value), ":") > 0


def parse_dictionary(lines: DataFrame, strict: bool = False, position: str = "line_no") -> ParsedDictionary:
    """Split dictionary lines into entries and malformed lines.

    With ``strict=True`` an entry scan fails on the first line without a colon.
    Duplicate ids and repeated lines are kept; see :func:`latest_entries`.
    """
    extra = [c for c in ("batch",) if c in lines.columns]
    ok = has_colon()
    parts = F.split(F.col("value"), ":", -1)
    if strict:
        checked = lines.select(
            "*",
            F.when(ok, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("dictionary line without a colon at position "),
                                       F.col(position).cast("string")))
            ).alias("_ok"),
        ).where("_ok")
    else:
        checked = lines.where(ok)
    entries = checked.select(
        F.substring_index(F.col("value"), ":", 1).alias("appid"),
        F.get(parts, 1).alias("appname"),
        F.col(position).alias("position"),
        *extra,
    )
    malformed = lines.where(~ok).select(F.col(position).alias("position"), "value", *extra)
    return ParsedDictionary(entries, malformed)


def latest_entries(entries: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per app id: the name on its line with the largest position."""
    by = keys or ["appid"]
    return entries.groupBy(*by).agg(
        F.max_by("appname", "position").alias("appname"),
        F.max("position").alias("position"),
    )
