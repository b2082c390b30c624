"""Raw log lines to the typed log, plus the audits of what ingest drops.

A line is split at every comma with empty fields kept; quotes are plain data.
Lines with fewer than 85 fields are dropped, extra fields are ignored, and
numeric tokens that do not parse become 0. Everything is one pipelined,
shuffle-free stage except the audits that count per file or per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.parsing import (
    double_token_is_valid,
    int_token_is_valid,
    split_fields,
    typed_columns,
    typed_field,
)
from adlens.functions.timeparse import REQUEST_DATE_FORM
from adlens.schema import LOG_FIELDS, N_FIELDS

# Arrival files are cut per hour: logs/dt=YYYY-MM-DD/hour=HH/<name>.
FILE_HOUR_PATTERN = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/hour=([0-9]{2})"


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the split ``fields`` array and its length ``n_fields``."""
    return lines.withColumn("fields", split_fields("value")).withColumn(
        "n_fields", F.size("fields").cast("int")
    )


def is_complete(n_fields: Column | None = None) -> Column:
    n = F.col("n_fields") if n_fields is None else n_fields
    return n >= N_FIELDS


def complete_records(lines: DataFrame) -> DataFrame:
    """Lines with at least 85 fields, with their ``fields`` array."""
    return with_fields(lines).where(is_complete())


def typed_log(lines: DataFrame, longitude_name: str = "longitude", keep: list[str] | None = None) -> DataFrame:
    """Parse raw lines into the typed 85-column log, dropping incomplete lines.

    ``keep`` names line-table columns (such as ``source_file``) to carry along.
    """
    carried = [F.col(c) for c in (keep or [])]
    return complete_records(lines).select(*carried, *typed_columns(F.col("fields"), longitude_name))


def select_fields(df: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """Pick log fields by name: from a typed log directly, from split lines by position.

    Only the named fields of split lines are typed, so a report that needs two
    fields parses two. ``keep`` names further columns to carry along.
    """
    carried = [F.col(c) for c in (keep or [])]
    if "fields" not in df.columns:
        return df.select(*carried, *names)
    index = {name: i for i, (name, _) in enumerate(LOG_FIELDS)}
    index["longitude"] = index.get("longitude", 22)
    return df.select(*carried, *[typed_field(F.col("fields"), index[n]).alias(n) for n in names])


#: The fields that the regional reports need.
KPI_FIELDS = (
    "provincename", "cityname", "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
)


def kpi_extract(lines: DataFrame) -> DataFrame:
    """The regional reports' fields of every complete line, with the day and hour of its file.

    Fields are taken by position, and only these are converted.
    """
    split = lines.withColumn("fields", split_fields("value")).where(is_complete(F.size("fields")))
    return select_fields(split, list(KPI_FIELDS), keep=["file_day", "file_hour"])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line that ingest drops, with its field count."""
    return (
        lines.select("line_id", "source_file", "value", F.size(split_fields("value")).cast("int").alias("n_fields"))
        .where(~is_complete())
    )


def control_totals(lines: DataFrame) -> DataFrame:
    """Lines read, kept and dropped per arrival file."""
    kept = F.size(split_fields("value")) >= N_FIELDS
    return (
        lines.groupBy("source_file")
        .agg(
            F.min("received_at").alias("received_at"),
            F.count("*").alias("lines_read"),
            F.count_if(kept).alias("lines_kept"),
        )
        .withColumn("lines_dropped", F.col("lines_read") - F.col("lines_kept"))
    )


def token_audit(lines: DataFrame) -> DataFrame:
    """Empty and invalid tokens per numeric field over kept lines.

    One pass computes two counters per field; the result is unpivoted to one
    row per field so that fields with no bad tokens still appear.
    """
    kept = complete_records(lines)
    numeric = [(i, name, kind) for i, (name, kind) in enumerate(LOG_FIELDS) if kind in ("int", "double")]
    aggs = []
    for i, name, kind in numeric:
        tok = F.get(F.col("fields"), i)
        valid = int_token_is_valid(tok) if kind == "int" else double_token_is_valid(tok)
        aggs.append(F.count_if(tok == "").alias(f"e{i}"))
        aggs.append(F.count_if((tok != "") & ~valid).alias(f"b{i}"))
    totals = kept.agg(*aggs)
    stack = ", ".join(
        f"'{name}', '{kind.upper()}', e{i}, b{i}" for i, name, kind in numeric
    )
    return totals.selectExpr(
        f"stack({len(numeric)}, {stack}) AS (field_name, field_type, empty_tokens, bad_tokens)"
    ).select(
        "field_name", "field_type",
        F.col("empty_tokens").cast("bigint").alias("empty_tokens"),
        F.col("bad_tokens").cast("bigint").alias("bad_tokens"),
    )


def file_hour(source_file: Column | None = None) -> Column:
    """The hour an arrival file was cut, read from its ``dt=…/hour=…`` path."""
    path = F.col("source_file") if source_file is None else source_file
    text = F.concat(F.regexp_extract(path, FILE_HOUR_PATTERN, 1), F.lit(" "),
                    F.regexp_extract(path, FILE_HOUR_PATTERN, 2), F.lit(":00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per arrival file: kept lines, lines for an earlier hour and the largest gap."""
    reqdate = F.get(F.col("fields"), 11)
    parsed = F.when(reqdate.rlike(REQUEST_DATE_FORM), F.try_to_timestamp(reqdate, F.lit("yyyy-MM-dd HH:mm:ss")))
    flagged = complete_records(lines).select(
        "source_file",
        file_hour().alias("file_hour"),
        F.date_trunc("hour", parsed).alias("line_hour"),
    )
    late = F.col("line_hour") < F.col("file_hour")
    gap_hours = F.floor(
        (F.unix_timestamp("file_hour") - F.unix_timestamp("line_hour")) / 3600
    ).cast("int")
    return flagged.groupBy("source_file").agg(
        F.count("*").alias("lines_kept"),
        F.count_if(late).alias("late_lines"),
        F.count_if(F.col("line_hour").isNull()).alias("unparsed_lines"),
        F.max(F.when(late, gap_hours)).alias("max_lateness_hours"),
    )


def line_duplicates(lines: DataFrame) -> DataFrame:
    """Raw line values that arrived more than once, with where their copies sit."""
    return (
        lines.groupBy("value")
        .agg(
            F.count("*").alias("copies"),
            F.min("line_id").alias("min_line_id"),
            F.max("line_id").alias("max_line_id"),
            F.count_distinct("source_file").alias("files"),
        )
        .where(F.col("copies") > 1)
    )
