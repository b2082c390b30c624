"""Small hand-made inputs with known answers.

The eight log records separate the two metric dialects and the three
app-name policies; the values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import LOG_FIELDS, LOG_SCHEMA

GOLDEN_COLUMNS = [
    "row_no", "provincename", "cityname", "requestmode", "processnode", "iseffective", "isbilling", "isbid",
    "iswin", "adorderid", "winprice", "adpayment", "appid", "appname", "imei", "mac", "idfa", "openudid",
    "androidid", "adspacetype",
]
GOLDEN_ROWS = [
    (1, "广东省", "深圳市", 1, 1, 0, 0, 0, 0, 0, 0.0, 0.0, "a1", "News", "i1", "m1", "", "", "", 1),
    (2, "广东省", "深圳市", 1, 2, 0, 0, 0, 0, 0, 0.0, 0.0, "a1", "", "i1", "", "", "", "", 1),
    (3, "广东省", "深圳市", 1, 3, 1, 1, 1, 0, 7, 0.0, 0.0, "a2", "", "i1", "", "", "", "", 2),
    (4, "广东省", "深圳市", 1, 4, 0, 0, 0, 0, 0, 0.0, 0.0, "a9", "", "", "m1", "f1", "", "", 9),
    (5, "广东省", "广州市", 2, 3, 1, 1, 1, 1, 7, 2000.0, 1000.0, "", "Solo", "", "", "f1", "o1", "", 10),
    (6, "广东省", "广州市", 3, 3, 1, 1, 0, 1, 0, 500.0, 250.0, "", "", "", "", "", "o1", "d1", 100),
    (7, "北京市", "北京市", 3, 3, 1, 0, 1, 1, 7, 9000.0, 9000.0, "a3", "Kept", "", "", "", "", "d1", -1),
    (8, "", "", 1, 0, 0, 0, 0, 0, 0, 0.0, 0.0, "a3", "", "", "", "", "", "", 0),
]
DICTIONARY_LINES = ["a1:Daily", "a2:Old", "a2:Game:Pro", "a3:"]


def golden_log(spark: SparkSession) -> DataFrame:
    """The eight records as a full 85-column typed log, with ``row_no`` first."""
    records = []
    for values in GOLDEN_ROWS:
        given = dict(zip(GOLDEN_COLUMNS, values))
        record = [given["row_no"]]
        for name, kind in LOG_FIELDS:
            default = "" if kind == "string" else (0 if kind == "int" else 0.0)
            record.append(given.get(name, default))
        records.append(tuple(record))
    schema = "row_no int, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields)
    return spark.createDataFrame(records, schema)


def golden_lines(spark: SparkSession) -> DataFrame:
    """The golden records rendered as raw comma-separated lines in a line table."""
    from pyspark.sql import functions as F

    log = golden_log(spark)
    fields = [F.coalesce(F.col(f.name).cast("string"), F.lit("")) for f in LOG_SCHEMA.fields]
    return log.select(
        F.col("row_no").cast("bigint").alias("line_id"),
        F.lit("logs/dt=2026-12-01/hour=00/a.log").alias("source_file"),
        F.to_timestamp(F.lit("2026-12-01 01:00:00")).alias("received_at"),
        F.concat_ws(",", *fields).alias("value"),
    )


def dictionary_lines(spark: SparkSession, lines: list[str] | None = None) -> DataFrame:
    data = [(i + 1, v) for i, v in enumerate(lines or DICTIONARY_LINES)]
    return spark.createDataFrame(data, "line_no bigint, value string")
