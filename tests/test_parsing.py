"""Raw line splitting and token coercion."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adlens.functions.parsing import coerce_double, coerce_int, double_token_is_valid, int_token_is_valid
from adlens.operators import ingest
from adlens.schema import LOG_SCHEMA

# Token, its INT reading, its DOUBLE reading: the JVM parsers' behaviour.
TOKENS = [
    ("7", 7, 7.0), ("+7", 7, 7.0), ("007", 7, 7.0), ("", 0, 0.0), ("abc", 0, 0.0),
    (" 7", 0, 7.0), ("7 ", 0, 7.0), ("1.5", 0, 1.5), ("1.5d", 0, 1.5), ("1.5f", 0, 1.5),
    ("1e3", 0, 1000.0), ("2147483648", 0, 2147483648.0), ("-2147483648", -2147483648, -2147483648.0),
    ("NaN", 0, math.nan), ("Infinity", 0, math.inf), ("-Infinity", 0, -math.inf),
    ("nan", 0, 0.0), ("inf", 0, 0.0), ("infinity", 0, 0.0), ("７", 7, 0.0), (".5", 0, 0.5), ("5.", 0, 5.0),
    ("\t8\n", 0, 8.0), ("1e", 0, 0.0), ("--1", 0, 0.0), ("0x1p3", 0, 8.0), ("0x1.8p1f", 0, 3.0), ("0x1", 0, 0.0),
]


def test_token_coercion(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKENS], "t string")
    got = df.select("t", coerce_int(F.col("t")).alias("i"), coerce_double(F.col("t")).alias("d"),
                    int_token_is_valid(F.col("t")).alias("iv"), double_token_is_valid(F.col("t")).alias("dv")).collect()
    by_token = {r["t"]: r for r in got}
    for token, as_int, as_double in TOKENS:
        r = by_token[token]
        assert r["i"] == as_int, token
        if math.isnan(as_double):
            assert math.isnan(r["d"]), token
        else:
            assert r["d"] == as_double, token
        assert r["iv"] == (as_int != 0), token
        assert r["dv"] == (as_double != 0), token


@pytest.mark.parametrize("n_fields, kept", [(1, False), (84, False), (85, True), (86, True)])
def test_line_shapes(spark, n_fields, kept):
    value = ",".join(["x"] * n_fields) if n_fields > 1 else ""
    lines = spark.createDataFrame([(1, "f", value)], "line_id bigint, source_file string, value string")
    assert (ingest.typed_log(lines).count() == 1) == kept
    assert (ingest.rejected_lines(lines).count() == 0) == kept


def test_quotes_and_extra_commas_are_data(spark):
    quoted = '"a,b"' + "," * 83
    header = ",".join(f.name for f in LOG_SCHEMA.fields)
    bare = "," * 84
    lines = spark.createDataFrame([(1, "f", quoted), (2, "f", header), (3, "f", bare)],
                                  "line_id bigint, source_file string, value string")
    typed = {r["sessionid"]: r for r in ingest.typed_log(lines).collect()}
    assert set(typed) == {'"a', "sessionid", ""}
    assert typed['"a']["advertisersid"] == 0  # 'b"' is not a number
    assert typed["sessionid"]["requestmode"] == 0
    assert typed[""]["winprice"] == 0.0 and typed[""]["appid"] == ""


def test_typed_log_has_85_columns_and_longitude_name(spark):
    lines = spark.createDataFrame([(1, "f", "," * 84)], "line_id bigint, source_file string, value string")
    assert len(ingest.typed_log(lines).columns) == 85
    assert "long" in ingest.typed_log(lines, "long").columns
    assert "longitude" in ingest.typed_log(lines).columns
