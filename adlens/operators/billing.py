"""Invoices for won ads, each log line billed once however often it was sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.ingest import complete_records, select_fields

INVOICE = "adorderid int, wins bigint, amount_cny double, resent_lines bigint, resent_amount_cny double, unpriced_wins bigint"


def won_ads(lines: DataFrame) -> DataFrame:
    """``line_id, advertisersid, adorderid, cnywinprice, copies``: one row per distinct line that won an ad.

    Equal lines are copies of one; ``line_id`` is the least of theirs. Lines are
    compared by a SHA-256, so their text is not shuffled, and copies are counted
    before the shuffle.
    """
    billed = ["advertisersid", "adorderid", "cnywinprice"]
    fields = select_fields(complete_records(lines), [*billed, "iseffective", "isbilling", "iswin"], keep=["line_id", "value"])
    won = fields.where("iseffective = 1 AND isbilling = 1 AND iswin = 1")
    return (
        won.groupBy(F.sha2("value", 256).alias("line"), *billed)
        .agg(F.min("line_id").alias("line_id"), F.count("*").alias("copies"))
        .select("line_id", *billed, "copies")
    )


def has_price() -> Column:
    """Whether the price is a finite number."""
    return ~F.isnan("cnywinprice") & (F.abs("cnywinprice") != float("inf"))


def invoices(won: DataFrame) -> DataFrame:
    """One row per advertiser and order: what it owes in CNY, and what was withheld because lines were sent again.

    Negative prices are credits. Wins without a finite price are counted, but add nothing to either amount.
    """
    amount = F.when(has_price(), F.col("cnywinprice") / 1000).otherwise(0.0)
    surplus = F.col("copies") - 1
    return won.groupBy("advertisersid", "adorderid").agg(
        F.count("*").alias("wins"), F.sum(amount).alias("amount_cny"),
        F.sum(surplus).alias("resent_lines"), F.sum(surplus * amount).alias("resent_amount_cny"),
        F.count_if(~has_price()).alias("unpriced_wins"),
    )
