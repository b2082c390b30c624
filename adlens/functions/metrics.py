"""The eleven ad-funnel metrics in their two dialects.

``requestmode`` is 1 for a request, 2 for an impression and 3 for a click;
``processnode`` says how far a request got (1 received, 2 valid, 3 ad
requested). A NULL in any input column counts as 0, so every predicate is a
plain boolean.

* ``standard`` is the dialect of the SQL reports.
* ``cascade`` is the dialect of the per-record reports: a click also counts
  as an impression, requests need ``processnode`` in 1-3, and a record that
  both bids and wins counts as a bid only.

Spend and cost are the win and payment prices of won records, divided by
1,000 because prices are stored in thousandths, summed in double arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins", "impressions",
    "clicks", "media_impressions", "media_clicks", "spend", "cost",
]
COUNT_METRICS = METRICS[:9]
MONEY_METRICS = METRICS[9:]
DIALECTS = ("standard", "cascade")


def _nz(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def _is(name: str, value: int) -> Column:
    return _nz(name) == value


def effective() -> Column:
    return _is("iseffective", 1)


def billed() -> Column:
    return _is("isbilling", 1)


def bid_record() -> Column:
    """Effective, billed, bidding and carrying an ad order."""
    return effective() & billed() & _is("isbid", 1) & (_nz("adorderid") != 0)


def win_record() -> Column:
    """Effective, billed and won."""
    return effective() & billed() & _is("iswin", 1)


def metric_predicates(dialect: str = "standard") -> dict[str, Column]:
    """Boolean predicate per count metric."""
    rm, pn = _nz("requestmode"), _nz("processnode")
    if dialect == "standard":
        shown = rm == 2
        return {
            "raw_requests": (rm == 1) & (pn >= 1),
            "valid_requests": (rm == 1) & (pn >= 2),
            "ad_requests": (rm == 1) & (pn == 3),
            "bids": bid_record(),
            "wins": win_record(),
            "impressions": shown & effective(),
            "clicks": (rm == 3) & effective(),
            "media_impressions": shown & effective() & billed(),
            "media_clicks": (rm == 3) & effective() & billed(),
        }
    if dialect == "cascade":
        shown = rm.isin(2, 3)
        return {
            "raw_requests": (rm == 1) & pn.isin(1, 2, 3),
            "valid_requests": (rm == 1) & pn.isin(2, 3),
            "ad_requests": (rm == 1) & (pn == 3),
            "bids": bid_record() | win_record(),
            "wins": win_record() & ~bid_record(),
            "impressions": shown & effective(),
            "clicks": (rm == 3) & effective(),
            "media_impressions": shown & effective() & billed(),
            "media_clicks": (rm == 3) & effective() & billed(),
        }
    raise ValueError(f"unknown dialect {dialect!r}; expected one of {DIALECTS}")


def spend_value() -> Column:
    """Win price in currency units on won records, else 0.0."""
    return F.when(win_record(), F.coalesce(F.col("winprice"), F.lit(0.0)) / 1000).otherwise(0.0)


def cost_value() -> Column:
    """Ad payment in currency units on won records, else 0.0."""
    return F.when(win_record(), F.coalesce(F.col("adpayment"), F.lit(0.0)) / 1000).otherwise(0.0)


def metric_aggregates(dialect: str = "standard", metrics: list[str] | None = None) -> list[Column]:
    """Aggregate expressions for the chosen metrics, in metric order."""
    wanted = metrics or METRICS
    preds = metric_predicates(dialect)
    aggs = []
    for name in wanted:
        if name in preds:
            aggs.append(F.count_if(preds[name]).alias(name))
        elif name == "spend":
            aggs.append(F.sum(spend_value()).alias("spend"))
        elif name == "cost":
            aggs.append(F.sum(cost_value()).alias("cost"))
        else:
            raise ValueError(f"unknown metric {name!r}")
    return aggs


def metric_flags(dialect: str = "standard", metrics: list[str] | None = None) -> dict[str, Column]:
    """Per-record 0/1 flags (counts) and amounts (money) for the chosen metrics."""
    wanted = metrics or METRICS
    preds = metric_predicates(dialect)
    out: dict[str, Column] = {}
    for name in wanted:
        if name in preds:
            out[name] = F.when(preds[name], 1).otherwise(0)
        elif name == "spend":
            out[name] = spend_value()
        elif name == "cost":
            out[name] = cost_value()
    return out
