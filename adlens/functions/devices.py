"""Device identity and ad-slot tags of a log record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.schema import DEVICE_ID_COLUMNS


def _present(name: str) -> Column:
    return F.col(name).isNotNull() & (F.col(name) != "")


def device_id() -> Column:
    """First of imei, mac, idfa, openudid, androidid that is neither NULL nor ''.

    NULL when the record carries none of them. Values are taken exactly.
    """
    return F.coalesce(*[F.nullif(F.col(c), F.lit("")) for c in DEVICE_ID_COLUMNS])


def device_id_source() -> Column:
    """Name of the column that supplies :func:`device_id`, or 'none'."""
    expr = F.lit("none")
    for name in reversed(DEVICE_ID_COLUMNS):
        expr = F.when(_present(name), F.lit(name)).otherwise(expr)
    return expr


def slot_tag(column: str = "adspacetype") -> Column:
    """'LC0<n>' for ad-slot types below 10, else 'LC<n>'; NULL for a NULL type.

    So 1 gives LC01, 100 gives LC100 and -1 gives LC0-1.
    """
    c = F.col(column)
    return F.concat(F.when(c < 10, F.lit("LC0")).otherwise(F.lit("LC")), c.cast("string"))
