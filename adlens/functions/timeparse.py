"""Reading ``requestdate`` strings as wall-clock times.

Only the exact form ``YYYY-MM-DD HH:MM:SS`` is read; any other text, '' or
NULL gives NULL. Sessions should run with ``spark.sql.session.timeZone`` set
to UTC so that wall-clock values are not shifted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUEST_DATE_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def request_time(column: str = "requestdate") -> Column:
    c = F.col(column)
    return F.when(c.rlike(REQUEST_DATE_FORM), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def request_hour(column: str = "requestdate") -> Column:
    return F.date_trunc("hour", request_time(column))


def request_day(column: str = "requestdate") -> Column:
    return F.to_date(request_time(column))
