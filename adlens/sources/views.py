"""SQL over the log: register the tables as session views and query them with ``spark.sql``.

Catalyst plans SQL and DataFrame code alike, so a report written in SQL gets
the same pruned scan and partial aggregation as its DataFrame form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_VIEW = "ad_log"
APP_VIEW = "app_dictionary"

# Records per province and city, written as SQL over the registered log view.
TRAFFIC_COUNTS_SQL = f"""
SELECT provincename, cityname, count(*) AS cnt
FROM {LOG_VIEW}
GROUP BY provincename, cityname
"""


def register_views(log: DataFrame, app: DataFrame | None = None) -> None:
    """Register the log (and optionally the dictionary) as temporary views."""
    log.createOrReplaceTempView(LOG_VIEW)
    if app is not None:
        app.createOrReplaceTempView(APP_VIEW)


def sql_traffic_counts(spark: SparkSession, log: DataFrame) -> DataFrame:
    register_views(log)
    return spark.sql(TRAFFIC_COUNTS_SQL)
