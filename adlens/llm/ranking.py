"""Numbering the rows of groups in order, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``index`` (0, 1, 2, ... inside each group by ``order``) and ``members`` (the group's rows).

    ``group`` must not be NULL. Rows are sorted into ranges and stored in
    ``folder``, so a group may span many tasks and no task numbers it alone. Only
    a table with one row for each range and group is added up. Rows that are equal
    in ``order`` are numbered in any order, and many of them span tasks, too.
    """
    keys = [group, *order, "_tie"]
    (
        rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
        .drop("_tie").withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    )
    # The row id holds the range in its upper bits and the place inside it in the lower 33.
    stored = rows.sparkSession.read.parquet(folder).withColumn("_range", F.shiftright("_row", 33))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored.groupBy(group, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).select(
        group, "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy(group)).alias("members"),
    )
    return stored.join(ranges, [group, "_range"]).withColumn("index", F.col("_row") + F.col("_shift")).drop("_row", "_range", "_shift")
