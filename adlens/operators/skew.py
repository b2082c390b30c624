"""Joining rows with a table of their groups when a few groups hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of one group are dealt to; adaptive execution splits a part that is still too large.
SALTS = 4


def join_hot(rows: DataFrame, groups: DataFrame, keys: list[str], spread_by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``groups``, which has one row per key, without gathering a key in one task.

    Each group's row is repeated SALTS times, and its members are dealt over the
    copies by a hash of ``spread_by``, a column that differs between them. A hash,
    unlike a random number, deals a row out alike when its task runs again.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(F.lit("salt"), F.col(spread_by)), F.lit(SALTS)).cast("int"))
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")
