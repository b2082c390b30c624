"""File sinks.

Every writer takes a ``mode``: ``"overwrite"`` replaces the whole output
folder, stale partitions included (static partition overwrite), and
``"error"`` refuses to write into an existing path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Folder name for the key ''. Spark itself would put '' and NULL in one folder.
EMPTY_KEY = "__EMPTY__"


def folder_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """``df`` with '' in the partition columns named so that it gets a folder of its own."""
    return df.withColumns({c: F.when(F.col(c) == "", EMPTY_KEY).otherwise(F.col(c)) for c in by})


def _writer(df: DataFrame, mode: str, single_file: bool):
    out = df.repartition(1) if single_file else df
    return out.write.mode(mode).option("partitionOverwriteMode", "static")


def write_parquet(df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()) -> None:
    w = _writer(df, mode, False)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_json(df: DataFrame, path: str, by: Sequence[str] = ("provincename", "cityname"),
               mode: str = "overwrite") -> None:
    """JSON lines under ``by`` partition folders; records hold only the other columns."""
    _writer(folder_keys(df, by), mode, False).partitionBy(*by).json(path)


def delimited_lines(df: DataFrame, keys: Sequence[str], values: Sequence[str], as_double: bool = False,
                    null_text: str = "null") -> DataFrame:
    """Unquoted ``key⇥key⇥v1,v2,…`` lines; NULL keys print as ``null_text``."""
    key_cols = [F.coalesce(F.col(k).cast("string"), F.lit(null_text)) for k in keys]
    val_cols = [(F.col(v).cast("double") if as_double else F.col(v)).cast("string") for v in values]
    return df.select(F.concat_ws("\t", *key_cols, F.concat_ws(",", *val_cols)).alias("value"))


def write_text(lines: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write a one-column ``value`` DataFrame as text lines."""
    _writer(lines.select("value"), mode, single_file).text(path)


def write_delimited(df: DataFrame, path: str, keys: Sequence[str], values: Sequence[str],
                    as_double: bool = False, mode: str = "overwrite", single_file: bool = False) -> None:
    write_text(delimited_lines(df, keys, values, as_double), path, mode, single_file)


def vector_text(cols: Sequence[str]) -> Column:
    """``List(3.0, 2.0, 1.0)``: counts as decimals, joined by ', '."""
    return F.concat(F.lit("List("), F.array_join(F.array(*[F.col(c).cast("double").cast("string") for c in cols]), ", "),
                    F.lit(")"))


def write_formatted(df: DataFrame, path: str, line: Column, mode: str = "overwrite",
                    single_file: bool = False) -> None:
    """Write one formatted text line per row."""
    write_text(df.select(line.alias("value")), path, mode, single_file)


def write_sorted_partitions(df: DataFrame, path: str, by: str, order: Sequence[Column], line: Column,
                            mode: str = "overwrite") -> None:
    """One file per value of ``by``, its lines in ``order``.

    Rows are hash-partitioned on ``by`` and sorted within each task by
    ``by`` first, so each partition folder receives exactly one ordered file.
    The line text is rendered before the write because Spark drops the
    partition column from file bodies.
    """
    rendered = folder_keys(df.withColumn("_line", line), [by])
    (
        rendered.repartition(F.col(by))
        .sortWithinPartitions(F.col(by), *order)
        .select(F.col(by), F.col("_line").alias("value"))
        .write.mode(mode).option("partitionOverwriteMode", "static")
        .partitionBy(by).text(path)
    )


def read_partitioned(spark, path: str, fmt: str, schema: T.StructType, partition_columns: Sequence[str]) -> DataFrame:
    """Read back a partitioned export with string partition keys.

    Keys come back as they were written, '' and NULL included.
    """
    df = (
        spark.read.format(fmt).schema(schema)
        .option("basePath", path)
        .load(path)
    )
    return df.withColumns({c: F.when(F.col(c) != EMPTY_KEY, F.col(c)).when(F.col(c) == EMPTY_KEY, "") for c in partition_columns})
