"""Exact duplicates by progressive refinement.

Equal texts have equal lengths, then equal openings, then equal contents. Each
level looks only at the rows whose key the level before found more than once,
so a full hash is computed for likely copies alone, and no text is shuffled.

Between levels the repeated keys are folded into a fixed number of buckets.
That bounds the table sent to the executors whatever the corpus size; a bucket
shared by chance only lets a row through to the next, exact level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.skew import join_hot

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PREFIX_CHARS = 256
#: Most rows that a level can broadcast (8 bytes each).
BUCKETS = 1 << 19


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def _repeated(rows: DataFrame, bucket: str) -> DataFrame:
    return F.broadcast(rows.groupBy(bucket).agg(F.count("*").alias("n")).where("n > 1").select(bucket))


def repeated_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``content, keep_id, group_size`` for each normalised text held by several rows.

    ``content`` is the SHA-256 of the normalised text in lower-case hex and
    ``keep_id`` the group's largest id.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    by_length = rows.withColumn("length_bucket", F.pmod(F.octet_length(text), F.lit(BUCKETS)))
    same_length = by_length.join(_repeated(by_length, "length_bucket"), "length_bucket", "left_semi")
    opening = F.xxhash64(F.octet_length(text), normalised(F.substring(text, 1, PREFIX_CHARS)))
    by_opening = same_length.withColumn("opening_bucket", F.pmod(opening, F.lit(BUCKETS)))
    same_opening = by_opening.join(_repeated(by_opening, "opening_bucket"), "opening_bucket", "left_semi")
    return (
        same_opening.select("id", F.sha2(normalised(text), 256).alias("content"))
        .groupBy("content")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest id stays. NULL and empty texts are
    equal. A row without an id stays only if no row of its group has one. Rows
    that repeat both id and text are one document and share its fate.
    """
    rows = docs.select(F.col(id_col), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"))
    groups = repeated_texts(docs, id_col, text_col).withColumnRenamed("content", "text_sha256")
    keep = F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id"))
    return join_hot(rows, groups, ["text_sha256"], id_col, "left").select(
        F.col(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col(id_col).eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    groups = repeated_texts(docs, id_col, text_col).select(F.col("content").alias("_content"), "keep_id")
    keyed = docs.withColumn("_content", F.sha2(normalised(F.col(text_col)), 256))
    gone = (
        keyed.select("_content", F.col(id_col).alias("_id"))
        .join(groups.withColumnRenamed("keep_id", "_keep"), "_content")
        .where(~F.col("_id").eqNullSafe(F.col("_keep")))
        .select("_content", "_id")
        .distinct()
    )
    same = (keyed["_content"] == gone["_content"]) & keyed[id_col].eqNullSafe(gone["_id"])
    return keyed.join(gone, same, "left_anti").select(*[keyed[c] for c in docs.columns])
