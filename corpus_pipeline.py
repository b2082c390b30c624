"""From raw documents to token ids: the corpus operators in the order a training run needs them.

Each stage is a function ``(spark, docs, sf_dir)`` that returns a DataFrame. Its
result is written as Parquet in the shared work folder and read again by the
next stage, so a lost executor never repeats more than one stage. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import queries as corpus
from adlens.llm.decontaminate import drop_leaks
from adlens.llm.exact import drop_exact_duplicates
from adlens.llm.near import drop_near_duplicates
from adlens.llm.toxicity import score_toxicity
from adlens.session import work_dir


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    The text is scored beside the row's other columns, so repeated ids and NULLs
    in any column are kept as they are.
    """
    scored = score_toxicity(docs.withColumn("_scored", F.col("text")), corpus.table(spark, sf_dir, "labels"), "_scored", "_score")
    return scored.where(F.col("_score") < corpus.TOXIC).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of similar texts, keep the one with the least id."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, corpus.table(spark, sf_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of what is left."""
    return corpus.token_round_trip(docs)


STAGES = [
    ("toxicity", keep_harmless),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("decontamination", keep_clean_of_benchmark),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    docs, folder = corpus.table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
