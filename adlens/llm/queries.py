"""Every corpus operator applied to a whole stored table with production settings.

Each function takes ``(spark, tables_dir)``, where the folder holds
``documents.parquet`` and, where needed, ``labels``, ``pages`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.bpe import encode_texts, load_ranks
from adlens.llm.decontaminate import find_leaks
from adlens.llm.exact import exact_duplicates
from adlens.llm.html import extract_main_text
from adlens.llm.labels import held_out
from adlens.llm.lines import drop_frequent_lines
from adlens.llm.mixing import mix_sources
from adlens.llm.near import near_duplicates
from adlens.llm.passages import shared_passages
from adlens.llm.quality import score_quality
from adlens.llm.repeats import periodic_runs
from adlens.llm.sharding import shuffle_into_shards
from adlens.llm.toxicity import score_toxicity

#: Rank file, inside the tokenizer folder, that documents are encoded with.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


#: Scores from which a document counts as good, and as toxic.
GOOD, TOXIC = 0.3, 0.5


def with_decision(scored: DataFrame, threshold: float) -> DataFrame:
    """Scores with the decision they lead to, and whether the row was held out from training."""
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_decision(score_quality(docs, table(spark, tables_dir, "labels")), GOOD)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_decision(score_toxicity(docs, table(spark, tables_dir, "labels")), TOXIC)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents").select("doc_id", "text"), size=4)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def frequent_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return drop_frequent_lines(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniform shuffle of the documents into eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_round_trip(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Token counts and digests of the token ids and of the text decoded from them."""
    ranks = load_ranks(docs.sparkSession, rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encode_texts(docs.select("doc_id", "text"), ranks, bytes_col="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    return token_round_trip(table(spark, tables_dir, "documents"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_main_text(table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraphs of passages that several documents share, and which one of them stays."""
    return shared_passages(table(spark, tables_dir, "documents"))


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the least period.
    """
    found = periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, period = -longest["start"], -longest["period"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), longest["length"].alias("length"), period.alias("period"),
        F.floor(1000 * longest["length"] / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[^ \\t-\\r]+")).cast("long")
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", words.alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"))
