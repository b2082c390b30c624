"""Dropping lines that many documents share (menus, licence notices, banners).

Lines are exploded and hashed, documents are counted per hash, and the lines of
frequent keys are dropped. Only line positions travel through the joins; each
text moves once, to meet the positions it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.exact import normalised
from adlens.operators.skew import join_hot

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """The key of each line: ASCII white space stripped at both ends, A-Z lower-cased."""
    return F.transform(F.split(normalised(text), "\n"), lambda line: F.trim(line, F.lit(SPACE)))


def _hashes(key: Column) -> list[Column]:
    """Two differently seeded 64-bit hashes, which together identify a key at any corpus size."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def frequent_lines(docs: DataFrame, text_col: str = "text", min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``h1, h2, n_docs`` of the line keys of ``min_chars`` or more found in ``min_docs`` or more rows."""
    return (
        docs.select(F.explode(F.array_distinct(line_keys(F.col(text_col)))).alias("key"))
        .where(F.length("key") >= min_chars)
        .select(*_hashes(F.col("key")))
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
    )


def drop_frequent_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1
) -> DataFrame:
    """``docs`` with ``n_lines`` and ``n_dropped``, and the text without its frequent lines.

    A NULL or empty text is one empty line, which has no key long enough to be
    dropped. Every row counts as a document, so repeated rows count each time.
    A document that loses all its lines keeps an empty text. Columns of ``docs``
    named ``n_lines`` or ``n_dropped`` are replaced.
    """
    text, row = F.coalesce(F.col(text_col), F.lit("")), F.xxhash64(F.col(id_col), F.col(text_col))
    frequent = frequent_lines(docs, text_col, min_docs, min_chars).select("h1", "h2")
    keyed = (
        docs.select(row.alias("_row"), F.col(id_col).alias("_id"), F.posexplode(line_keys(F.col(text_col))).alias("pos", "key"))
        .where(F.length("key") >= min_chars)
        .select("_row", "_id", "pos", *_hashes(F.col("key")))
    )
    positions = join_hot(keyed, frequent, ["h1", "h2"], "_row").groupBy("_row", "_id").agg(F.collect_set("pos").alias("_dropped"))
    lined = docs.withColumns({"_lines": F.split(text, "\n"), "_key": row}).drop(text_col)
    joined = lined.join(positions, (F.col("_key") == F.col("_row")) & F.col(id_col).eqNullSafe(F.col("_id")), "left")
    last = F.size("_lines") - 1
    stay = F.array_except(F.sequence(F.lit(0), last), F.col("_dropped"))
    kept = F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(
        F.transform(stay, lambda i: F.get(F.col("_lines"), i))
    )
    out = {text_col: F.array_join(kept, "\n")}
    return joined.select(
        *[out[c].alias(c) if c in out else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
