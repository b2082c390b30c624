"""Labelled documents for training, and the rows that are held out from it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents, and longest text in bytes, that a model is trained on.
TRAINING_ROWS = 8000
TRAINING_BYTES = 1 << 15


def held_out(doc_id: Column) -> Column:
    """True for about a fifth of the ids; labels of these rows are never learned from."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0


def training_texts(
    docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS
) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``rows`` documents outside the held-out part.

    The sample is drawn by a hash of the id, so it is the same in every run.
    Rows without an id, a label or a text, and copies of a text, are left out.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.where((F.octet_length("text") > 0) & (F.octet_length("text") <= TRAINING_BYTES)).select("doc_id", "text")
    found = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    unique = dict(zip(found["text"].to_pylist(), found["label"].to_pylist()))
    return list(unique), np.array(list(unique.values()), float)
