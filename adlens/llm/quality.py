"""Text quality from raw bytes with a small convolutional network in numpy.

Overlapping chunks cover the whole document. Learned filters score each chunk,
the strongest answer of each filter over the document is kept, and a logistic
layer combines those answers into one probability. Memory does not depend on the
length of a document, because long ones are scored in sections and the maxima
merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from adlens.llm.batches import map_column
from adlens.llm.labels import training_texts

CHUNK, STEP = 12, 4
CHANNELS, FILTERS = 8, 32
#: Chunks scored at once.
SECTION = 1 << 15
EPOCHS, DOCS_PER_STEP, RATE = 4, 32, 0.004


def chunk_starts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each document begins in a padded buffer, and its number of chunks (one at least)."""
    chunks = np.maximum(1, -(-sizes // STEP))
    room = chunks * STEP + CHUNK
    return np.cumsum(room) - room, chunks


def pack(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one buffer with zeros between them, and their starts and chunk counts."""
    starts, chunks = chunk_starts(np.array([len(t) for t in texts], np.int64))
    buffer = np.zeros(int(starts[-1] + chunks[-1] * STEP + CHUNK), np.uint8)
    for start, text in zip(starts.tolist(), texts):
        buffer[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return buffer, starts, chunks


@dataclass
class ByteNetwork:
    """``embed`` gives each byte a few channels, ``filters`` read a chunk, ``out`` combines the maxima."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    offset: np.ndarray

    @classmethod
    def new(cls, seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(
            draw(256, CHANNELS, scale=0.5), draw(CHUNK * CHANNELS, FILTERS, scale=0.15), np.zeros(FILTERS, np.float32),
            draw(FILTERS, scale=0.2), np.zeros(1, np.float32),
        )

    def answers(self, buffer: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Every filter's answer for the chunks that begin at ``at``."""
        chunks = self.embed[buffer[at[:, None] + np.arange(CHUNK)]].reshape(len(at), -1)
        return chunks @ self.filters + self.bias

    def strongest(self, buffer: np.ndarray, starts: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each document and filter, the greatest answer and the chunk that gave it."""
        best = np.full((len(starts), FILTERS), -np.inf, np.float32)
        where = np.zeros((len(starts), FILTERS), np.int64)
        doc = np.repeat(np.arange(len(starts)), chunks)
        at = (np.arange(len(doc)) - np.repeat(np.cumsum(chunks) - chunks, chunks)) * STEP + starts[doc]
        for low in range(0, len(at), SECTION):
            part, owner = at[low : low + SECTION], doc[low : low + SECTION]
            answers = self.answers(buffer, part)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            for d, a, b in zip(owner[first].tolist(), first.tolist(), [*first[1:].tolist(), len(part)]):
                top = answers[a:b].argmax(axis=0)
                value = answers[a:b][top, np.arange(FILTERS)]
                better = value > best[d]
                best[d][better], where[d][better] = value[better], part[a + top[better]]
        return best, where

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of label 1 for each text; NULL counts as empty."""
        if not texts:
            return np.zeros(0)
        best, _ = self.strongest(*pack([(t or "").encode() for t in texts]))
        return 1 / (1 + np.exp(-(np.maximum(best, 0) @ self.out + self.offset[0]).astype(float)))


def steps(labels: np.ndarray, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Row numbers of each training step, both labels equally often."""
    ones, zeros = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    half = DOCS_PER_STEP // 2
    for _ in range(max(1, len(labels) // DOCS_PER_STEP)):
        yield np.concatenate([rng.choice(ones, half), rng.choice(zeros, half)])


def train(texts: list[str], labels: np.ndarray, epochs: int = EPOCHS) -> ByteNetwork:
    """Fit the network by Adam. Only the strongest chunks receive a gradient.

    Training sees both labels equally often; the offset is then moved back to
    the share of ones in the sample. With one label only, every score is that share.
    """
    net, share = ByteNetwork.new(), float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    prior = np.log(share / (1 - share))
    if len(set(labels.tolist())) < 2:
        net.out[:], net.offset[:] = 0, prior
        return net
    raw, rng = [t.encode() for t in texts], np.random.default_rng(11)
    weights = [net.embed, net.filters, net.bias, net.out, net.offset]
    mean, spread, count = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        for rows in steps(labels, rng):
            buffer, starts, chunks = pack([raw[r] for r in rows])
            best, where = net.strongest(buffer, starts, chunks)
            active = np.maximum(best, 0)
            error = (1 / (1 + np.exp(-(active @ net.out + net.offset[0]))) - labels[rows]).astype(np.float32) / len(rows)
            back = error[:, None] * net.out * (best > 0)
            seen = buffer[where[:, :, None] + np.arange(CHUNK)]
            read = net.embed[seen].reshape(len(rows), FILTERS, -1)
            to_embed = (back[:, :, None] * net.filters.T).reshape(len(rows), FILTERS, CHUNK, CHANNELS)
            embed = np.zeros_like(net.embed)
            np.add.at(embed, seen.ravel(), to_embed.reshape(-1, CHANNELS))
            slopes = [embed, np.einsum("dfk,df->kf", read, back), back.sum(axis=0), active.T @ error, error.sum(keepdims=True)]
            count += 1
            for w, g, m, v in zip(weights, slopes, mean, spread):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**count)) / (np.sqrt(v / (1 - 0.999**count)) + 1e-8)
    net.offset += np.float32(prior)
    return net


def score_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in place of the text.

    The network learns from a bounded sample of ``labels.quality`` and reads
    nothing but the text's bytes. Empty and NULL texts get the score of an empty
    text.
    """
    net = train(*training_texts(docs, labels, "quality"))
    return map_column(docs, text_col, {score_col: DoubleType()}, lambda: lambda texts: (net.score(texts),))
