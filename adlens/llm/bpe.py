"""Byte-level BPE encoding and decoding with numpy matrices.

Texts are split by the tokenizer's pattern and every distinct piece is encoded
once per task. Pieces of similar length form the rows of a padded matrix of
token ids. Each round, every row merges its leftmost pair of least rank; rows
without a mergeable pair leave the matrix. Ranks of pairs come from a hash table
held in two arrays.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from adlens.llm.batches import bounded, gather, map_column

#: Split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_RANK = np.int32(2**31 - 1)
TABLE_BITS = 19
#: Pieces remembered per task; the memory is emptied when it is full.
REMEMBERED = 200_000
#: Bytes from which a piece is merged by itself, and places of which the least rank is kept.
LONG, SECTION = 2048, 512
#: Cells of one matrix of pieces, and bytes of text encoded at once.
MATRIX_CELLS = BATCH_BYTES = 1 << 20


class PairTable:
    """Rank of the token that two neighbouring tokens merge into, by open addressing."""

    def __init__(self, ranks: dict[bytes, int]):
        self.width = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.keys = np.full(1 << TABLE_BITS, -1, np.int64)
        self.ranks = np.full(1 << TABLE_BITS, NO_RANK, np.int32)
        slot = self._slot(keys)
        while len(keys):
            _, first = np.unique(slot, return_index=True)
            placed = first[self.keys[slot[first]] == -1]
            self.keys[slot[placed]], self.ranks[slot[placed]] = keys[placed], values[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, values, slot = keys[rest], values[rest], (slot[rest] + 1) & ((1 << TABLE_BITS) - 1)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank for each pair, NO_RANK where it doesn't merge; negative ids are padding."""
        keys = np.where((left < 0) | (right < 0), np.int64(-2), left.astype(np.int64) * self.width + right).ravel()
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.ranks[slot], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found != -1) & (keys != -2))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << TABLE_BITS) - 1)
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out.reshape(left.shape)


def offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


class Codec:
    """Encodes texts to token ids and decodes ids to bytes under one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.pairs = PairTable(ranks)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * self.pairs.width
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.split = regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def merge(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge every row of a padded matrix to its end.

        Returns the rows' numbers in the order they were finished, how many ids
        each has, and those ids one row after another.
        """
        row, done = np.arange(len(ids)), []
        ranks = self.pairs.lookup(ids[:, :-1], ids[:, 1:])
        while len(ids):
            lines = np.arange(len(ids))
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            best = ranks[lines, at] if ranks.shape[1] else np.full(len(ids), NO_RANK)
            over = best == NO_RANK
            if over.any():
                final = ids[over]
                done.append((row[over], (final >= 0).sum(axis=1), final[final >= 0]))
                ids, ranks, row, at, best = ids[~over], ranks[~over], row[~over], at[~over], best[~over]
                lines = lines[: len(ids)]
            if not len(ids):
                break
            ids[lines, at] = best
            columns = np.arange(ids.shape[1] - 1)
            behind = columns > at[:, None]
            ids = np.where(behind, ids[:, 1:], ids[:, :-1])
            ranks = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            for near in (at - 1, at):
                ok = np.flatnonzero((near >= 0) & (near < ranks.shape[1]))
                column = near[ok]
                ranks[ok, column] = self.pairs.lookup(ids[ok, column], ids[ok, column + 1])
        return tuple(np.concatenate(part) for part in zip(*done))

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one very long row to its end.

        The least rank of each section is kept, so a round looks at one section and
        the time grows with the row's length, not with its square.
        """
        ranks = np.full((len(ids) // SECTION + 1, SECTION), NO_RANK)
        flat = ranks.ravel()
        flat[: len(ids) - 1] = self.pairs.lookup(ids[:-1], ids[1:])
        least, tokens = ranks.min(axis=1), [*ids.tolist(), -1]
        after, before = list(range(1, len(ids) + 2)), list(range(-1, len(ids)))
        known: dict[tuple[int, int], int] = {}

        def rank(at: int) -> int:
            pair = tokens[at], tokens[after[at]]
            if pair not in known:
                known[pair] = int(self.pairs.lookup(*(np.array([t]) for t in pair))[0])
            return known[pair]

        while (best := int(least[section := int(least.argmin())])) != NO_RANK:
            at = section * SECTION + int(ranks[section].argmin())
            gone = after[at]
            tokens[at], tokens[gone] = best, -1
            after[at] = after[gone]
            before[after[at]] = at
            flat[gone], flat[at] = NO_RANK, rank(at)
            if before[at] >= 0:
                flat[before[at]] = rank(before[at])
            for touched in {section, gone // SECTION, max(before[at], 0) // SECTION}:
                least[touched] = ranks[touched].min()
        return np.array([t for t in tokens if t >= 0], np.int32)

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that have not been seen, in matrices of similar length."""
        raw = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        order = np.argsort(sizes, kind="stable")
        sizes, start = sizes[order], 0
        found_ids, found_sizes = [self.ids], [self.sizes]
        while start < len(order):
            if sizes[start] > LONG:
                merged = self.merge_long(self.single[np.frombuffer(raw[order[start]], np.uint8)])
                self.known[pieces[order[start]]] = len(self.known)
                found_ids.append(merged)
                found_sizes.append(np.array([len(merged)]))
                start += 1
                continue
            widest = max(sizes[start] + sizes[start] // 4, 4)
            end = min(int(np.searchsorted(sizes, widest, side="right")), start + max(1, MATRIX_CELLS // int(widest)))
            group, inside = order[start:end].tolist(), np.arange(sizes[end - 1]) < sizes[start:end, None]
            ids = np.full(inside.shape, -1, np.int32)
            ids[inside] = self.single[np.frombuffer(b"".join([raw[g] for g in group]), np.uint8)]
            rows, counts, merged = self.merge(ids)
            self.known.update(zip([pieces[group[r]] for r in rows.tolist()], range(len(self.known), len(self.known) + len(rows))))
            found_ids.append(merged)
            found_sizes.append(counts)
            start = end
        self.ids, self.sizes = np.concatenate(found_ids), np.concatenate(found_sizes)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        split = [self.split(t or "") for t in texts]
        if len(self.known) > REMEMBERED:
            self.forget()
        if new := list(set(chain.from_iterable(split)) - self.known.keys()):
            self.learn(new)
        counts = np.fromiter(map(len, split), np.int64, len(split))
        piece = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        sizes = self.sizes[piece]
        ids = gather(self.ids, (np.cumsum(self.sizes) - self.sizes)[piece], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids one after another, and how many each id has."""
        sizes = self.token_sizes[ids]
        return gather(self.token_bytes, self.token_starts[ids], sizes), sizes


class Ranks:
    """A rank file's tokens; the codec is built once in each Python process that uses it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @cached_property
    def codec(self) -> Codec:
        return Codec(self.ranks)


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Send a rank file (one base64 token and its rank per line) to the executors."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return spark.sparkContext.broadcast(Ranks({base64.b64decode(token): int(rank) for token, rank in pairs}))


def encode_texts(
    docs: DataFrame, ranks: Broadcast, text_col: str = "text", ids_col: str = "ids", bytes_col: str | None = None
) -> DataFrame:
    """``docs`` with an array of token ids in place of the text.

    With ``bytes_col``, the ids are decoded again in the same pass, and their bytes
    follow in that column. NULL and empty texts give an empty array. Strings that
    look like special tokens are ordinary text. Any Unicode text of any length can be
    encoded. Rows are encoded one by one, so repeated rows and ids don't matter, and
    columns of ``docs`` named like an added one are replaced.
    """

    def make():
        codec = ranks.value.codec

        def run(texts: list) -> tuple:
            ids, counts = codec.encode(texts)
            ends = offsets(counts)
            made = (pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32())),)
            return made if bytes_col is None else (*made, byte_array(*codec.decode(ids), ends))

        return run

    added = {ids_col: ArrayType(IntegerType())} | ({bytes_col: BinaryType()} if bytes_col else {})
    return map_column(docs, text_col, added, make, BATCH_BYTES)


def byte_array(data: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One value for each row from the bytes of all ids, their sizes, and where each row's ids end."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets(sizes)[ends]), pa.py_buffer(data)])


def decode_ids(encoded: DataFrame, ranks: Broadcast, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its token ids stand for in a further column."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = ranks.value.codec.decode
        for batch in chain.from_iterable(bounded(whole, ids_col) for whole in batches):
            counts = pc.list_value_length(batch[ids_col]).fill_null(0).to_numpy(zero_copy_only=False)
            texts = byte_array(*decode(batch[ids_col].flatten().to_numpy()), offsets(counts))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, bytes_col])

    rows = encoded.drop(bytes_col)
    return rows.mapInArrow(run, StructType(list(rows.schema.fields)).add(bytes_col, BinaryType()))
