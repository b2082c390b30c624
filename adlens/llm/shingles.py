"""Sets of word shingles, and min-max signatures of them, for many texts at once."""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash

REMEMBERED = 250_000
#: Odd factor that combines the hashes of neighbouring words.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words(dict):
    """64-bit hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def words(text: str | None) -> list[bytes]:
    """The text's words: A-Z lower-cased, split at ASCII white space."""
    return (text or "").encode().lower().split()


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbouring hashes."""
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        runs = runs * FACTOR + hashes[k : k + len(runs)]
    return mix(runs)


def shingle_sets(texts: list[str | None], size: int, known: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, one text after another, and how many each text has.

    A shingle is ``size`` words. A text with fewer words has one shingle, all its
    words; a text without words has none.
    """
    split = [words(t) for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    flat = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.uint64, int(counts.sum()))
    runs, ends = combine(flat, size), np.cumsum(counts)
    sets = []
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        if end - start >= size:
            found = np.sort(runs[start : end - size + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif end > start:
            sets.append(combine(flat[start:end], end - start) + np.uint64(end - start))
        else:
            sets.append(flat[:0])
    return np.concatenate(sets) if sets else flat, np.array([len(s) for s in sets], np.int64)


def fingerprints(shingles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each set, which together tell any two sets apart."""
    return tuple(np.add.reduceat(mix(shingles + np.uint64(seed)), starts) for seed in (1, 2))


def band_keys(shingles: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Keys under which similar sets meet, one row of ``bands`` keys for each set.

    Every permutation gives two values of the signature, its least and its
    greatest hash, so half as many hashes are computed as the signature has
    values. Half of the bands join least values, the others greatest ones.
    """
    rng = np.random.default_rng(5)
    keys = np.zeros((len(starts), bands), np.uint64)
    for band in range(bands // 2):
        low, high = keys[:, 2 * band], keys[:, 2 * band + 1]
        for _ in range(rows):
            factor, shift = rng.integers(1 << 63, size=2, dtype=np.uint64)
            hashed = shingles * (factor * np.uint64(2) + np.uint64(1)) + shift
            low[:] = low * FACTOR + mix(np.minimum.reduceat(hashed, starts))
            high[:] = high * FACTOR + mix(np.maximum.reduceat(hashed, starts))
    return mix(keys + np.arange(bands, dtype=np.uint64))
