"""Vectorised words, hashes and shingles of Arrow text batches.

Tasks of the text operators receive documents as Arrow record batches. The
helpers here find the words of a whole batch at once, without a Python loop
over documents or words, so a batch costs a few nanoseconds a byte. A word is
a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Text whose shingles are computed at a time; the arrays for it take some thirty times as much memory.
SHINGLE_BYTES = 1 << 20
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Bytes of the characters between terms: ASCII ones other than letters and digits.
NOT_TERM = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: a bijection of ``uint64`` whose output bits all depend on all input bits."""
    with np.errstate(over="ignore"):
        x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                  max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` of text, or one longer document.

    For a column of lists, ``max_bytes`` is the number of their elements.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.list_value_length if pa.types.is_list(batch.column(column).type) else pc.binary_length
        sizes = pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


class RecentResults:
    """Results of a costly function for short byte strings, kept by a Python worker from one batch or task to the next.

    Words repeat, so most of a batch's are known from the ones before. Two halves of ``size`` entries bound the memory:
    when the newer one is full, it takes the place of the older one, and what is still in use moves on.
    """

    def __init__(self, size: int = 250_000, longest: int = 64):
        self.newer, self.older, self.size, self.longest = {}, {}, size, longest

    def find(self, keys: list[bytes], compute: Callable[[list[bytes]], list[bytes]]) -> list[bytes]:
        """The results of ``keys``, which may repeat; ``compute`` gives those of keys not known yet, each asked for once."""
        found = list(map(self.newer.get, keys))
        others = dict.fromkeys(k for k, x in zip(keys, found) if x is None)
        others = dict(zip(others, map(self.older.get, others)))
        missing = [k for k, x in others.items() if x is None]
        others.update(zip(missing, compute(missing)))
        self.newer.update((k, x) for k, x in others.items() if len(k) <= self.longest)
        if len(self.newer) > self.size:
            self.newer, self.older = {}, self.newer
        return [others[k] if x is None else x for k, x in zip(keys, found)]


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which each text starts and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def binary_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pieces of ``data`` as an Arrow array; piece i ends where piece i + 1 starts, the last with the data."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts),
                                            [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def batch_words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = _IS_SPACE) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of a batch as a dictionary array, and per text the index of its first word (plus the total).

    ``lower`` lower-cases A-Z first. ``gaps`` tells for each byte whether it separates words.
    """
    data, offsets = utf8_buffer(texts)
    if lower:
        data = _LOWER[data]
    solid = ~gaps[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = solid[heads]  # a text's first word starts anew, whatever the text before ended with
    before = np.concatenate(([0], np.cumsum(begins, dtype=np.int64)))
    kept = np.cumsum(solid, dtype=np.int64) - 1
    return binary_array(data[solid], kept[begins]).dictionary_encode(), before[offsets]


def hashed_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of a batch, and per text the index of its first word (plus the total)."""
    words, first = batch_words(texts, lower)
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    if not len(distinct):
        return np.zeros(0, dtype=np.uint64), first
    return pd.util.hash_array(distinct, categorize=False)[words.indices.to_numpy()], first


def shingle_hashes(hashes: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the n-word windows over one run of word hashes; a shorter run makes one window, none if empty."""
    if not len(hashes):
        return np.zeros(0, dtype=np.uint64)
    width = min(n, len(hashes))
    total = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = mix(total, k) + hashes[k:len(hashes) - width + 1 + k]
    return mix(total, n)


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its lower-cased n-word shingles."""
    for part in small_batches([pa.RecordBatch.from_arrays([texts], ["text"])], max_bytes=SHINGLE_BYTES):
        hashes, first = hashed_words(part.column("text"), lower=True)
        windows = shingle_hashes(hashes, n) if len(hashes) >= n else None
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - start >= n:
                own = np.sort(windows[start:end - n + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            else:
                yield shingle_hashes(hashes[start:end], n)
