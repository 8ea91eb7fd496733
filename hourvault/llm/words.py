"""Words, hashed words and hashed word windows of UTF-8 texts.

A word is a longest run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return),
which is how ``bytes.split()`` cuts.  ``bytes.lower()`` changes A to Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words met lately whose values a worker keeps, twice over at most (about 100 MB).
CACHED_WORDS = 250_000
#: Rows of a batch that are Python values at once.
_ROWS_AT_ONCE = 256
_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class RecentWords(dict):
    """Values of words, computed when first met; those not met for long are forgotten."""

    def __init__(self, compute: Callable[[bytes], object]):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, word: bytes) -> object:
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        self[word] = value
        return value

    def forget(self) -> None:
        """Between texts: once enough words are there, only these stay, and only until as many others have been met."""
        if len(self) > CACHED_WORDS:
            self.older = self.copy()
            self.clear()


_kept: list = [None, None]


def kept_in_worker(key: object, make: Callable[[], object]) -> object:
    """What ``make`` returned for this key.

    A Python worker serves one stage after another, so it keeps one such value only: whoever needs its own drops the last.
    """
    if _kept[0] != key:
        _kept[:] = None, None
        pa.default_memory_pool().release_unused()
        _kept[:] = key, make()
    return _kept[1]


def utf8(text: str | Column) -> Column:
    """The text column as UTF-8 bytes; NULL becomes empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word; hashing a word takes less time than looking it up among many."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word; different inputs stay different."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _combine(h: np.ndarray, n: int, factor: int) -> np.ndarray:
    if n == 1:
        return h
    half = n // 2
    part = _combine(h, half, factor)
    joined = part[:len(part) - half] * np.uint64(pow(factor, half, 1 << 64)) + part[half:]
    return joined if n == 2 * half else joined[:-1] * np.uint64(factor) + h[n - 1:]


def hash_windows(h: np.ndarray, n: int, factor: int = _FACTOR) -> np.ndarray:
    """Hash of every window of ``n`` consecutive word hashes, one per start position."""
    return mix(_combine(h, n, factor)) if len(h) >= n else np.empty(0, np.uint64)


def hash_blocks(h: np.ndarray, n: int, factor: int = _FACTOR) -> np.ndarray:
    """The hashes that ``hash_windows`` gives every ``n``-th window: blocks of ``n`` words that don't overlap."""
    powers = np.array([pow(factor, n - 1 - i, 1 << 64) for i in range(n)], np.uint64)
    return mix((h[:len(h) // n * n].reshape(-1, n) * powers).sum(axis=1, dtype=np.uint64))


def shingles(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles of a text, A to Z lower-cased.

    A text with fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    h = hash_words(text.lower().split())
    return np.unique(hash_windows(h, min(n, len(h)))) if len(h) else h


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of record batches as tuples of Python values."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            part = batch.slice(start, _ROWS_AT_ONCE)
            yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def in_batches(source: Iterable[tuple], schema: pa.Schema, most_rows: int = 4096,
               most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of the given rows, cut by row count and by the size of their byte values."""
    kept, size = [], 0
    for row in source:
        kept.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes | str | np.ndarray))
        if len(kept) >= most_rows or size >= most_bytes:
            yield _batch(kept, schema)
            kept, size = [], 0
    if kept:
        yield _batch(kept, schema)


def _batch(kept: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in
                                       zip(zip(*kept, strict=True), schema, strict=True)], schema=schema)
