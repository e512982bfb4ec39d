"""Words of a text as Spark expressions, and word hashes of whole Arrow batches as numpy arrays.

A word is a maximal run of characters other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SLICE_BYTES = 2_000_000  # text hashed at once; bounds a task's memory to some 40 times this

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in WHITE_SPACE]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.array_remove(F.split(spaced, " "), "")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all their bits are usable."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of ordered pairs."""
    return mix(a * np.uint64(0x9E3779B97F4A7C15) + b)


_weights = np.zeros(0, np.uint64)


def _position_weights(n: int) -> np.ndarray:
    global _weights
    if len(_weights) < n:
        _weights = mix(np.arange(1, 2 * n + 1, dtype=np.uint64)) | np.uint64(1)
    return _weights


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of an array of texts, and where each text's words begin.

    The second array has one entry more than there are texts; text i has the words from
    its entry i up to entry i + 1.  Null texts have no words.  ``lower`` maps A-Z to a-z.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    base, size = offsets[0], int(offsets[-1] - offsets[0])
    offsets = offsets - base
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, base)
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < size]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = np.diff(starts, append=size)
    place = np.arange(starts[0], size) - np.repeat(starts, lengths)
    value = (data[starts[0]:].astype(np.uint64) + np.uint64(1)) * inside[starts[0]:]
    value *= _position_weights(int(lengths.max()))[place]
    return mix(np.add.reduceat(value, starts - starts[0])), bounds


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive entries, by doubling."""
    if len(hashes) < size:
        return hashes[:0]
    have, out = 1, hashes
    while have * 2 <= size:
        out = join_hashes(out[:-have], out[have:])
        have *= 2
    rest = size - have
    return join_hashes(out[:-rest], out[rest:]) if rest else out


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        sizes = np.nan_to_num(pa.compute.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to
