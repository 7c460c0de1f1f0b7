"""Whole Arrow batches of texts as flat byte arrays, with words, hashes and shingles found by array operations.

A *word* is a run of bytes other than space and the control characters 9 to 13; text is UTF-8, so no
multi-byte character is ever cut. Hashes are 64 bits wide: two different words or shingles share one with
a probability of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 8 << 20  # of text that a task gathers before it passes results on
PIECE_BYTES = 2 << 20  # texts are handled in pieces of about this size, which keeps the arrays in cache

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240101)).integers(1, 2**63, 256, dtype=np.uint64) * 2 + 1
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_PLACES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 64, dtype=np.uint64) * 2 + 1
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2^64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        table = np.full(max(size, 1 << 16), base, np.uint64)
        table[0] = 1
        _powers[base] = have = np.multiply.accumulate(table)
    return have[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit given."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts joined, and where each text starts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into slices of about ``size`` bytes of text each, never inside a row."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows in slices of about ``SLICE_BYTES`` of text, however much a batch holds."""
    for batch in batches:
        yield from pieces(batch, size=SLICE_BYTES)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of its first word (one more entry ends the last)."""
    space = _SPACE[data]
    full = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    starts, ends = ~space, ~space
    starts[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    starts[first] = ~space[first]
    ends[last] = ~space[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _running_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_FACTOR, len(data)), out=sums[1:])
    return sums


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each position on."""
    sums = _running_sums(data)
    count = max(0, len(data) - width + 1)
    return mix((sums[width:][:count] - sums[:count]) * _power_table(_INVERSE, count))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each span, whatever its place in ``data``."""
    sums = _running_sums(data)
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def gram_hashes(words: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and for each text the number of its first run.

    A text with fewer words has its whole sequence as its one run; a text without words has none.
    """
    counts = np.diff(first_word)
    end = np.repeat(first_word[1:], counts)
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        total += np.where(at + k < end, padded[k:k + len(words)] * _PLACES[k], np.uint64(0))
    kept = (at + width <= end) | (at == np.repeat(first_word[:-1], counts))
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return mix(total[kept]), np.concatenate([[0], np.cumsum(runs)])


def shingle_sets(batch: pa.RecordBatch, width: int, column: str = "text") -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its lower-cased ``width``-word shingles."""
    data, offsets = text_bytes(batch.column(column))
    data = lower_ascii(data)
    starts, ends, first_word = word_spans(data, offsets)
    grams, first = gram_hashes(span_hashes(data, starts, ends), first_word, width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield np.unique(grams[a:b])
