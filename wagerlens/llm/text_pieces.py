"""Pre-tokenisation of texts by array operations, for byte-level BPE vocabularies.

The pieces are the matches of this split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No pattern is run. Every codepoint gets a class, and each codepoint acts on the state "where did the current
run of one class begin" as a function: it either sets a new start or keeps the old one. Such functions compose
associatively, so one scan (a running maximum) gives the run of every codepoint at once. What starts a piece
then follows from the class and length of a run and the codepoints beside it.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np

from wagerlens.llm.text_arrays import span_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
# Codepoints with the Unicode property White_Space.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[_WHITE_SPACE] = SPACE
    return table


def codepoints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codepoints of UTF-8 bytes and the byte at which each starts."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[at].astype(np.uint32)
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    lead = data[at]
    for low, high, bits, more in ((0xC0, 0xDF, 0x1F, 1), (0xE0, 0xEF, 0x0F, 2), (0xF0, 0xFF, 0x07, 3)):
        which = np.flatnonzero((lead >= low) & (lead <= high))
        value = points[which] & bits
        for k in range(1, more + 1):
            value = value << 6 | padded[at[which] + k] & 0x3F
        points[which] = value
    return points, at


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte at which each piece starts; a piece ends where the next one starts and never spans two texts."""
    if not len(data):
        return np.zeros(0, np.int64)
    points, at = codepoints(data)
    kind = _classes()[points]
    n = len(points)
    first = np.zeros(n + 1, bool)  # first codepoint of a text
    first[np.searchsorted(at, offsets)] = True
    first[n] = True
    change = first[:n].copy()
    change[1:] |= kind[1:] != kind[:-1]
    run = np.maximum.accumulate(np.where(change, np.arange(n), 0))
    starts = change.copy()
    ends_run = np.concatenate([change[1:], [True]])
    space = kind == SPACE
    # The last of the white space before other text stands alone or, if it is a blank, joins what follows.
    last = np.flatnonzero(space & ends_run & ~first[1:])
    starts[last] = True
    joins = last[points[last] == 0x20]
    starts[joins + 1] = False
    # 's 't 'm 'd 're 've 'll: an apostrophe that is a run of its own and starts a piece takes these letters.
    mark = np.flatnonzero((points == 0x27) & starts & ends_run & (run == np.arange(n)) & ~first[1:])
    padded = np.concatenate([points, np.zeros(2, np.uint32)])
    one, two = padded[mark + 1], padded[mark + 2]
    two = np.where(first[np.minimum(mark + 2, n)], 0, two)
    single = np.isin(one, [ord(c) for c in "stmd"])
    double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    for found, length in ((mark[single], 2), (mark[double], 3)):
        starts[found + 1] = False
        after = found + length
        starts[after[after < n]] = True
    return at[starts]


def distinct_pieces(data: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The different pieces, and for each piece its number among them."""
    ends = np.append(starts[1:], len(data))
    _, index, number = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(starts[index].tolist(), ends[index].tolist())], number


def gather(flat: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``flat[offsets[r]:offsets[r + 1]]`` of all ``rows`` joined, and where each run starts in the result."""
    lengths = np.diff(offsets)[rows]
    begin = np.concatenate([[0], np.cumsum(lengths)])
    return flat[np.repeat(offsets[rows] - begin[:-1], lengths) + np.arange(begin[-1])], begin
