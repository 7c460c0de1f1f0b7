"""Sorted runs of byte strings: front coding, and merging that never compares a known common prefix again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree on their first ``known`` bytes."""
    most = min(len(a), len(b))
    step = 32
    while known < most:
        if a[known:known + step] == b[known:known + step]:
            known += step
        elif step == 1:
            return known
        else:
            step //= 2
    return min(known, most)


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """(prefix lengths, tail lengths, tails) of sorted strings of under 64 KB: each keeps what differs from the one before."""
    prefixes, tails, before = [], [], b""
    for string in strings:
        prefixes.append(common_prefix(before, string))
        tails.append(string[prefixes[-1]:])
        before = string
    return (np.array(prefixes, np.uint16).tobytes(), np.array([len(t) for t in tails], np.uint16).tobytes(), b"".join(tails))


def front_decode(prefixes: bytes, lengths: bytes, tails: bytes) -> Iterator[tuple[bytes, int]]:
    """Each string of a front-coded run with the length of the prefix it shares with the one before."""
    at, before = 0, b""
    for prefix, length in zip(np.frombuffer(prefixes, np.uint16).tolist(), np.frombuffer(lengths, np.uint16).tolist()):
        before = before[:prefix] + tails[at:at + length]
        at += length
        yield before, prefix


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[bytes, int, int]]:
    """(string, prefix shared with the string given before, run) of all runs in order, by a loser tree.

    Every waiting string carries the length of its common prefix with the last string given out. The one with
    the longer prefix is the smaller; only strings with equal prefixes are compared, from that length on.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    heads: list[tuple[bytes, int] | None] = [next(run, None) for run in runs] + [None] * (leaves - len(runs))
    losers = [-1] * leaves

    def play(x: int, y: int) -> tuple[int, int]:
        """(winner, loser); the loser's prefix becomes the one it shares with the winner."""
        a, b = heads[x], heads[y]
        if a is None or b is None:
            return (y, x) if a is None else (x, y)
        if a[1] != b[1]:
            return (x, y) if a[1] > b[1] else (y, x)
        shared = common_prefix(a[0], b[0], a[1])
        if a[0][shared:shared + 1] <= b[0][shared:shared + 1]:
            heads[y] = (b[0], shared)
            return x, y
        heads[x] = (a[0], shared)
        return y, x

    def first(node: int) -> int:
        if node >= leaves:
            return node - leaves
        winner, losers[node] = play(first(2 * node), first(2 * node + 1))
        return winner

    # With no string given out yet, all first strings share an empty prefix with it.
    heads = [h and (h[0], 0) for h in heads]
    winner = first(1)
    while (head := heads[winner]) is not None:
        yield head[0], head[1], winner
        heads[winner] = next(runs[winner], None)
        node = (winner + leaves) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
