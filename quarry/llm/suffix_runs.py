"""Sorted runs of suffixes: where repeats can start, front coding, and merging without repeated comparisons."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Bytes of a repeated passage, and of the gram that every such passage is filed under.
WINDOW, GRAM = 200, 64
_GRAMS = WINDOW - GRAM + 1
_PLACE_BITS = 17
_CHUNK = (1 << _PLACE_BITS) - 1
_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = _random.integers(0, 2**63, 257, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_DEPTHS = _random.integers(0, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` (8 times a power of two) bytes from each place on."""
    values = np.ndarray((len(raw) - 7,), np.dtype("<u8"), raw.tobytes(), strides=(1,))
    values = _mixed(values * _FACTORS[0])
    width, step = 8, 1
    while width < size:
        values = values[:-width] * _FACTORS[step] + (values[width:] ^ (values[width:] >> np.uint64(29)))
        width, step = 2 * width, step + 1
    return _mixed(values)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place on."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


class Runs(NamedTuple):
    """Arrays over runs of neighbouring windows that share an anchor, the gram with the least hash."""

    text: np.ndarray  #: which text
    first: np.ndarray  #: the byte where the first window starts
    count: np.ndarray  #: number of windows
    anchor: np.ndarray  #: bytes from there to the anchor
    gram: np.ndarray  #: hash of the anchor's bytes
    content: np.ndarray  #: digest of all bytes that the windows cover


def anchored_runs(texts: list[bytes]) -> Runs:
    """Cut the windows of all texts into runs.

    Equal windows have equal least grams at equal places within them, so only
    runs with equal grams can hold them. A window lies in exactly one run.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    raw = np.frombuffer(b"".join(texts), np.uint8)
    mask = np.uint64(_CHUNK)
    found = [[np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)] * 2]
    for start in range(0, max(0, len(raw) - WINDOW + 1), _CHUNK - WINDOW + 1):
        part = raw[start:start + _CHUNK]
        if len(part) < WINDOW:
            break
        hashes = _hashes(part, GRAM)
        least = _least((hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64), _GRAMS)
        places = np.arange(start, start + len(least))
        text = np.searchsorted(ends, places[[0, -1]], "right")
        inside = np.repeat(ends[text[0]:text[1] + 1], np.diff(np.clip(np.concatenate(
            [[start], ends[text[0]:text[1] + 1]]), start, start + len(least)))) - places >= WINDOW
        first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])]))
        count = np.diff(np.append(first, len(least)))
        first, count = first[inside[first]], count[inside[first]]
        anchor = (least[first] & mask).astype(np.int64)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
        content = _mixed(total[first + count + _GRAMS - 1] - total[first] + count.astype(np.uint64))
        own = np.searchsorted(ends, first + start, "right")
        found.append([own, first + start - (ends - lengths)[own], count, anchor - first, hashes[anchor], content])
    return Runs(*map(np.concatenate, zip(*found)))


def window_digests(text: bytes) -> np.ndarray:
    """A 64-bit digest of each window of one text."""
    hashes = _hashes(np.frombuffer(text, np.uint8), 128)
    return _mixed(hashes[:len(text) - WINDOW + 1] * _FACTORS[6] + hashes[WINDOW - 128:] * _FACTORS[7])


class Suffix(NamedTuple):
    """The bytes from an anchor on, those before it backwards, and which windows around it count."""

    right: bytes
    left: bytes
    count: int
    owner: bytes


def front_coded(suffixes: list[Suffix]) -> list[tuple[int, bytes, bytes, int, bytes]]:
    """A sorted run in which each suffix keeps only what differs from the one before."""
    run, before = [], b""
    for s in sorted(suffixes):
        shared = common(before, s.right, 0)
        run.append((shared, s.right[shared:], s.left, s.count, s.owner))
        before = s.right
    return run


def common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, given that ``known`` bytes agree."""
    size = min(len(a), len(b))
    x = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (x.bit_length() + 7) // 8


def merged(runs: list[list[tuple]]) -> Iterator[tuple[int, Suffix]]:
    """Merge front-coded runs; each suffix comes with the length it shares with the one before.

    A loser tree plays the runs against each other. Each run's head knows how
    much it shares with the last suffix that came out. Of two heads the one
    that shares more comes first, without a look at their bytes; only heads that
    share equally much are compared, from the first unknown byte on.
    """
    size = 1 << max(0, (len(runs) - 1).bit_length())
    heads: list[Suffix | None] = [None] * size
    shared, places = [0] * size, [0] * size

    def advance(i: int) -> None:
        run, place = runs[i] if i < len(runs) else [], places[i]
        if place == len(run):
            heads[i] = None
            return
        keep, tail, left, count, owner = run[place]
        shared[i] = keep
        heads[i] = Suffix((heads[i].right[:keep] if keep else b"") + tail, left, count, owner)
        places[i] = place + 1

    def play(i: int, j: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        a, b = heads[i], heads[j]
        if a is None or b is None:
            return (j, i) if a is None else (i, j)
        if shared[i] != shared[j]:
            return (i, j) if shared[i] > shared[j] else (j, i)
        equal = common(a.right, b.right, shared[i])
        if a.right[equal:equal + 1] > b.right[equal:equal + 1]:
            i, j = j, i
        shared[j] = equal
        return i, j

    for i in range(size):
        advance(i)
    losers, winners = [0] * size, [*[0] * size, *range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        yield shared[best], heads[best]
        advance(best)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_windows(merge: Iterator[tuple[int, Suffix]]) -> Iterator[tuple[bytes, int, int]]:
    """Owner, first and end of windows, counted within their run, that another run of the merge holds too.

    A window with ``d`` bytes before the anchor equals another if their
    suffixes share the other ``WINDOW - d`` bytes, which the merge has told, and
    the ``d`` bytes before are the same.
    """
    shared, suffixes = zip(*merge, strict=True) if (merge := list(merge)) else ((), ())
    if not suffixes:
        return
    shared = np.array(shared)
    depth = np.array([len(s.left) for s in suffixes])
    count = np.array([s.count for s in suffixes])
    most = int(depth.max())
    left = np.frombuffer(b"".join(s.left.ljust(most, b"\0") for s in suffixes), np.uint8).reshape(len(suffixes), most)
    digest = np.zeros(len(suffixes), np.uint64)
    repeated = np.zeros((len(suffixes), _GRAMS + 1), bool)  # by window of the run
    for d in range(most + 1):
        if d:
            digest = digest + _mixed(_BYTES[left[:, d - 1]] * _DEPTHS[d - 1])
        active = np.flatnonzero((d <= depth) & (d > depth - count))
        if len(active) > 1:
            group = np.cumsum(shared < WINDOW - d)[active]
            order = np.lexsort((digest[active], group))
            same = (np.diff(group[order]) == 0) & (np.diff(digest[active][order]) == 0)
            again = active[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]]
            repeated[again, depth[again] - d] = True
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, starts = np.nonzero(edges == 1)
    for row, start, end in zip(rows, starts, np.nonzero(edges == -1)[1]):
        yield suffixes[row].owner, int(start), int(end)
