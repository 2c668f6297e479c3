"""Arrow text columns as numpy arrays of bytes, words and word windows.

A word is a run of bytes other than space and the control characters 9 to 13. Words
and windows are represented by 64-bit hashes that are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SEGMENT_BYTES = 1 << 20
TALLY_WAITING = 1 << 18
TALLY_KEYS = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    """One entry per word: the row of its text, its hash and its number of characters."""

    row: np.ndarray
    hash: np.ndarray
    chars: np.ndarray


class Tally:
    """Counts keys; what it holds grows with the distinct ones only."""

    def __init__(self):
        self.keys, self.sums, self.waiting, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def add(self, keys: np.ndarray) -> None:
        """Count each of these keys once more."""
        self.waiting.append(np.unique(keys, return_counts=True))
        self.size += len(self.waiting[-1][0])
        if self.size > max(len(self.keys), TALLY_WAITING):
            self._merge()

    def _merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        sums = np.concatenate([self.sums, *(n for _, n in self.waiting)])
        order = np.argsort(keys, kind="stable")
        keys, sums = keys[order], sums[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        self.keys, self.waiting, self.size = keys[first], [], 0
        self.sums = np.add.reduceat(sums, first) if len(first) else sums

    def full(self) -> bool:
        """Whether it is time to pass on what was counted."""
        return len(self.keys) > TALLY_KEYS

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys in order and the sum of each; the count starts anew."""
        self._merge()
        found = self.keys, self.sums
        self.__init__()
        return found


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about `size` bytes; a longer text is a slice of its own."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column, and the positions where its texts start and end.

    A null text is empty.
    """
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return (np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]],
            bounds.astype(np.int64) - int(bounds[0]))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def is_break(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can be used."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_spans(data: np.ndarray, keep: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the kept bytes from each start up to the next one, or the end of the data.

    The work goes on in parts of about SEGMENT_BYTES, cut at starts.
    """
    hashes = np.zeros(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        begin = int(starts[done])
        until = int(np.searchsorted(starts, begin + SEGMENT_BYTES))
        until = max(until, done + 1)
        end = int(starts[until]) if until < len(starts) else len(data)
        values = (data[begin:end].astype(np.uint64) + np.uint64(1)) * _powers(BASE, end - begin)
        values[~keep[begin:end]] = 0
        own = starts[done:until] - begin
        hashes[done:until] = np.add.reduceat(values, own) * _powers(INVERSE, end - begin)[own]
        done = until
    return mix(hashes)


def words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The words of the texts that `text_bytes` returned, in order."""
    inside = ~is_break(data)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    chars = inside & ((data & 0xC0) != 0x80)
    return Words(np.searchsorted(bounds, starts, "right") - 1, hash_spans(data, inside, starts),
                 np.add.reduceat(chars, starts, dtype=np.int64) if len(starts) else starts)


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for the window of `size` words that starts at each word, and if it is whole.

    A window that its text's end cuts short covers the words that are left.
    """
    count = len(found.row)
    total, whole = found.hash.copy(), np.ones(count, bool)
    for shift in range(1, size):
        whole = np.zeros(count, bool)
        whole[:count - shift] = found.row[shift:] == found.row[:count - shift]
        after = np.zeros(count, np.uint64)
        after[:count - shift] = found.hash[shift:]
        total = total * np.uint64(BASE) + np.where(whole, after, np.uint64(0))
    return mix(total), whole


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each window of `size` words; a shorter text has one of all its words."""
    hashes, whole = windows(found, size)
    if len(whole):
        whole[0] = True
        whole[1:] |= found.row[1:] != found.row[:-1]
    return found.row[whole], hashes[whole]


def per_row(rows: np.ndarray, count: int) -> np.ndarray:
    """How many entries each of `count` rows has."""
    return np.bincount(rows, minlength=count).astype(np.int64)
