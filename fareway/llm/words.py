"""Words and word hashes of whole texts, computed with numpy over Arrow buffers.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. All functions work on batches of texts and keep memory in proportion
to one bounded slice of a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
"""Texts are processed in slices of about this many bytes; a longer text gets its own slice."""

LONG_WORD = 256
"""Words of more bytes than this are hashed one by one."""

BLANKS = b" \t\n\v\f\r"
"""Characters that separate words."""

_SPACE = np.zeros(256, bool)
_SPACE[list(BLANKS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LEFT = np.uint64(0xBF58476D1CE4E5B9)
_RIGHT = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit integers (the SplitMix64 finaliser)."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * _LEFT
    x = (x ^ (x >> np.uint64(27))) * _RIGHT
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows holding about SLICE_BYTES of text each."""
    ends = text_offsets(batch.column(column))[1:]
    at = 0
    while at < len(ends):
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Byte offset of each text within the array's own text, with the total at the end."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    found = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1]
    return found.astype(np.int64) - int(found[0])


class Words:
    """The words of a slice of texts.

    `data` holds the texts' bytes, `start` and `end` each word's place in it, and
    `first[i]:first[i + 1]` are the words of text i. A null text has no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.fill_null("")
        self.offsets = text_offsets(texts)
        size = int(self.offsets[-1])
        self.data = np.zeros(size + 8, np.uint8)
        if size:
            kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
            at = int(np.frombuffer(texts.buffers()[1], kind)[texts.offset])
            self.data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[at:at + size]
        if lower:
            self.data = _LOWER[self.data]
        inside = np.zeros(size + 2, bool)
        np.logical_not(_SPACE[self.data[:size]], out=inside[1:-1])
        edge = np.zeros(size + 1, bool)
        edge[self.offsets] = True
        self.start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        self.end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal on every machine."""
        return span_hashes(self.data, self.start, self.end)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; `data` has 8 more bytes than the last span's end."""
    size = end - start
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    out = mix(eight[start] & _KEEP[np.minimum(size, 8)]) ^ size.astype(np.uint64)
    left = np.flatnonzero((size > 8) & (size <= LONG_WORD))
    done = 8
    while len(left):
        part = eight[start[left] + done] & _KEEP[np.minimum(size[left] - done, 8)]
        out[left] = mix(out[left] ^ part)
        done += 8
        left = left[size[left] > done]
    for i in np.flatnonzero(size > LONG_WORD):
        digest = hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` consecutive entries, by doubling; len - width + 1 values."""
    done, run = 0, hashes
    out: np.ndarray | None = None
    span = 1
    while True:
        if width & span:
            if out is None:
                out = run
            else:
                n = len(run) - done
                out = mix(out[:n] * _LEFT + run[done:done + n]) if n > 0 else run[:0]
            done += span
        span *= 2
        if span > width:
            return out[:max(0, len(hashes) - width + 1)]
        n = len(run) - span // 2
        run = mix(run[:n] * _RIGHT + run[span // 2:]) if n > 0 else run[:0]


def totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the flags or numbers between neighbouring offsets."""
    scan = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=scan[1:])
    return np.diff(scan[offsets])


def repeated(words: Words, hashes: np.ndarray, width: int) -> np.ndarray:
    """Marks words inside a window of `width` words that stands twice or more in its text."""
    text = words.text_of_word()
    keys = window_hashes(hashes, width)
    inside = np.flatnonzero(text[:len(keys)] == text[width - 1:])
    keys = mix(keys[inside] ^ mix(text[inside].astype(np.uint64)))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    edges = np.zeros(len(words) + 1, np.int64)
    if len(twice):
        hit = inside[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        edges[hit] += 1  # starts are unique, ends too
        edges[hit + width] -= 1
    return np.cumsum(edges[:-1]) > 0


def byte_flags(characters: bytes) -> np.ndarray:
    """A lookup table that marks these bytes."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table
