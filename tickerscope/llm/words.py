"""Vectorised word splitting and hashing over Arrow string columns.

A word is a maximal run of characters other than space, tab, newline, vertical tab,
form feed and carriage return, taken unchanged. All hashes are pure functions of the
word's UTF-8 bytes, so every task gives equal words equal values.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PACKED_SCHEMA = "doc_id long, n_bytes int, packed binary"
# Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 18

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: a bijection whose output bits all depend on all input bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each, or of one longer text."""
    if len(texts) == 0:
        return
    offsets = _offsets(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    raw = np.frombuffer(texts.buffers()[1], dtype=kind)
    return raw[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words and word hashes of a string array without nulls.

    ``lower`` maps A-Z to a-z first and leaves every other character alone.
    """
    offsets = _offsets(texts)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0]:offsets[-1]] if buffer else \
        np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    starts_here = inside[1:] & ~inside[:-1]
    ends_here = ~inside[1:] & inside[:-1]
    bounds = offsets[1:-1]
    joined = bounds[inside[bounds] & inside[bounds + 1]]   # words that touch across two texts
    starts_here[joined] = True
    ends_here[joined] = True
    starts = np.flatnonzero(starts_here)
    ends = np.flatnonzero(ends_here)
    first = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return Words(np.empty(0, np.uint64), first, starts, ends, data)
    lengths = ends - starts
    # Each byte adds a value drawn from its position in the word and its own value.
    at = np.flatnonzero(inside[1:-1])
    word_offset = np.cumsum(lengths) - lengths
    position = np.arange(len(at)) - np.repeat(word_offset, lengths)
    drawn = mix((position.astype(np.uint64) * np.uint64(256) + data[at] + np.uint64(1)) * _GOLDEN)
    hashes = mix(np.add.reduceat(drawn, word_offset) + lengths.astype(np.uint64))
    return Words(hashes, first, starts, ends, data)


def sequence_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by the position of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, (seed * int(_GOLDEN) + size) % 2**64, dtype=np.uint64)
    for k in range(size):
        total = (total ^ words[k:k + n]) * np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
    return mix(total)


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: ids with compressed texts and their length; a null text is empty."""
    codec = pa.Codec("zstd")
    for batch in batches:
        for start, stop in text_slices(batch.column(1)):
            texts = [(t.as_py() or "").encode() for t in batch.column(1)[start:stop]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, stop - start), pa.array(map(len, texts), pa.int32()),
                 pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())],
                names=["doc_id", "n_bytes", "packed"])


def unpacked_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, pa.Array]]:
    """Row ranges of a batch of packed texts, with their texts."""
    codec, sizes = pa.Codec("zstd"), batch.column(1).to_numpy()
    start = 0
    while start < len(batch):
        fits = int(np.searchsorted(np.cumsum(sizes[start:]), SLICE_BYTES, side="right"))
        stop = start + max(fits, 1)
        yield start, stop, pa.array(
            [codec.decompress(p.as_buffer(), int(n), asbytes=True).decode()
             for p, n in zip(batch.column(2)[start:stop], sizes[start:stop])], pa.string())
        start = stop
