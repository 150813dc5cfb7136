"""Hashes of the words and word shingles of many texts at once, in numpy.

A word is a run of characters other than space and the control characters
tab to carriage return; ``A-Z`` count as ``a-z``. All texts of an Arrow batch
lie in one byte buffer, so the words of the batch are found and hashed
without a loop over texts, in blocks that end between words. Hashes have 64
bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_STEP = np.uint64(0xD6E8FEB86659FD93)
# Bytes hashed in one go; only a longer word makes a block longer.
_BLOCK_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


EXACT_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_VALUES = EXACT_VALUES.copy()
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@dataclass(frozen=True)
class Words:
    """Word hashes of consecutive texts; text ``i`` owns ``hashes[starts[i]:starts[i + 1]]``."""

    hashes: np.ndarray
    starts: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.starts[i] : self.starts[i + 1]]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers 0 to n - 1 and their inverses modulo 2**64."""
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
    up, down = np.full(n, _MULTIPLIER), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_POWERS = _powers(1 << 16)


def text_slices(batch: pa.RecordBatch, most_bytes: int = 1 << 21, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of a batch, in order, in slices whose ``column`` has about ``most_bytes`` together."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < batch.num_rows:
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """Hash of the bytes of each span; spans are in order and don't overlap. ``values`` stands for the byte values."""
    global _POWERS
    hashes, i = np.empty(len(begin), np.uint64), 0
    while i < len(begin):
        j = max(i + 1, int(np.searchsorted(begin, begin[i] + _BLOCK_BYTES)))
        first, last, low = begin[i:j] - begin[i], end[i:j] - begin[i], begin[i]
        own = data[low : low + last[-1]]
        if len(own) > len(_POWERS[0]):
            _POWERS = _powers(max(len(own), 2 * len(_POWERS[0])))
        up, down = _POWERS
        total = np.empty(len(own) + 1, np.uint64)
        total[0] = 0
        np.cumsum(values[own] * up[: len(own)], out=total[1:])
        hashes[i:j] = mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64))
        i = j
    return hashes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, joined, and where each begins, followed by the total size; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hash_words(texts: pa.Array, gap: np.ndarray = _IS_SPACE) -> Words:
    """Hash the words of every text of a string array; a null text has none.

    ``gap`` says of each byte value whether it lies between words.
    """
    data, offsets = text_bytes(texts)
    inside = ~gap[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    joined = starts[inside[starts] & inside[starts - 1]]  # the end of one text and the start of the next one
    if len(joined):
        edges = np.sort(np.concatenate([edges, joined, joined]))
    begin, end = edges[::2], edges[1::2]
    return Words(hash_spans(data, begin, end), np.searchsorted(begin, offsets))


def hash_shingles(words: Words, size: int, short_as_one: bool = False) -> Words:
    """Hash every run of ``size`` words within a text.

    With ``short_as_one``, a text of fewer words (but at least one) has its whole word sequence as its only shingle.
    """
    counts = np.diff(words.starts)
    kept = np.maximum(counts - size + 1, 0)
    n = len(words.hashes)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled[: n - k] = rolled[: n - k] * _SHINGLE_STEP + words.hashes[k:] if n > k else rolled[:0]
    starts = np.concatenate([[0], np.cumsum(kept)])
    first = np.repeat(words.starts[:-1], kept) + np.arange(starts[-1]) - np.repeat(starts[:-1], kept)
    shingles = mix(rolled[first])
    short = np.flatnonzero((counts > 0) & (counts < size)) if short_as_one else []
    if len(short) == 0:
        return Words(shingles, starts)
    wholes = np.empty(len(short), np.uint64)
    for at, i in enumerate(short):
        whole = np.uint64(counts[i])
        for word in words.of(i):
            whole = np.multiply(whole, _SHINGLE_STEP, dtype=np.uint64) + word
        wholes[at] = whole
    shingles = np.insert(shingles, starts[short], mix(wholes))
    kept[short] = 1
    return Words(shingles, np.concatenate([[0], np.cumsum(kept)]))
