"""Words of a text column as numpy arrays: byte positions, document ranges and stable 64-bit hashes.

An Arrow text column is one run of UTF-8 bytes.  The functions here find the
words of many documents in it at once, without making a Python object for
each word.  Separators are ASCII characters, so bytes can be compared as
they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer document is handled alone.
CHUNK_BYTES = 1 << 22

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Every ASCII character but digits and letters parts words.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = True
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 4096
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Words:
    """Words of the documents ``low`` to ``high`` of a column; ``first[i]:first[i + 1]`` are those of document ``low + i``."""

    low: int
    high: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document(self) -> np.ndarray:
        """The document of each word, counted from ``low``."""
        return np.repeat(np.arange(self.high - self.low), self.counts)

    def word(self, i: int) -> bytes:
        return self.text[self.start[i]:self.end[i]].tobytes()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every process."""
        length = self.end - self.start
        out = mix(length.astype(np.uint64) + np.uint64(_BASE))
        padded = np.concatenate([self.text, np.zeros(8, np.uint8)])
        eights = np.ndarray((len(self.text) + 1,), "<u8", padded, strides=(1,))
        at, lane = np.flatnonzero(length <= _LONG_WORD), 0
        while len(at):
            left = length[at] - lane
            piece = eights[self.start[at] + lane] & _KEEP[np.minimum(left, 8)]
            out[at] = mix(out[at] * np.uint64(_BASE) ^ piece)
            at, lane = at[left > 8], lane + 8
        for i in np.flatnonzero(length > _LONG_WORD):
            out[i] = int.from_bytes(hashlib.blake2b(self.word(i), digest_size=8).digest(), "little")
        return out


def text_words(texts: pa.Array, breaks: np.ndarray, lower: bool = False, size: int = CHUNK_BYTES) -> Iterator[Words]:
    """Words of every document of a text column, about ``size`` bytes of text at a time.  A NULL text has none."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    rows = len(texts)
    if not rows:
        return
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < rows:
        high = max(low + 1, int(np.searchsorted(at, at[low] + size, "right")) - 1)
        text = data[at[low]:at[high]]
        yield _find(low, high, _LOWER[text] if lower else text, at[low:high + 1] - at[low], breaks)
        low = high


def _find(low: int, high: int, text: np.ndarray, at: np.ndarray, breaks: np.ndarray) -> Words:
    inside = ~breaks[text]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = at[:-1] < at[1:]
    head, tail = at[:-1][filled], at[1:][filled] - 1
    begins[head], ends[tail] = inside[head], inside[tail]
    start = np.flatnonzero(begins)
    return Words(low, high, text, start, np.flatnonzero(ends) + 1, np.searchsorted(start, at))


class Spans:
    """Hashes of any run of consecutive words, each from two running sums."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self._back = _powers(_INVERSE, n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * _powers(_BASE, n + 1)[:n], out=self._sums[1:])

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of the words ``start`` up to, not including, ``stop``."""
        total = (self._sums[stop] - self._sums[start]) * self._back[start]
        return mix(total + (stop - start).astype(np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def signed(x: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed long."""
    return x.view(np.int64)


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of runs that begin at ``starts``, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
