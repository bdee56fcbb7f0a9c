"""Benchmark passages in training documents, found with Wu-Manber multi-pattern search over words.

Every run of ten consecutive words of a benchmark item is a pattern (an item
with fewer words is one pattern).  The search looks at the last two words of
a possible occurrence.  A shift table tells how far it may jump when no
pattern has these two words near its end, so most words are never looked at.
Where the shift is zero, the two words select a bucket of patterns, the first
two words narrow it, and the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcraft.llm.tables import stored
from eventcraft.llm.words import PUNCTUATION, Words, text_words

WINDOW = 10
# Benchmark words searched for in one pass; a larger benchmark takes more passes.
PASS_WORDS = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Patterns:
    """Shift table and buckets for patterns of one length in words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[int, int] = {}
        self.buckets: dict[int, dict[int, dict[bytes, set[str]]]] = {}

    def add(self, blocks: list[int], words: list[bytes], item: str | None) -> None:
        """``blocks[i]`` is the hash of the block that ends with word ``i`` of the pattern."""
        for i in range(self.block - 1, self.length):
            self.shift[blocks[i]] = min(self.length - 1 - i, self.shift.get(blocks[i], self.skip))
        bucket = self.buckets.setdefault(blocks[-1], {}).setdefault(blocks[self.block - 1], {})
        items = bucket.setdefault(b" ".join(words), set())
        if item is not None:
            items.add(item)

    def search(self, words: Words, blocks: list[int], begin: int, end: int) -> Iterator[tuple[int, set[str]]]:
        """First word and items of each occurrence within the words ``begin`` to ``end``."""
        at, shift, skip = begin + self.length - 1, self.shift.get, self.skip
        while at < end:
            step = shift(blocks[at], skip)
            if step:
                at += step
                continue
            first = at - self.length + 1
            same_ends = self.buckets[blocks[at]].get(blocks[first + self.block - 1])
            if same_ends:
                items = same_ends.get(b" ".join(words.word(i) for i in range(first, at + 1)))
                if items is not None:
                    yield first, items
            at += 1


def _blocks(hashes: np.ndarray, size: int) -> np.ndarray:
    if size == 1:
        return hashes
    out = hashes.copy()
    out[1:] ^= hashes[:-1] * _MIX
    return out


def _build(items: list[tuple[str | None, str]], window: int) -> list[_Patterns]:
    found: dict[int, _Patterns] = {}
    for words in text_words(pa.array([text for _, text in items], pa.string()), PUNCTUATION, lower=True):
        hashes = words.hashes()
        for i, (begin, end) in enumerate(zip(words.first, words.first[1:])):
            if begin == end:
                continue
            length = int(min(window, end - begin))
            patterns = found.setdefault(length, _Patterns(length))
            blocks = _blocks(hashes[begin:end], patterns.block).tolist()
            own = [words.word(j) for j in range(begin, end)]
            for j in range(len(own) - length + 1):
                patterns.add(blocks[j:j + length], own[j:j + length], items[words.low + i][0])
    return list(found.values())


def _passes(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str | None, str]]]:
    """Items in lists of about ``limit`` words, read one partition at a time."""
    batch, size, done = [], 0, False
    rows = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    for item, text in rows.toLocalIterator():
        batch.append((item, text))
        size += len(text) // 4 + 1
        if size >= limit:
            yield batch
            batch, size, done = [], 0, True
    if batch or not done:
        yield batch


def _merge(spans: Iterable[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], stop)
        else:
            out.append({"start": start, "stop": stop})
    return out


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def _search(patterns: list[_Patterns]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            spans, items = batch["hit_spans"].to_pylist(), batch["hit_items"].to_pylist()
            for words in text_words(batch["text"], PUNCTUATION, lower=True):
                counts[words.low:words.high] = words.counts
                hashes = words.hashes()
                blocks = {size: _blocks(hashes, size).tolist() for size in {p.block for p in patterns}}
                for i, (begin, end) in enumerate(zip(words.first.tolist(), words.first[1:].tolist())):
                    hits = [
                        (first - begin, first - begin + p.length, found)
                        for p in patterns for first, found in p.search(words, blocks[p.block], begin, end)
                    ]
                    if hits:
                        row = words.low + i
                        earlier = [(s["start"], s["stop"]) for s in spans[row]]
                        spans[row] = _merge(earlier + [(start, stop) for start, stop, _ in hits])
                        items[row] = sorted(set(items[row]).union(*(found for _, _, found in hits)))
            new = {
                "n_words": pa.array(counts), "hit_spans": pa.array(spans, _SPANS),
                "hit_items": pa.array(items, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([new.get(n, batch[n]) for n in batch.schema.names], batch.schema.names)
    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            pass_words: int = PASS_WORDS) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``hit_items`` to documents with a ``text`` column.

    ``hit_spans`` lists the word ranges covered by occurrences of benchmark
    windows, merged where they touch; ``hit_items`` lists the ids of the items
    they come from, sorted as text.  Words are runs of digits, letters and
    non-ASCII characters; A to Z count as a to z.

    A NULL or empty text has no words and no hits.  A benchmark item without
    words is never found.  An item without id marks words but is not listed.
    Repeated items count once.  Columns of the same names are replaced.
    """
    own = {"n_words": F.lit(0).cast("long"), "hit_spans": F.array().cast("array<struct<start:int,stop:int>>"),
           "hit_items": F.array().cast("array<string>")}
    found = docs.withColumns(own)
    for i, items in enumerate(_passes(benchmark, pass_words)):
        if i:
            found = stored(found, "benchmark-pass")
        found = found.mapInArrow(_search(_build(items, window)), found.schema)
    return found
