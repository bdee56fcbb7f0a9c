"""Periodic runs of words in documents, found on a grammar of the text.

A run is a stretch of words that repeats with some period at least twice, such
as a phrase pasted over and over.  The words of many documents are compressed
together in the manner of Re-Pair: the pairs that occur most often become
nonterminals, round after round, and the symbols left over are paired into a
balanced tree.  The lowest nonterminal that spans a run holds it whole, across
the boundary of its two parts.  So the runs across each nonterminal's boundary
are computed once, on its first occurrence, copied to all places where it was
put, and merged into the longest ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from eventcraft.llm.tables import column, extended
from eventcraft.llm.words import WHITE_SPACE, Words, gather, text_words

MIN_LENGTH = 12
# Bytes of text compressed together.
CHUNK_BYTES = 1 << 20
# Pairs of equal words compared at once.
BLOCK = 1 << 20
# Pairing by count ends when a round replaces a smaller part of the symbols than this.
LEAST_GAIN = 0.01

_PRIMES = (2147483647, 2147483629)
_BASES = (1103515245, 1566083941)


class _Matcher:
    """How far a text goes on matching itself from two positions, by prefix hashes modulo two primes."""

    def __init__(self, ids: np.ndarray):
        self._sums, self._powers = [], []
        for prime, base in zip(_PRIMES, _BASES):
            powers = np.ones(len(ids) + 1, np.int64)
            done, step = 1, base
            while done < len(powers):
                powers[done:2 * done] = powers[:len(powers) - done][:done] * step % prime
                done, step = 2 * done, step * step % prime
            # A sum of up to 2 ** 32 terms below 2 ** 31 needs no reduction.
            values = (ids + 1) * 48271 % prime * powers[:-1] % prime
            self._sums.append(np.concatenate([[0], np.cumsum(values)]))
            self._powers.append(powers)

    def same(self, a: np.ndarray, length: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``a`` equal those ``shift`` words later."""
        equal = np.ones(len(a), bool)
        for prime, sums, powers in zip(_PRIMES, self._sums, self._powers):
            left = (sums[a + length] - sums[a]) % prime * powers[shift] % prime
            equal &= left == (sums[a + shift + length] - sums[a + shift]) % prime
        return equal

    def reach(self, at: np.ndarray, limit: np.ndarray, shift: np.ndarray, forward: bool) -> np.ndarray:
        """Longest match of at most ``limit`` words that begins, or with ``forward`` off ends, at ``at``."""
        low, high = np.zeros(len(at), np.int64), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.same(at if forward else at - middle, middle, shift)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _paired(symbol: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose pair is more frequent than those it overlaps, and a number for each different pair."""
    key = np.where(last, -1, symbol * (symbol.max() + 1) + np.append(symbol[1:], 0))
    _, number, count = np.unique(key, return_inverse=True, return_counts=True)
    weight = np.where(last | (count[number] < 2), 0, count[number] * len(count) + number)
    before, after = np.append(0, weight[:-1]), np.append(weight[1:], 0)
    # In a run of one symbol every other pair is taken, from the left.
    place = np.arange(len(weight))
    begun = np.maximum.accumulate(np.where(weight == before, 0, place))
    taken = np.flatnonzero((weight > 0) & (weight >= before) & (weight >= after) & ((place - begun) % 2 == 0))
    return taken, number[taken]


def _neighbours(last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every other place of each document that has a symbol after it; all pairs count as different."""
    place = np.arange(len(last))
    first = np.maximum.accumulate(np.where(np.append(True, last[:-1]), place, 0))
    taken = np.flatnonzero(((place - first) % 2 == 0) & ~last)
    return taken, np.arange(len(taken))


def _rules(ids: np.ndarray, ends: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Begin, boundary, end and rule number of the nonterminals put in each round, if ``least`` words long."""
    symbol, at = ids, np.arange(len(ids) + 1)
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    by_count = True
    while not last.all():
        taken, rule = _paired(symbol, last) if by_count else _neighbours(last)
        if by_count and len(taken) < LEAST_GAIN * len(symbol):
            by_count = False
            continue
        begin, middle, end = at[taken], at[taken + 1], at[taken + 2]
        long = end - begin >= least
        yield begin[long], middle[long], end[long], rule[long]
        kept = np.ones(len(last), bool)
        kept[taken + 1] = False
        if by_count:
            symbol = symbol.copy()
            symbol[taken] = symbol.max() + 1 + np.unique(rule, return_inverse=True)[1]
            symbol = np.unique(symbol[kept], return_inverse=True)[1]
        last[taken] = last[taken + 1]
        last, at = last[kept], np.append(at[:-1][kept], at[-1])


class _Crossings:
    """Runs across the boundaries of nonterminals, in the words ``ids`` of some documents."""

    def __init__(self, ids: np.ndarray, least: int):
        self.ids, self.least = ids, least
        self.places = np.sort(ids * len(ids) + np.arange(len(ids)))
        self.matcher = _Matcher(ids)

    def _equal_words(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the places from ``low`` to before ``high`` that hold ``word`` begin in the index, and their number."""
        n = len(self.ids)
        first = np.searchsorted(self.places, word * n + low)
        return first, np.maximum(np.searchsorted(self.places, word * n + high) - first, 0)

    def find(self, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nonterminal, start, stop and period of every run across a boundary, cut off at the nonterminal's ends."""
        half = (end - begin) // 2
        # A run across the boundary repeats the word after it one period earlier, or the word before it one later.
        earlier = self._equal_words(self.ids[middle], np.maximum(begin, middle - half), middle)
        later = self._equal_words(self.ids[middle - 1], middle, np.minimum(end, middle + half))
        first, count = (np.concatenate([a, b]) for a, b in zip(earlier, later))
        node = np.tile(np.arange(len(begin)), 2)
        total, low, found = np.cumsum(count), 0, []
        while low < len(count):
            done = total[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(total, done + BLOCK, "right")))
            part = slice(low, high)
            place = self.places[gather(first[part], count[part])] % len(self.ids)
            of = np.repeat(node[part], count[part])
            found.append(self._extend(of, place, begin[of], middle[of], end[of]))
            low = high
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4

    def _extend(self, node, place, begin, middle, end) -> tuple[np.ndarray, ...]:
        anchor = np.minimum(place, middle - 1)
        period = np.where(place < middle, middle - place, place - middle + 1)
        # The words that match those one period later form a stretch around the anchor.
        needed = np.maximum(period, self.least - period)

        def near(step: int) -> np.ndarray:
            at = anchor + step
            inside = (at >= begin) & (at + period < end)
            return inside & (self.ids[np.where(inside, at, 0)] == self.ids[np.where(inside, at + period, 0)])

        right = left = np.ones(len(anchor), bool)
        for step in range(1, (-(-self.least // 2) - 1) // 2 + 1):
            right, left = right & near(step), left & near(-step)
        ok = right | left
        node, anchor, period, begin, end, needed = (x[ok] for x in (node, anchor, period, begin, end, needed))
        stop = anchor + self.matcher.reach(anchor, end - period - anchor, period, True)
        start = anchor - self.matcher.reach(anchor, anchor - begin, period, False)
        ok = stop - start >= needed
        node, start, stop, period = node[ok], start[ok], (stop + period)[ok], period[ok]
        # Of the periods of one stretch the smallest counts.
        order = np.lexsort([period, stop, start, node])
        node, start, stop, period = (x[order] for x in (node, start, stop, period))
        new = np.append(True, (node[1:] != node[:-1]) | (start[1:] != start[:-1]) | (stop[1:] != stop[:-1]))[:len(node)]
        return node[new], start[new], stop[new], period[new]


def _longest(start: np.ndarray, stop: np.ndarray, period: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Runs that no longer run of the same period holds, in order of start and period."""
    order = np.lexsort([-stop, start, period])
    start, stop, period = start[order], stop[order], period[order]
    reach = np.maximum.accumulate(period * (n + 1) + stop)
    kept = np.append(True, reach[1:] > reach[:-1])[:len(start)]
    start, stop, period = start[kept], stop[kept], period[kept]
    order = np.lexsort([period, start])
    return start[order], stop[order], period[order]


def find_runs(ids: np.ndarray, ends: np.ndarray, least: int = MIN_LENGTH) -> tuple[np.ndarray, ...]:
    """Start, stop and period of all runs in texts that end before the positions ``ends`` of the word numbers ``ids``."""
    runs = [(np.zeros(0, np.int64),) * 3]
    if len(ids):
        crossings = _Crossings(ids, least)
        for begin, middle, end, rule in _rules(ids, ends, least):
            order = np.argsort(rule, kind="stable")
            begin, rule = begin[order], rule[order]
            first = np.flatnonzero(np.append(True, rule[1:] != rule[:-1])[:len(rule)])
            copies = np.diff(np.append(first, len(rule)))
            node, start, stop, period = crossings.find(begin[first], middle[order][first], end[order][first])
            # Every other occurrence of the nonterminal holds the same runs.
            places = begin[gather(first[node], copies[node])]
            moved = places - np.repeat(begin[first[node]], copies[node])
            start, stop, period = (np.repeat(x, copies[node]) for x in (start, stop, period))
            runs.append((start + moved, stop + moved, period))
    return _longest(*(np.concatenate(x) for x in zip(*runs)), len(ids))


def _collapsed(words: Words, start: np.ndarray, stop: np.ndarray, period: np.ndarray) -> pa.Array:
    """Texts of single-spaced words without those that repeat a run's first period."""
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, stop, -1)
    kept = np.flatnonzero(np.cumsum(covered)[:-1] == 0)
    size = words.end[kept] - words.start[kept] + 1
    ends = np.cumsum(size)
    text = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
    text[gather(ends - size, size - 1)] = words.text[gather(words.start[kept], size - 1)]
    bound = np.concatenate([[0], ends])[np.searchsorted(kept, words.first)]
    data = text.tobytes()
    texts = [data[a:max(a, b - 1)] for a, b in zip(bound.tolist(), bound[1:].tolist())]
    return pa.array(texts, pa.binary()).cast(pa.string())


_RUNS = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def periodic_runs(docs: DataFrame, least: int = MIN_LENGTH) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` to documents with a ``text`` column.

    A run is a stretch of at least ``least`` consecutive words, and at least
    twice its smallest period, in which words one period apart are identical
    and which can't be made longer.  ``runs`` lists the number of its first
    word (from 0), its length and its period, in order of start and period.
    ``collapsed_text`` keeps each run's first period and joins the words that
    are left by single spaces.  Words are parted by ASCII white space.

    NULL and empty texts have no runs and an empty collapsed text.  Repeated
    rows are treated alike.  Columns of the same names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed_text")]
    docs = docs.select(*map(column, kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_words(batch["text"], WHITE_SPACE, size=CHUNK_BYTES):
                ids = np.unique(words.hashes(), return_inverse=True)[1].astype(np.int64)
                filled = words.counts > 0
                start, stop, period = find_runs(ids, words.first[1:][filled], least)
                of = np.searchsorted(words.first, start, "right") - 1
                found = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (start - words.first[of], stop - start, period)], ["start", "length", "period"])
                offsets = np.searchsorted(start, words.first).astype(np.int32)
                rows = batch.slice(words.low, words.high - words.low)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(pa.array(offsets), found), _collapsed(words, start, stop, period)],
                    [*kept, "runs", "collapsed_text"])

    return docs.mapInArrow(run, extended(docs.schema, runs=ArrayType(_RUNS), collapsed_text=StringType()))
