"""Removal of passages that repeat across a corpus, by compaction of a sparse de Bruijn graph.

A window is a run of twenty consecutive words.  Keying every window of a
large corpus would move many times its size, so windows are joined into paths
first.  Each window picks the five-word edge with the smallest hash inside it
as its anchor; equal windows pick equal anchors.  Neighbouring windows with
the same anchor form a path, on average eight windows long.

1. Anchors are counted; a window can only repeat if its anchor does.
2. Paths around repeated anchors are grouped.  Where equal paths repeat, all
   windows of the later copies repeat, and the source coordinates say which
   copy is the first.
3. Where an anchor has several different paths the graph branches.  The first
   copy of each such path is opened into its windows, and these are compared
   one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcraft.llm.tables import stored
from eventcraft.llm.words import WHITE_SPACE, Spans, Words, signed, text_words

WINDOW = 20
EDGE = 5
_LAST = (1 << 63) - 1
_INDEX = np.uint64(0xFFFFFFFF)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _paths(words: Words, window: int) -> tuple[np.ndarray, ...] | None:
    """Document, first word, number of windows, anchor hash and path hash of every path."""
    if len(words) < window:
        return None
    spans, n = Spans(words.hashes()), len(words)
    begin = np.arange(n - EDGE + 1)
    edges = spans.hash(begin, begin + EDGE)
    # The low half holds the position, so that the leftmost of equal edges is taken.
    lowest = _lowest((edges & ~_INDEX) | begin.astype(np.uint64), window - EDGE + 1)
    document = words.document()
    start = np.flatnonzero(document[:n - window + 1] == document[window - 1:])
    if not len(start):
        return None
    anchor = (lowest[start] & _INDEX).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    count = np.diff(np.append(first, len(start)))
    start, anchor = start[first], anchor[first]
    return document[start], start, count, edges[anchor], spans.hash(start, start + count + window - 1)


def _anchors(window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_words(batch["text"], WHITE_SPACE):
                if found := _paths(words, window):
                    yield pa.RecordBatch.from_arrays([pa.array(signed(found[3]))], ["anchor"])
    return scan


_PATH = "anchor long, path long, doc long, version long, start int, windows int"


def _located(window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, version = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc", "version"))
            for words in text_words(batch["text"], WHITE_SPACE):
                if found := _paths(words, window):
                    document, start, count, anchor, path = found
                    row = document + words.low
                    yield pa.RecordBatch.from_arrays([
                        pa.array(signed(anchor)), pa.array(signed(path)), pa.array(doc[row]), pa.array(version[row]),
                        pa.array((start - words.first[document]).astype(np.int32)), pa.array(count.astype(np.int32)),
                    ], ["anchor", "path", "doc", "version", "start", "windows"])
    return scan


def _opened(window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, version = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc", "version"))
            paths = batch["paths"]
            for words in text_words(batch["text"], WHITE_SPACE):
                spans = Spans(words.hashes())
                own = paths.slice(words.low, words.high - words.low)
                row = np.repeat(np.arange(words.low, words.high), own.value_lengths().to_numpy())
                flat = own.flatten()
                begin, count, anchor = (flat.field(k).to_numpy().astype(np.int64) for k in (0, 1, 2))
                row, begin, anchor = np.repeat(row, count), np.repeat(begin, count), np.repeat(anchor, count)
                begin += np.arange(len(begin)) - np.repeat(np.cumsum(count) - count, count)
                at = begin + words.first[row - words.low]
                yield pa.RecordBatch.from_arrays([
                    pa.array(signed(spans.hash(at, at + window))), pa.array(doc[row]), pa.array(version[row]),
                    pa.array(begin.astype(np.int32)), pa.array(anchor),
                ], ["window", "doc", "version", "start", "anchor"])
    return scan


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents in order of id, NULL last; ``version`` tells texts under one id apart."""
    return docs.withColumns({
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)), "version": F.xxhash64("text"),
    })


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges of ``docs`` (``doc_id``, ``text``) that an earlier place of the corpus already holds.

    One row per path or window: ``doc``, ``version``, ``start`` and ``stop``
    (exclusive).  Earlier means a smaller ``doc_id``, or an earlier word of the
    same document.  Ranges of one document may overlap.
    """
    texts = _keyed(docs.select("doc_id", "text"))
    repeated = stored(
        texts.select("text").mapInArrow(_anchors(window), "anchor long")
        .groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    paths = stored(
        texts.select("doc", "version", "text").mapInArrow(_located(window), _PATH)
        .join(repeated, "anchor", "left_semi"), "repeated-paths")
    firsts = stored(
        paths.groupBy("anchor", "path").agg(F.min(F.struct("doc", "start", "version", "windows")).alias("first")),
        "first-paths")
    later = (
        paths.join(firsts, ["anchor", "path"])
        .where(F.struct("doc", "start") > F.struct("first.doc", "first.start"))
        .select("doc", "version", "start", (F.col("start") + F.col("windows") + (window - 1)).alias("stop")))
    branching = firsts.groupBy("anchor").count().where("count > 1")
    opened = (
        firsts.join(branching, "anchor", "left_semi").select("first.*", "anchor")
        .groupBy("doc", "version").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("paths")))
    windows = stored(
        texts.select("doc", "version", "text").join(opened, ["doc", "version"])
        .mapInArrow(_opened(window), "window long, doc long, version long, start int, anchor long"), "branch-windows")
    # Equal windows have equal anchors, so both hashes must agree.
    origin = windows.groupBy("anchor", "window").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n"))
    return later.unionAll(
        windows.join(origin.where("n > 1"), ["anchor", "window"]).where(F.struct("doc", "start") > F.col("first"))
        .select("doc", "version", "start", (F.col("start") + window).alias("stop")))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(texts, batch["spans"]):
            words = (text.as_py() or b"").split()
            n_words.append(len(words))
            if spans.is_valid:
                flat = spans.values
                keep = np.zeros(len(words) + 1, np.int64)
                np.add.at(keep, flat.field(0).to_numpy(), 1)
                np.add.at(keep, flat.field(1).to_numpy(), -1)
                words = [w for w, covered in zip(words, np.cumsum(keep).tolist()) if not covered]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        new = {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
               "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}
        names = [n for n in batch.schema.names if n != "spans"] + list(new)
        yield pa.RecordBatch.from_arrays([new[n] if n in new else batch[n] for n in names], names)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``text`` of every row with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if any window of ``window`` words that covers it also starts
    earlier in the corpus; the words left are joined by single spaces.  Words
    are parted by ASCII white space and compared as they are.

    A NULL or empty text has no words and keeps an empty text.  Rows without
    ``doc_id`` come after all others.  Rows with the same ``doc_id`` and start
    are no earlier than each other, so repeated rows are all treated alike.
    """
    texts = _keyed(docs.select("doc_id", "text"))
    spans = repeated_spans(docs, window).groupBy("doc", "version").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))
    return (
        texts.join(spans, ["doc", "version"], "left").select("doc_id", "text", "spans")
        .mapInArrow(_remove, "doc_id long, text string, n_words long, n_removed long, kept_text string"))
