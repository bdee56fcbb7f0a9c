"""Toxicity severity by cumulative-link ordinal regression over words and their parts.

Severity has four grades: 0 for harmless text, 1 to 3 for toxic text.  All
grades share one weight per feature; ordered thresholds part them:
``P(grade <= k) = sigmoid(threshold[k] - weights . features)``.

Features are whole words and runs of four bytes inside words, so rare insults
share weight with their relatives.  Each feature is scaled by its evidence, and
a regularised fit weighs them all: no language needs a minimum of labels.

Labels only say whether a text is toxic.  The grades of toxic training texts
come from how much evidence they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from eventcraft.llm.labelled import labelled_sample
from eventcraft.llm.tables import column, extended, stored
from eventcraft.llm.words import PUNCTUATION, Words, gather, mix, signed, text_words

# Labelled documents that the model is fitted on, at most.
SAMPLE = 20_000
# Bytes in a part of a word.
PART = 4
GRADES = 4


@dataclass
class SeverityModel:
    """``features`` holds sorted hashes; ``weights`` and ``thresholds`` are shared by all grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, score: np.ndarray) -> np.ndarray:
        """Expected grade for sums of weights."""
        return _sigmoid(score[:, None] - self.thresholds[None, :]).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _find(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of hashes among the sorted ``known`` ones, -1 where absent."""
    if not len(known):
        return np.full(len(hashes), -1)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[place] == hashes, place, -1)


def _features(words: Words, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Documents and feature hashes, each pair once and in document order; with ``known``, places of the known features."""
    whole, first, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
    start, sizes = words.start[first], np.maximum(words.end[first] - words.start[first] - PART + 1, 0)
    at, owner = gather(start, sizes), np.repeat(np.arange(len(whole)), sizes)
    # The same bytes are another feature at the beginning of a word.
    part = (at == start[owner]).astype(np.uint64)
    for i in range(PART):
        part = part << np.uint64(8) | words.text[at + i]
    values, value = np.unique(np.concatenate([whole, mix(part + np.uint64(1))]), return_inverse=True)
    owner = np.concatenate([np.arange(len(whole)), owner])
    if known is not None:
        values = _find(known, values)
        hit = values[value] >= 0
        owner, value = owner[hit], value[hit]
    order = np.argsort(owner, kind="stable")
    sizes = np.bincount(owner, minlength=len(whole))
    begin = np.cumsum(sizes) - sizes
    pairs = np.repeat(words.document(), sizes[word]) * max(len(values), 1) + value[order][gather(begin[word], sizes[word])]
    document, value = np.divmod(np.unique(pairs), max(len(values), 1))
    return document, values[value]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents hold each feature, added up for a few megabytes of text at a time."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for words in text_words(batch["text"], PUNCTUATION, lower=True):
            document, features = _features(words)
            found, place = np.unique(features, return_inverse=True)
            in_toxic = np.bincount(place[toxic[words.low + document]], minlength=len(found))
            in_other = np.bincount(place, minlength=len(found)) - in_toxic
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(found)), pa.array(in_toxic), pa.array(in_other)], ["feature", "in_toxic", "in_other"])


def _places(known: np.ndarray):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_words(batch["text"], PUNCTUATION, lower=True):
                document, place = _features(words, known)
                ends = np.searchsorted(document, np.arange(words.high - words.low + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["toxic"].slice(words.low, len(ends) - 1), pa.ListArray.from_arrays(ends, place.astype(np.int32)),
                ], ["toxic", "places"])
    return scan


def _evidence(in_toxic: np.ndarray, in_other: np.ndarray, toxic: int, other: int) -> np.ndarray:
    """Log-likelihood ratio of each feature between toxic and other texts."""
    seen, total = in_toxic + in_other, toxic + other
    parts = []
    for count, size in ((in_toxic, toxic), (in_other, other)):
        for have, share in ((count, seen / total), (size - count, 1 - seen / total)):
            expected = np.maximum(size * share, 1e-12)
            parts.append(np.where(have > 0, have * np.log(np.maximum(have, 1e-12) / expected), 0))
    return np.maximum(2 * sum(parts), 0)


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, steps: int = 600) -> SeverityModel:
    """Fit on at most ``sample`` rows of ``labels`` (``doc_id``, ``toxic``).

    Spark counts the features; only those that are more frequent in toxic texts
    reach the driver.  Without toxic examples every text gets a severity near 0.
    """
    labelled = labelled_sample(docs, labels, "toxic", sample)
    texts = stored(labelled.select("text", (F.col("label").cast("int") > 0).alias("toxic")), "labelled-texts")
    n_toxic, n_other = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    counts = (
        texts.mapInArrow(_count_features, "feature long, in_toxic long, in_other long")
        .groupBy("feature").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_other").alias("in_other"))
        .where(F.col("in_toxic") * n_other > F.col("in_other") * n_toxic).toArrow())
    known, in_toxic, in_other = (counts[c].to_numpy() for c in ("feature", "in_toxic", "in_other"))
    known = known.view(np.uint64)
    order = np.argsort(known)
    known, scale = known[order], np.sqrt(_evidence(in_toxic, in_other, n_toxic, n_other))[order] / 5

    rows = texts.mapInArrow(_places(known), "toxic boolean, places array<int>").toArrow()
    toxic, place = rows["toxic"].to_numpy(), pc.list_flatten(rows["places"]).to_numpy()
    row = np.repeat(np.arange(len(toxic)), pc.list_value_length(rows["places"]).to_numpy())
    marked = np.bincount(row, scale[place] ** 2, minlength=len(toxic))
    cuts = np.quantile(marked[toxic], [1 / 3, 2 / 3]) if toxic.any() else np.zeros(2)
    grade = np.where(toxic, 1 + (marked > cuts[0]) + (marked > cuts[1]), 0)
    weights, thresholds = _fit(row, place, scale, grade, steps)
    return SeverityModel(known, weights * scale, thresholds)


def _fit(row: np.ndarray, place: np.ndarray, scale: np.ndarray, grade: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradient descent with Adam; thresholds stay ordered as a first value plus positive gaps."""
    n, k = len(grade), len(scale)
    # Entries lie in document order; every feature has some.
    filled, row_start = np.unique(row, return_index=True)
    by_feature = row[np.argsort(place, kind="stable")]
    feature_start = np.cumsum(np.bincount(place, minlength=k)) - np.bincount(place, minlength=k)
    score = np.zeros(n)
    params = np.concatenate([np.zeros(k), [2.0], np.zeros(GRADES - 2)])
    first, second = np.zeros_like(params), np.zeros_like(params)
    lower, upper = grade, grade + 1
    for step in range(1, steps + 1 if n else 1):
        weights, start, gaps = params[:k], params[k], np.exp(params[k + 1:])
        edges = np.concatenate([[-np.inf], start + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        if k:
            score[filled] = np.add.reduceat((weights * scale)[place], row_start)
        high, low = (_sigmoid(np.clip(edges[e] - score, -50, 50)) for e in (upper, lower))
        share = np.maximum(high - low, 1e-9)
        up, down = high * (1 - high) / share, low * (1 - low) / share
        by_edge = np.bincount(upper, -up, GRADES + 1) + np.bincount(lower, down, GRADES + 1)
        by_edge = by_edge[1:GRADES] / n
        tail = np.cumsum(by_edge[::-1])[::-1]
        by_weight = np.add.reduceat((up - down)[by_feature], feature_start) * scale if k else weights
        slope = np.concatenate([by_weight / n + 1e-4 * weights, tail[:1], tail[1:] * gaps])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        params -= 0.02 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return params[:k], params[k] + np.concatenate([[0], np.cumsum(np.exp(params[k + 1:]))])


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade, 0 to 3) and ``toxic`` (a severity of 0.5 or more) to documents.

    Whole texts are scored.  NULL texts and texts without words count as text
    without any known feature.  Columns of the same names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("severity", "toxic")]
    docs = docs.select(*map(column, kept))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            severity = np.zeros(len(batch))
            for words in text_words(batch["text"], PUNCTUATION, lower=True):
                document, place = _features(words, model.features)
                score = np.bincount(document, model.weights[place], minlength=words.high - words.low)
                severity[words.low:words.high] = model.severity(score)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(severity), pa.array(severity >= 0.5)], [*kept, "severity", "toxic"])

    return docs.mapInArrow(score, extended(docs.schema, severity=DoubleType(), toxic=BooleanType()))
