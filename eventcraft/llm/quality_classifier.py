"""Text quality from random-indexing word vectors and a small neural network with calibrated probabilities.

Random indexing gives every token a sparse random index vector and adds up,
over the whole corpus, the index vectors of its neighbours.  Tokens that stand
in like company get like vectors, without a matrix factorisation.  Each word
gives two tokens: its letters, and its shape (capitals, digits and marks),
which also tells whether it repeats the word before it.

A document is the mean of its token vectors.  A two-layer network turns that
into a score, and a temperature fitted on rows kept aside makes the scores
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcraft.llm.labelled import labelled_sample
from eventcraft.llm.words import WHITE_SPACE, Words, mix, text_words

# Labelled documents that the network is fitted on, at most.
SAMPLE = 20_000
BUCKETS = 4096
WIDTH = 32
HIDDEN = 16
NEIGHBOURS = (1, 2)

# Lower-case and non-ASCII letters, capitals and digits are one class each; marks stay themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[0x61:0x7B] = _SHAPE[0x80:] = 0x61
_SHAPE[0x41:0x5B] = 0x41
_SHAPE[0x30:0x3A] = 0x30


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the two values that each bucket's index vector holds."""
    draw = np.random.default_rng(11)
    return draw.integers(0, WIDTH, (BUCKETS, 2)), draw.choice([-1.0, 1.0], (BUCKETS, 2))


def _tokens(words: Words) -> np.ndarray:
    """Buckets of each word and of its shape, one after the other."""
    if not len(words):
        return np.zeros(0, np.int64)
    hashes = words.hashes()
    shape = _SHAPE[words.text]
    # A shape is the set of character runs in the word, whatever their lengths.
    run = np.append(True, shape[1:] != shape[:-1])
    run[words.start] = True
    value = np.where(run & ~WHITE_SPACE[shape], mix(np.arange(256, dtype=np.uint64) + np.uint64(1))[shape], np.uint64(0))
    shapes = np.add.reduceat(value, words.start)
    again = np.append(False, hashes[1:] == hashes[:-1])
    shapes = mix(shapes + again.astype(np.uint64))
    return (np.stack([hashes, shapes], axis=1).reshape(-1) % np.uint64(BUCKETS)).astype(np.int64)


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed index vectors of the neighbours of each bucket, one row per bucket and task."""
    places, signs = _index_vectors()
    total = np.zeros(BUCKETS * WIDTH)
    for batch in batches:
        for words in text_words(batch["text"], WHITE_SPACE):
            tokens, document = _tokens(words), np.repeat(words.document(), 2)
            for step in NEIGHBOURS:
                near = np.flatnonzero(document[step:] == document[:-step])
                for a, b in ((tokens[near], tokens[near + step]), (tokens[near + step], tokens[near])):
                    for k in range(2):
                        total += np.bincount(a * WIDTH + places[b, k], signs[b, k], BUCKETS * WIDTH)
    vectors = total.reshape(BUCKETS, WIDTH).astype(np.int64)
    seen = np.flatnonzero(vectors.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen.astype(np.int32)), *(pa.array(vectors[seen, i]) for i in range(WIDTH))],
        ["bucket", *(f"v{i}" for i in range(WIDTH))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all buckets, from every document of the corpus; the result has a fixed size."""
    names = [f"v{i}" for i in range(WIDTH)]
    sums = (
        docs.select("text").mapInArrow(_count_neighbours, "bucket int, " + ", ".join(f"{n} long" for n in names))
        .groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).toArrow())
    vectors = np.zeros((BUCKETS, WIDTH))
    vectors[sums["bucket"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], axis=1)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vectors.astype(np.float32)


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean token vector of each text; zeros for a text without words."""
    out = np.zeros((len(texts), WIDTH))
    for words in text_words(texts, WHITE_SPACE, size=1 << 20):
        filled = np.flatnonzero(words.counts)
        if len(filled):
            sums = np.add.reduceat(vectors[_tokens(words)], 2 * words.first[filled], axis=0)
            out[words.low + filled] = sums / (2 * words.counts[filled, None])
    return out


@dataclass
class QualityModel:
    """Word vectors, input scaling, the two layers and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """Calibrated probability that the label is 1."""
        logits = _forward(self.layers, (pooled - self.mean) / self.scale)[1]
        return _sigmoid(logits / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner, inner_bias, outer, outer_bias = layers
    hidden = np.tanh(x @ inner + inner_bias)
    return hidden, hidden @ outer + outer_bias[0]


def _train(x: np.ndarray, y: np.ndarray, steps: int) -> list[np.ndarray]:
    """Full-batch Adam on the log loss with a small weight penalty."""
    draw = np.random.default_rng(5)
    layers = [draw.normal(0, WIDTH ** -0.5, (WIDTH, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.1, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1 if len(y) else 1):
        hidden, logits = _forward(layers, x)
        error = (_sigmoid(logits) - y) / len(y)
        back = np.outer(error, layers[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-5 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-5 * layers[2], error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            layers[i] = layers[i] - 0.02 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, steps: int = 500) -> QualityModel:
    """Word vectors from all ``docs``; the network from at most ``sample`` rows of ``labels`` (``doc_id``, ``quality``).

    A fifth of the sample is kept aside to fit the temperature.  Without labels
    every text scores 0.5.
    """
    vectors = word_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(list(_pooled(batch["text"], vectors)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([values, batch["label"].cast(pa.float64())], ["pooled", "label"])

    rows = labelled_sample(docs, labels, "quality", sample).mapInArrow(pool, "pooled array<double>, label double").toArrow()
    x = np.array(rows["pooled"].to_pylist()).reshape(-1, WIDTH)
    y = rows["label"].to_numpy()
    order = np.lexsort([*x.T, y])
    x, y = x[order], y[order]
    aside = np.arange(len(y)) % 5 == 0
    mean = x.mean(axis=0) if len(y) else np.zeros(WIDTH)
    model = QualityModel(vectors, mean, (x.std(axis=0) if len(y) else np.ones(WIDTH)) + 1e-6, [])
    scaled = (x - model.mean) / model.scale
    model.layers = _train(scaled[~aside], y[~aside], steps)
    if not len(y):
        model.layers[2] = np.zeros(HIDDEN)
        return model
    logits = _forward(model.layers, scaled[aside])[1]
    choices = np.geomspace(0.25, 8, 61)
    loss = [np.logaddexp(0, np.where(y[aside] > 0, -logits, logits) / t).mean() for t in choices]
    model.temperature = float(choices[int(np.argmin(loss))])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality, to documents with a ``text`` column.

    Whole texts are scored.  NULL texts and texts without words all get the
    same score, that of a mean vector of zeros.  A column ``score`` is replaced.
    """
    docs = docs.withColumn("score", F.lit(0.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(_pooled(batch["text"], model.vectors)))
            yield pa.RecordBatch.from_arrays(
                [scores if n == "score" else batch[n] for n in batch.schema.names], batch.schema.names)

    return docs.mapInArrow(score, docs.schema)
