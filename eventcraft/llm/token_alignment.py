"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other, corpus-wide.

Both tokenizers cut a text into runs of bytes.  Where both end a token at the
same byte the text is cut into groups, and every token of one side is linked
with every token of the other side in its group.  A pair of ids counts once for
each document that links it.

Counting works like an external sort, with Spark's shuffle as its storage.
Documents are taken a chunk at a time.  The pair-document records of a chunk
are sorted by the first tokenizer's id and dealt by it into radix parts; each
part becomes a compressed run.  Runs of one part are merged with a heap, a
bounded number at once, until one run holds the counts of the part.  As that run
is in order of the first id, the highest count of each such id is a maximum over
neighbours.  The counts then meet the part's runs again, and what every document
gains from them goes back to its chunk.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, _parse_datatype_string

from eventcraft.llm.tables import column, extended, stored
from eventcraft.llm.words import gather

# Bytes of text whose records make up one set of runs.
CHUNK_BYTES = 1 << 20
PARTS = 64
# Runs merged at once.
FAN_IN = 64
# Runs that meet one copy of their part's counts.
RUNS_PER_COPY = 2048
# Vocabularies have fewer ids than this; pairs of ids are kept as one number.
IDS = 1 << 20
# Groups with more links than this count equal tokens first.
LARGE_GROUP = 16

# The split pattern of the byte-level vocabulary.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Tokens:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: Sequence[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.data[gather(self.begin[ids], self.size[ids])]


class _Tokenizers:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, ranks: str, pieces: str):
        with open(ranks, "rb") as lines:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.left = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=known, special_tokens={})
        self.right = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.left_tokens = _Tokens(sorted(known, key=known.get))
        self.right_tokens = _Tokens([
            bytes([int(piece[3:5], 16)]) if self.right.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.right.id_to_piece, range(len(self.right))))])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        left = [self.left.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64) for text in texts]
        right = [np.array(ids, np.int64) for ids in self.right.encode(texts, num_threads=1)]
        return left, right


@lru_cache(maxsize=1)
def _tokenizers(ranks: str, pieces: str) -> _Tokenizers:
    return _Tokenizers(ranks, pieces)


class _Side:
    """One tokenizer's tokens of all documents of a chunk."""

    def __init__(self, ids: list[np.ndarray], tokens: _Tokens):
        self.ids = np.concatenate([np.zeros(0, np.int64), *ids])
        self.count = np.array([len(x) for x in ids], np.int64)
        self.document = np.repeat(np.arange(len(ids)), self.count)
        self.end = np.cumsum(tokens.size[self.ids])

    def grouped(self, cuts: np.ndarray) -> np.ndarray:
        """Set the group of each token and return the number of tokens in each group."""
        self.group = np.searchsorted(cuts, self.end)
        return np.bincount(self.group, minlength=len(cuts))

    def counted(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, id and number of the different tokens in the chosen groups."""
        at = chosen[self.group]
        key, number = np.unique(self.group[at] * IDS + self.ids[at], return_counts=True)
        return key // IDS, key % IDS, number


def _links(left: _Side, right: _Side, n_left: np.ndarray, n_right: np.ndarray) -> Iterator[tuple]:
    """Left id, right id, group and number of links; a pair may come more than once for a group."""
    large = n_left * n_right > LARGE_GROUP
    at = np.flatnonzero(~large[left.group])
    first = np.cumsum(n_right) - n_right
    group = left.group[at]
    yield (np.repeat(left.ids[at], n_right[group]), right.ids[gather(first[group], n_right[group])],
           np.repeat(group, n_right[group]), np.ones(n_right[group].sum(), np.int64))
    if large.any():
        group, ids, number = left.counted(large)
        other_group, other_ids, other_number = right.counted(large)
        begin, end = (np.searchsorted(other_group, group, side) for side in ("left", "right"))
        other = gather(begin, end - begin)
        yield (np.repeat(ids, end - begin), other_ids[other], np.repeat(group, end - begin),
               np.repeat(number, end - begin) * other_number[other])


def _digits(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of each id, right-aligned, and which of them are written."""
    powers = 10 ** np.arange(len(str(int(ids.max(initial=0)))) - 1, -1, -1)
    return (ids[:, None] // powers % 10 + 0x30).astype(np.uint8), (ids[:, None] >= powers) | (powers == 1)


def _group_lists(left: _Side, right: _Side, n_left: np.ndarray, n_right: np.ndarray, rows: int) -> list[bytes]:
    """The groups of each document: ids of both sides parted by commas, sides by ``|`` and groups by ``;``."""
    n = len(left.ids) + len(right.ids)
    ids, mark, document = np.zeros(n, np.int64), np.full(n, ord(","), np.uint8), np.zeros(n, np.int64)
    for side, before in ((left, np.cumsum(n_right) - n_right), (right, np.cumsum(n_left))):
        at = np.arange(len(side.ids)) + before[side.group]
        ids[at], document[at] = side.ids, side.document
    ends = np.cumsum(n_left + n_right)
    mark[ends - 1] = ord(";")
    mark[ends - n_right - 1] = ord("|")
    digits, written = _digits(ids)
    text = np.concatenate([digits, mark[:, None]], axis=1)[np.concatenate([written, np.ones((n, 1), bool)], axis=1)].tobytes()
    ends = np.cumsum(np.bincount(document, written.sum(axis=1) + 1, rows).astype(np.int64)).tolist()
    return [text[a:max(a, b - 1)] for a, b in zip([0, *ends], ends)]


def _packed(values: np.ndarray, kind: type) -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind).astype(np.int64)


def _keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint32))


def _runs(links: Iterator[tuple], document: np.ndarray, rows: int, parts: int) -> list[dict]:
    """The sorted records of a chunk, one run for each part.

    A record's key orders pairs by part, left id and right id.  Runs hold the
    steps between different keys counted from the start of the part, the number
    of documents for each key, these documents, and their links.
    """
    left, right, group, number = (np.concatenate(x) for x in zip(*links))
    width = -(-IDS // parts) * IDS
    key = left % parts * width + left // parts * IDS + right
    record = key * rows + document[group]
    order = np.argsort(record)
    record = record[order]
    new = np.flatnonzero(np.append(True, record[1:] != record[:-1])[:len(record)])
    number = np.add.reduceat(number[order], new) if len(new) else number
    key, place = record[new] // rows, record[new] % rows
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    key, documents = key[first], np.diff(np.append(first, len(key)))
    bound, offset = np.searchsorted(key, np.arange(parts + 1) * width), np.append(first, len(place))
    runs = []
    for part, (a, b) in enumerate(zip(bound.tolist(), bound[1:].tolist())):
        if a < b:
            own = slice(offset[a], offset[b])
            runs.append({
                "part": part, "pairs": _packed(np.diff(key[a:b] - part * width, prepend=0), np.uint32),
                "documents": _packed(documents[a:b], np.uint32), "places": _packed(place[own], np.uint16 if rows <= 1 << 16 else np.uint32),
                "links": _packed(number[own], np.uint8 if number[own].max() < 256 else np.int64)})
    return runs


_RUN = "part int, pairs binary, documents binary"
_LINKS = f"struct<chunk long, place int, rows int, runs array<struct<{_RUN}, places binary, links binary>>>"


def _chunks(texts: list[str], size: int) -> Iterator[tuple[int, int]]:
    low, total = 0, 0
    for i, text in enumerate(texts, 1):
        total += len(text)
        if total >= size or i == len(texts):
            yield low, i
            low, total = i, 0


def align_tokens(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """Add the alignment of two tokenizers to documents with a ``text`` column.

    ``ranks`` is a file of byte-level token ranks, whose tokenizer reads the text
    after a space; ``pieces`` is a sentence-piece model, which puts that space
    itself.  Both files are sent to the executors.  Special tokens written in a
    text are ordinary text.

    New columns: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``token_groups`` such as ``12,7|90;3|4,5``, and ``links``, which
    :func:`count_links` needs.  NULL and empty texts, and those that a tokenizer
    does not give back as they are, have no tokens.  Columns of the same names
    are replaced.
    """
    for path in (ranks, pieces):
        docs.sparkSession.sparkContext.addFile(path)
    names = [os.path.basename(path) for path in (ranks, pieces)]
    new = ["n_a", "n_b", "n_groups", "n_links", "token_groups", "links"]
    kept = [c for c in docs.columns if c.lower() not in new]
    docs = docs.select(*map(column, kept))
    links_type = _parse_datatype_string(_LINKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*map(SparkFiles.get, names))
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            for low, high in _chunks(texts, CHUNK_BYTES):
                found, runs = _align(texts[low:high], tokenizers)
                own = [{"chunk": chunk, "place": i, "rows": high - low, "runs": None if i else runs} for i in range(high - low)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(low, high - low).columns, *found, pa.array(own, _ARROW_LINKS)], [*kept, *new])
                chunk += 1

    counts = {name: LongType() for name in new[:4]}
    return docs.mapInArrow(run, extended(docs.schema, **counts, token_groups=StringType(), links=links_type))


_ARROW_LINKS = pa.struct([
    ("chunk", pa.int64()), ("place", pa.int32()), ("rows", pa.int32()), ("runs", pa.list_(pa.struct([
        ("part", pa.int32()), *((name, pa.binary()) for name in ("pairs", "documents", "places", "links"))])))])


def _align(texts: list[str], tokenizers: _Tokenizers) -> tuple[list[pa.Array], list[dict]]:
    """Counts and groups of each text, and the runs of all of them."""
    encoded = []
    for text, *ids in zip(texts, *tokenizers.encode(texts)):
        data = np.frombuffer((" " + text).encode(), np.uint8)
        whole = text and all(
            np.array_equal(tokens.joined(x), data) for x, tokens in zip(ids, (tokenizers.left_tokens, tokenizers.right_tokens)))
        encoded.append(ids if whole else [np.zeros(0, np.int64)] * 2)
    left, right = (_Side([x[i] for x in encoded], tokens) for i, tokens in enumerate((tokenizers.left_tokens, tokenizers.right_tokens)))
    cuts = np.intersect1d(left.end, right.end, assume_unique=True)
    n_left, n_right = left.grouped(cuts), right.grouped(cuts)
    document = left.document[np.searchsorted(left.end, cuts)]
    runs = _runs(_links(left, right, n_left, n_right), document, len(texts), PARTS)
    n_links = np.zeros(len(texts), np.int64)
    np.add.at(n_links, document, n_left * n_right)
    lists = _group_lists(left, right, n_left, n_right, len(texts)) if len(cuts) else [b""] * len(texts)
    return [pa.array(left.count), pa.array(right.count), pa.array(np.bincount(document, minlength=len(texts))), pa.array(n_links),
            pa.array(lists, pa.binary()).cast(pa.string())], runs


def _segments(run: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Keys and document counts of a run, one left id at a time."""
    keys, documents = _keys(run["pairs"]), _unpacked(run["documents"], np.uint64 if run["merged"] else np.uint32)
    cuts = np.flatnonzero(np.diff(keys // IDS)) + 1
    for own, number in zip(np.split(keys, cuts), np.split(documents, cuts)):
        yield int(own[0]) // IDS, own, number


def _merge(table: pa.Table) -> pa.Table:
    """One run with the summed counts of several runs of a part."""
    keys, documents = [], []
    streams = [_segments(run) for run in table.select(["pairs", "documents", "merged"]).to_pylist()]
    for _, same in groupby(heapq.merge(*streams, key=itemgetter(0)), itemgetter(0)):
        _, own, number = zip(*same)
        key, of = np.unique(np.concatenate(own), return_inverse=True)
        total = np.zeros(len(key), np.int64)
        np.add.at(total, of, np.concatenate(number))
        keys.append(key)
        documents.append(total)
    return pa.table({
        "part": table["part"][:1], "chunk": table["lot"][:1], "merged": [True],
        "pairs": pa.array([_packed(np.diff(np.concatenate(keys), prepend=0), np.uint32)], pa.binary()),
        "documents": pa.array([_packed(np.concatenate(documents), np.uint64)], pa.binary())})


def _gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the documents of each chunk gain from the counts of a part; the counts come before the part's runs."""
    keys = counts = best = None
    for batch in batches:
        chunks, gains = [], []
        for run in batch.to_pylist():
            if run["merged"]:
                keys, counts = _keys(run["pairs"]), _unpacked(run["documents"], np.uint64)
                first = np.flatnonzero(np.append(True, np.diff(keys // IDS)))
                highest = np.maximum.reduceat(counts, first)
                best = counts == np.repeat(highest, np.diff(np.append(first, len(counts))))
                continue
            at, rows = np.searchsorted(keys, _keys(run["pairs"])), run["rows"]
            at = np.repeat(at, _unpacked(run["documents"], np.uint32))
            place = _unpacked(run["places"], np.uint16 if rows <= 1 << 16 else np.uint32)
            links = zstandard.decompress(run["links"])
            links = np.frombuffer(links, np.uint8 if len(links) == len(place) else np.int64).astype(np.int64)
            gain = np.zeros((2, rows), np.int64)
            np.add.at(gain[0], place, links * best[at])
            np.add.at(gain[1], place, links * counts[at])
            chunks.append(run["chunk"])
            gains.append(_packed(gain, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), pa.array(gains, pa.binary())], ["chunk", "gain"])


def _summed(table: pa.Table) -> pa.Table:
    """Gains of a chunk's documents over all parts."""
    gain = sum(_unpacked(x.as_py(), np.int64) for x in table["gain"]).reshape(2, -1)
    return pa.table({"chunk": np.repeat(table["chunk"][0].as_py(), gain.shape[1]), "place": np.arange(gain.shape[1], dtype=np.int32),
                     "n_best": gain[0], "count_sum": gain[1]})


def count_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` of rows made by :func:`align_tokens` with ``n_best`` and ``count_sum``.

    The count of a pair of ids is the number of rows that link it.
    ``count_sum`` adds up the counts of a row's links; ``n_best`` is the number
    of its links whose count is the highest of their first id, ties included.
    Rows without tokens have zeros.  ``aligned`` is read several times, so it is
    stored first.
    """
    aligned = stored(aligned, "aligned-tokens")
    runs = aligned.where("links.runs IS NOT NULL").select("links.chunk", "links.rows", F.explode("links.runs").alias("run"))
    runs = runs.select("chunk", "rows", "run.*")
    number = aligned.where("links.runs IS NOT NULL").count()

    merged, left = runs.select("part", "chunk", F.lit(False).alias("merged"), "pairs", "documents"), number
    while True:
        left = max(1, -(-left // FAN_IN))
        merged = (
            merged.withColumn("lot", F.pmod(F.xxhash64("chunk"), F.lit(left))).groupBy("part", "lot")
            .applyInArrow(_merge, "part int, chunk long, merged boolean, pairs binary, documents binary"))
        if left == 1:
            break
    counts = stored(merged, "pair-counts")

    copies = max(1, -(-number // RUNS_PER_COPY))
    both = runs.select("part", F.pmod(F.xxhash64("chunk"), F.lit(copies)).alias("copy"), F.lit(False).alias("merged"),
                       "chunk", "rows", "pairs", "documents", "places", "links").unionByName(
        counts.select("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias("copy"), "merged",
                      "pairs", "documents"), allowMissingColumns=True)
    gains = (
        both.repartition("part", "copy").sortWithinPartitions("part", "copy", F.desc("merged"))
        .mapInArrow(_gains, "chunk long, gain binary")
        .groupBy("chunk").applyInArrow(_summed, "chunk long, place int, n_best long, count_sum long"))
    kept = [column(c) for c in aligned.columns if c != "links"]
    return aligned.join(
        gains, (F.col("links.chunk") == gains["chunk"]) & (F.col("links.place") == gains["place"]), "left").select(
        *kept, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")])
