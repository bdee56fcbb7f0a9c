"""Byte-pair encoding and decoding of whole documents with a pair occurrence index.

The distinct words of a run of documents are encoded together.  An index maps
each mergeable pair to all of its positions; the pair with the lowest rank is
merged at all of them at once, and the index is updated around the new
symbols.  Vocabulary files have the JSON format of the ``tokenizers`` library,
for tokenizers that normalise to NFC and lower case, split with a pattern, and
mark the last piece of a word with a suffix.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from eventcraft.llm.tables import column, extended
from eventcraft.llm.words import WHITE_SPACE, Words, gather, text_words

# Bytes of text whose distinct words are encoded together.
CHUNK_BYTES = 1 << 22
# Rows decoded at once.
DECODE_ROWS = 500
# Characters from this first UTF-8 byte on may be classed differently by another Unicode version.
_RARE = 0xD5


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and text rules of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model = rules["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in rules["added_tokens"]}
        size = max(*ids.values(), *self.added.values()) + 1
        self.tokens = np.full(size, b"", object)
        for token, i in [*ids.items(), *self.added.items()]:
            self.tokens[i] = token.encode()
        letters = _byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int32)
        self.last = np.array([ids[c + suffix] for c in letters], np.int32)
        pattern = next(s for s in rules["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")["pattern"]["Regex"]
        self.word = regex.compile(pattern.replace(r"\s", r"\p{White_Space}") + "| ")
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.splitter = Split(Regex(pattern), "removed", invert=True)

        self.size = np.int64(size)
        self.left, self.right = (np.array([ids[pair[k]] for pair in model["merges"]], np.int32) for k in (0, 1))
        self.merged = np.array([ids[a + b] for a, b in model["merges"]], np.int32)
        keys = self.left * self.size + self.right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        lowest = np.full(size, len(keys))
        for side in (self.left, self.right):
            np.minimum.at(lowest, side, np.arange(len(keys)))
        # Merges whose result can take part in a pair of lower rank.
        self.turns_back = lowest[self.merged] < np.arange(len(keys))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.order[at], -1)

    def split(self, text: str) -> list[str]:
        """Words of a text, and one space for each of its spaces."""
        # A capital sigma has one lower-case form here, also at the end of a word.
        return self.word.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def split_rare(self, text: str) -> Iterator[str | int]:
        """Words of a text that may hold added tokens, given as ids, or characters of recent Unicode versions."""
        for piece in self.special.split(text):
            if piece in self.added:
                yield self.added[piece]
            elif piece:
                plain = self.normalizer.normalize_str(piece)
                yield from (word for word, _ in self.splitter.pre_tokenize_str(plain))


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class _PairIndex:
    """Positions of every mergeable pair, by rank, with the ranks in use."""

    def __init__(self):
        self._places: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def add(self, ranks: np.ndarray, places: np.ndarray) -> None:
        known = ranks >= 0
        ranks, places = ranks[known], places[known]
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        starts = np.concatenate([[0], cuts]) if len(ranks) else cuts
        for rank, group in zip(ranks[starts].tolist(), np.split(places, cuts)):
            if rank not in self._places:
                self._places[rank] = []
                heapq.heappush(self._ranks, rank)
            self._places[rank].append(group)

    def lowest(self) -> Iterator[tuple[int, np.ndarray]]:
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            places = np.sort(np.concatenate(self._places.pop(rank)))
            yield rank, places[np.append(True, places[1:] != places[:-1])]


def encode_words(data: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in one array, and where each word's ids begin.

    ``data`` holds the bytes of the words one after the other, ``sizes`` their lengths.
    """
    v, ends, n = vocabulary, np.cumsum(sizes), len(data)
    # One more symbol after the last one stands for "no neighbour".
    symbol = np.append(v.inner[data], -1).astype(np.int64)
    symbol[ends - 1] = v.last[data[ends - 1]]
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[ends - 1] = n
    before[ends - sizes] = n
    word = np.repeat(np.arange(len(sizes)), sizes)

    index = _PairIndex()
    index.add(v.ranks(symbol[:n], symbol[after[:n]]), np.arange(n))
    for rank, at in index.lowest():
        left, right = v.left[rank], v.right[rank]
        at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
        if v.turns_back[rank]:
            first = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])[:len(at)]
            index.add(np.full(len(at) - first.sum(), rank), at[~first])
            at = at[first]
        elif left == right and len(at) > 1:
            # In a run of equal symbols every other pair is merged, from the left.
            chained = np.concatenate([[False], at[1:] == after[at[:-1]]])
            start = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
            at = at[(np.arange(len(at)) - start) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        symbol[at], symbol[gone] = v.merged[rank], -1
        after[at] = after[gone]
        before[after[at]] = at
        previous = before[at]
        previous = previous[previous < n]
        places = np.concatenate([previous, at])
        index.add(v.ranks(symbol[places], symbol[after[places]]), places)
    alive = np.flatnonzero(symbol[:n] >= 0)
    return symbol[alive].astype(np.int32), np.searchsorted(alive, np.concatenate([[0], ends]))


def _spaced(words: Words, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given words, each followed by a space, and where each of them ends with its space."""
    ends = np.cumsum(size + 1)
    text = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
    text[gather(ends - size - 1, size)] = words.text[gather(start, size)]
    return text, ends


def _encode_chunk(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all documents of a chunk, and where those of each document begin."""
    _, first, of = np.unique(words.hashes(), return_index=True, return_inverse=True)
    start, size = words.start[first], words.end[first] - words.start[first]
    text, ends = _spaced(words, start, size)
    rare = np.logical_or.reduceat(text >= _RARE, ends - size - 1) if len(ends) else np.zeros(0, bool)
    for content in vocabulary.added:
        at, raw = -1, text.tobytes()
        while (at := raw.find(content.encode(), at + 1)) >= 0:
            rare[np.searchsorted(ends, at, "right")] = True
    added = {}
    if rare.any():
        # Plain words come first, so that they can still be split together.
        order = np.argsort(rare, kind="stable")
        of = np.argsort(order)[of]
        start, size = start[order], size[order]
        text, ends = _spaced(words, start, size)
    n_plain = int((~rare).sum())
    pieces = vocabulary.split(text[:ends[n_plain - 1]].tobytes().decode()) if n_plain else []
    for i in range(n_plain, len(ends)):
        for piece in vocabulary.split_rare(words.text[start[i]:start[i] + size[i]].tobytes().decode()):
            if isinstance(piece, int):
                added[len(pieces)] = piece
            pieces.append("x" if isinstance(piece, int) else piece)
        pieces.append(" ")

    # Line feeds part the pieces, and a piece that is a space ends a word of the chunk.
    data = np.frombuffer(("\n".join(pieces) + "\n").encode() if pieces else b"", np.uint8)
    parted = data == 0x0A
    piece_end = np.flatnonzero(parted)
    piece_size = np.diff(piece_end, prepend=-1) - 1
    closing = data[piece_end - 1] == 0x20
    plain = ~parted & (data != 0x20)
    ids, begin = encode_words(data[plain], piece_size[~closing], vocabulary)
    for piece, token in added.items():
        ids[begin[piece - closing[:piece].sum()]] = token
    last = np.concatenate([[0], begin[np.cumsum(~closing)[closing]]])
    count = np.diff(last)[of]
    total = np.concatenate([[0], np.cumsum(count)])
    return ids[gather(last[:-1][of], count)], total[words.first]


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``token_ids`` to documents with a ``text`` column, without any special tokens around the text.

    ``vocabulary`` is the path of a vocabulary file; it is sent to the
    executors.  Special tokens written in a text become their ids.  NULL and
    empty texts get an empty list.  A column ``token_ids`` is replaced.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    kept = [c for c in docs.columns if c.lower() != "token_ids"]
    docs = docs.select(*map(column, kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(SparkFiles.get(name))
        for batch in batches:
            for words in text_words(batch["text"], WHITE_SPACE, size=CHUNK_BYTES):
                ids, begin = _encode_chunk(words, vocabulary)
                rows = batch.slice(words.low, words.high - words.low)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(begin.astype(np.int32), ids)], [*kept, "token_ids"])

    return docs.mapInArrow(run, extended(docs.schema, token_ids=ArrayType(IntegerType())))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded_text``: the tokens of ``token_ids``, special ones too, joined by single spaces.

    The vocabulary has no rule that would join tokens otherwise.  A NULL or
    empty list gives an empty text.  A column ``decoded_text`` is replaced.
    """
    encoded.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    kept = [c for c in encoded.columns if c.lower() != "decoded_text"]
    encoded = encoded.select(*map(column, kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _vocabulary(SparkFiles.get(name)).tokens

        def decoded(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [
                b" ".join(tokens[ids.values.to_numpy()].tolist()) if ids.is_valid and len(ids.values) else b""
                for ids in batch["token_ids"]]
            return pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*kept, "decoded_text"])

        for batch in batches:
            for low in range(0, len(batch), DECODE_ROWS):
                yield decoded(batch.slice(low, DECODE_ROWS))

    return encoded.mapInArrow(run, extended(encoded.schema, decoded_text=StringType()))
