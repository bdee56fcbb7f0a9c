"""Secrets in documents: known shapes of credentials, and random strings shown by a token-efficiency test.

A byte-pair vocabulary packs ordinary words into few tokens.  A random string
needs a token for every one or two characters, which gives it away.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
MIN_VALUE = 6

# Strings of letters, digits and joining marks that are long enough to be a key.
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Fewer characters for each token than this mark a random string.
MIN_CHARS_PER_TOKEN = 2.0
# Known digests: MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal digits.
DIGEST = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})\Z")
# Identifiers: UUIDs, and numbers with separators.
IDENTIFIER = re.compile(r"(?i)(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+)\Z")
# What may be a name: letters with any marks, or words and short numbers joined by marks.
NAME = re.compile(r"(?i)(?:[a-z+/_=-]+|[a-z]+(?:[_/-]+(?:[a-z]+|[0-9]{1,8}))+)\Z")
PART = re.compile(r"[A-Za-z0-9]+")
# Fewer different letters and digits than this are a pattern, such as a gene sequence or a row of one letter.
# Of random strings of 20 letters, fewer than one in 100,000 has so few.
MIN_DIFFERENT = 8

# The split pattern of the vocabulary.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_KEYWORDS = ("pass", "secret", "token", "api")


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as ranks:
        pairs = (line.split() for line in ranks)
        return tiktoken.Encoding("ranks", pat_str=_PATTERN, special_tokens={},
                                 mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def is_random(value: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a string needs so many tokens that it can't be made of words, digests and identifiers aside.

    What may be a name must also fail the test without its joining marks, since each mark takes a token.
    """
    if DIGEST.match(value) or IDENTIFIER.match(value) or not _too_many_tokens([value], encoding):
        return False
    if not NAME.match(value):
        return True
    parts = PART.findall(value)
    return len(set("".join(parts).lower())) >= MIN_DIFFERENT and _too_many_tokens(parts, encoding)


def _too_many_tokens(parts: list[str], encoding: tiktoken.Encoding) -> bool:
    tokens = sum(len(encoding.encode_ordinary(part)) for part in parts)
    return sum(map(len, parts)) < MIN_CHARS_PER_TOKEN * tokens


def find_secrets(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, in order; kinds are positions in ``KINDS``, offsets count characters."""
    found = []
    low = text.lower()
    if any(word in low for word in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known, ahead = sorted(found), 0
    reach = 0  # end of the known secrets that begin before the string at hand ends
    for m in LONG.finditer(text):
        while ahead < len(known) and known[ahead][0] < m.end():
            reach = max(reach, known[ahead][2])
            ahead += 1
        if reach <= m.start() and is_random(m[0], encoding):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def scan_secrets(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``secrets``, a list of (``kind``, ``start``, ``end``), to documents with a ``text`` column.

    ``vocabulary`` is a file of token ranks; it is sent to the executors.
    Kinds: ``assign`` for a value given to a password, secret, token or key;
    ``access`` for an access key id; ``hex`` for 24 or more hexadecimal digits;
    ``random`` for other strings that fail the token-efficiency test.  Spans of
    different kinds may overlap, except that ``random`` never overlaps another.
    NULL and empty texts get an empty list.  A column ``secrets`` is replaced.
    """
    docs = docs.withColumn("secrets", F.array().cast("array<struct<kind:string,start:int,end:int>>"))
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(SparkFiles.get(name))
        for batch in batches:
            spans = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(text.as_py() or "", encoding)]
                for text in batch["text"]
            ]
            found = pa.array(spans, _SPANS)
            yield pa.RecordBatch.from_arrays(
                [found if n == "secrets" else batch[n] for n in batch.schema.names], batch.schema.names)

    return docs.mapInArrow(scan, docs.schema)


def masked(text: str, spans: list[dict], mask: str) -> str:
    """``text`` with ``mask`` in place of its spans, which are in order of their starts."""
    pieces, at = [], 0
    for span in spans:
        if span["start"] >= at:
            pieces += [text[at:span["start"]], mask]
        at = max(at, span["end"])
    return "".join([*pieces, text[at:]])


def redact(scanned: DataFrame, mask: str = "[removed]") -> DataFrame:
    """Replace every span of ``secrets`` in ``text`` with ``mask``; overlapping spans become one."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                masked(text.as_py(), spans.as_py(), mask) if len(spans.values or ()) else text.as_py()
                for text, spans in zip(batch["text"], batch["secrets"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, batch["text"].type) if n == "text" else batch[n] for n in batch.schema.names], batch.schema.names)

    return scanned.mapInArrow(clean, scanned.schema)
