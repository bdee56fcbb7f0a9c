"""Near-duplicate documents: MinHash banding finds candidates, full n-gram sets decide.

Texts with the same words are one class member, so copies cost one row each.
Every distinct text gets a signature of minimum hashes over its five-word
n-grams, cut into bands; texts that share a band are candidates.  A band
shared by many texts is never expanded into all of its pairs at once:

1. each text is compared with the first text of its bands;
2. texts outside the largest group of a band are compared with one text of that
   group, drawn anew for every band, and then with several;
3. the few texts of a band that are still outside its largest group are compared
   with all others, in blocks, and only similar pairs leave the comparison.

Two candidates therefore end in one group or have been compared directly.

Links are counted inside the finished groups.  Jaccard distances obey the
triangle inequality, so texts that are close enough to one text of their group
are all similar to each other and need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcraft.llm.tables import stored
from eventcraft.llm.words import PUNCTUATION, Spans, Words, mix, signed, text_words
from eventcraft.operators.identities import connected

GRAM = 5
SIMILARITY = 0.8
RECALL = 0.995
HASHES = 256
# Texts of one band that are compared with each other at once.
BLOCK = 128
# Texts of a band's largest group that the others are compared with, round by round.
DRAWS = (1, 8)


def choose_bands(similarity: float, recall: float, hashes: int = HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective bands that find a pair at ``similarity`` with ``recall``."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - similarity ** rows) ** bands >= recall:
            return bands, rows
    raise ValueError(f"{hashes} hashes can't reach a recall of {recall} at a similarity of {similarity}")


def _grams(words: Words, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams, and where those of each document begin; a shorter text is one n-gram."""
    end = np.repeat(words.first[1:], words.counts)
    at = np.arange(len(words))
    first = at == np.repeat(words.first[:-1], words.counts)
    at = np.flatnonzero((end - at >= gram) | first)
    grams = Spans(words.hashes()).hash(at, np.minimum(at + gram, end[at]))
    return grams, np.searchsorted(at, words.first)


def _signatures(gram: int, bands: int, rows: int):
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 1 << 32, bands * rows, np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_words(batch["text"], PUNCTUATION, lower=True):
                grams, first = _grams(words, gram)
                filled = np.flatnonzero(np.diff(first))
                lowest = np.empty((len(filled), bands * rows), np.uint32)
                halves = (grams >> np.uint64(32)).astype(np.uint32), grams.astype(np.uint32)
                for i in range(bands * rows if len(filled) else 0):
                    lowest[:, i] = np.minimum.reduceat(halves[i % 2] * factors[i] + shifts[i], first[filled])
                band = np.tile(np.arange(bands, dtype=np.uint64), (len(filled), 1))
                for i in range(rows):
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) ^ lowest[:, i::rows])
                length = np.zeros(words.high - words.low, np.int64)
                length[filled] = bands
                hashes = words.hashes()
                own = [Spans(h).hash(words.first[:-1], words.first[1:]) for h in (hashes, mix(hashes ^ np.uint64(1)))]
                rest = batch.slice(words.low, words.high - words.low)
                yield pa.RecordBatch.from_arrays([
                    rest["doc_id"], rest["version"], *(pa.array(signed(x)) for x in own),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)),
                        pa.array(signed(np.ascontiguousarray(band).reshape(-1)))),
                ], ["doc_id", "version", "words_a", "words_b", "bands"])
    return sign


def _gram_sets(gram: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_words(batch["text"], PUNCTUATION, lower=True):
                grams, first = _grams(words, gram)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["node"].slice(words.low, len(sets)), pa.array(sets, pa.binary())], ["node", "grams"])
    return collect


def _similar(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["grams"], batch["other_grams"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                if min(len(x), len(y)) < similarity * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both >= similarity * (len(x) + len(y) - both))
            yield batch.select(["node", "other"]).filter(pa.array(keep, pa.bool_()))
    return compare


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    others = sets.select(F.col("node").alias("other"), F.col("grams").alias("other_grams"))
    return stored(
        pairs.join(sets, "node").join(others, "other").select("node", "other", "grams", "other_grams")
        .mapInArrow(_similar(similarity), "node long, other long"), "similar-texts")


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of n-grams that each pair of sets has in common."""
    grams, member = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(grams, kind="stable")
    grams, member = grams[order], member[order]
    number = np.cumsum(np.append(False, grams[1:] != grams[:-1]))
    common = np.zeros((len(sets), len(sets)), np.float32)
    shared = np.flatnonzero(np.bincount(number) > 1)
    for low in range(0, len(shared), 4096):
        part = shared[low:low + 4096]
        begin, end = np.searchsorted(number, [part[0], part[-1] + 1])
        held = np.zeros((len(sets), part[-1] - part[0] + 1), np.float32)
        held[member[begin:end], number[begin:end] - part[0]] = 1
        held = held[:, part - part[0]]
        common += held @ held.T
    return common


def _links_between_groups(similarity: float):
    """One link from each asking text of a block to each other group that holds a similar text."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for texts in batch["texts"]:
                nodes, asks, groups = (texts.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in texts.values.field(3)]
                common, size = _common(sets), np.array([len(x) for x in sets])
                near = common >= similarity * (size[:, None] + size[None, :] - common)
                near &= asks[:, None] & ~asks[None, :] & (groups[:, None] != groups[None, :])
                a, b = np.nonzero(near)
                first = np.unique(np.stack([a, groups[b]]), axis=1, return_index=True)[1]
                found.append(np.stack([nodes[a[first]], nodes[b[first]]]))
            pairs = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["node", "other"])
    return compare


def _facing(members: DataFrame, key: str, carried: str, sets: DataFrame) -> DataFrame:
    """Lists of texts in which each text with ``asking`` meets all texts of its ``key``, about ``BLOCK`` of either at a time.

    A text stands in a list as one that asks or as one that answers, so pairs
    exist only inside the comparison.
    """
    def blocks(number: Column) -> Column:
        return F.ceil(number / BLOCK)

    def each(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))

    sizes = (
        members.groupBy(key).agg(blocks(F.count_if("asking")).alias("asking_blocks"), blocks(F.count("*")).alias("answering_blocks"))
        .where("asking_blocks > 0"))
    dealt = members.join(sizes, key).withColumn("draw", F.xxhash64("node", key))
    asks = dealt.where("asking").select(
        key, "node", F.lit(True).alias("asks"), carried, F.pmod("draw", "asking_blocks").alias("a"), each("answering_blocks").alias("b"))
    answers = dealt.select(
        key, "node", F.lit(False).alias("asks"), carried, each("asking_blocks").alias("a"), F.pmod("draw", "answering_blocks").alias("b"))
    return (
        asks.unionAll(answers).join(sets, "node").groupBy(key, "a", "b")
        .agg(F.collect_list(F.struct("node", "asks", carried, "grams")).alias("texts")).select("texts"))


def _apart(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """Bands whose texts belong to several groups so far; texts outside the largest one are ``asking``."""
    grouped = (
        crowded.join(groups.withColumnRenamed("other", "low"), "node", "left")
        .select("band", "node", F.coalesce("low", "node").alias("group")))
    sizes = grouped.groupBy("band", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(F.max(F.struct("n", "group"))["group"].alias("largest"), F.count("*").alias("groups"))
    return grouped.join(largest.where("groups > 1"), "band").select(
        "band", "node", "group", (F.col("group") != F.col("largest")).alias("asking"))


def _drawn_pairs(members: DataFrame, draws: int) -> DataFrame:
    """Each asking text with ``draws`` texts of the largest group of its band."""
    leads = members.where("not asking").groupBy("band").agg(F.array_distinct(F.array(*[
        F.min_by("node", F.xxhash64("node", "band", F.lit(i))) for i in range(draws)])).alias("leads"))
    pairs = members.where("asking").join(leads, "band").select("node", F.explode("leads").alias("other"))
    return pairs.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()


def _compared_in_blocks(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare the asking texts with all texts of their band."""
    return stored(
        _facing(members, "band", "group", sets).mapInArrow(_links_between_groups(similarity), "node long, other long").distinct(),
        "links-between-groups")


def _links_in_blocks(similarity: float):
    """For two blocks of a group, how many similar texts of the other block each text has."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for texts in batch["texts"]:
                nodes, asks, close = (texts.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in texts.values.field(3)]
                common, size = _common(sets), np.array([len(x) for x in sets])
                near = common >= similarity * (size[:, None] + size[None, :] - common)
                near &= asks[:, None] & ~asks[None, :] & (nodes[:, None] != nodes[None, :])
                found.append(np.stack([nodes, np.where(asks, near.sum(axis=1), near.sum(axis=0) * close)]))
            counts = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(counts[0]), pa.array(counts[1])], ["node", "n_links"])
    return compare


def _count_links(links: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``n_links``, the number of similar texts in its group, for every ``node`` that has any.

    The hub of a group is the text with most of the known ``links``.  Texts
    within half the allowed distance of it are similar to each other, so they
    are only counted.  Each of the others is compared with its whole group, in
    blocks.
    """
    known = links.unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()
    members = (
        known.groupBy("node").agg(F.count("*").alias("known"))
        .join(groups.withColumnRenamed("other", "low"), "node", "left")
        .select("node", "known", F.coalesce("low", "node").alias("group")))
    hubs = members.groupBy("group").agg(F.max(F.struct("known", "node"))["node"].alias("hub"))
    members = stored(members.join(hubs, "group").select("node", "group", "hub"), "group-members")
    close = _verified(members.where("node != hub").select("node", F.col("hub").alias("other")), sets, (1 + similarity) / 2)
    members = members.join(close.select("node", F.lit(True).alias("near_hub")), "node", "left").select(
        "node", "group", (F.col("near_hub").isNotNull() | (F.col("node") == F.col("hub"))).alias("close"))
    sizes = members.groupBy("group").agg(F.count_if("close").alias("n_close"), F.count("*").alias("n"))

    counted = members.where("close").join(sizes, "group").select("node", (F.col("n_close") - 1).alias("n_links"))
    compared = _facing(members.withColumn("asking", ~F.col("close")), "group", "close", sets).mapInArrow(
        _links_in_blocks(similarity), "node long, n_links long")
    return counted.unionAll(compared).groupBy("node").agg(F.sum("n_links").alias("n_links"))


def near_duplicate_groups(docs: DataFrame, gram: int = GRAM, similarity: float = SIMILARITY,
                          recall: float = RECALL, count_links: bool = False) -> DataFrame:
    """Every row's ``doc_id`` and ``version`` (hash of its text) with its group of near-duplicates.

    ``row`` numbers the rows; ``group`` is the lowest ``row`` of the group.
    ``n_copies`` counts the rows with the same words.  With ``count_links``,
    ``n_links`` counts the other texts of the group that this one is similar
    to; copies are one text.

    Two texts are similar if their sets of ``gram``-word n-grams have a
    Jaccard similarity of at least ``similarity``; a pair just at that bound
    is found with probability ``recall``.  Words are runs of digits, letters
    and non-ASCII characters without regard to ASCII case.  A text shorter
    than ``gram`` words is one n-gram.  NULL texts and texts without words are
    alone in their groups.  Repeated rows are copies.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed_rows = stored(
        texts.mapInArrow(_signatures(gram, bands, rows),
                         f"doc_id {kind}, version long, words_a long, words_b long, bands array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "signatures")
    same = ["words_a", "words_b"]
    copies = (
        signed_rows.where(F.size("bands") > 0).groupBy(*same)
        .agg(F.min("row").alias("node"), F.count("*").alias("n_copies")))
    copies = stored(copies, "distinct-texts")
    nodes = signed_rows.join(copies.select(F.col("node").alias("row")), "row")
    buckets = nodes.select(F.col("row").alias("node"), F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("node").alias("lead"), F.count("*").alias("n")).where("n > 1")
    crowded = stored(buckets.join(shared.select("band", "lead"), "band"), "shared-bands")
    wanted = nodes.join(crowded.select(F.col("node").alias("row")).distinct(), "row", "left_semi")
    sets = stored(
        texts.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
        .join(wanted.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "version",
                            F.col("row").alias("node")), ["doc_id", "version"])
        .select("node", "text").mapInArrow(_gram_sets(gram), "node long, grams binary"), "gram-sets")

    pairs = crowded.where("node != lead").groupBy("node").agg(F.min("lead").alias("other"))
    links = _verified(pairs, sets, similarity)
    groups = connected(links)

    for draws in DRAWS:
        found = _verified(_drawn_pairs(_apart(crowded, groups), draws), sets, similarity)
        links, groups = links.unionAll(found), connected(groups.unionAll(found))

    found = _compared_in_blocks(_apart(crowded, groups), sets, similarity)
    links, groups = links.unionAll(found), connected(groups.unionAll(found))

    described = copies.join(groups.withColumnRenamed("other", "low"), "node", "left").withColumn(
        "group", F.coalesce("low", "node"))
    numbers = ["n_copies"]
    if count_links:
        described = described.join(_count_links(links, groups, sets, similarity), "node", "left")
        numbers.append("n_links")
    found = signed_rows.join(described.select(*same, "group", *numbers), same, "left")
    alone = F.size("bands") == 0
    found = found.select(
        "row", "doc_id", "version", F.when(alone, F.col("row")).otherwise(F.col("group")).alias("group"),
        *[F.when(~alone, F.col(c)).alias(c) for c in numbers])
    return found.fillna({"n_copies": 1, "n_links": 0} if count_links else {"n_copies": 1})
