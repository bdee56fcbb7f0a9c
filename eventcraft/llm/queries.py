"""Corpus operators applied to whole tables of a folder; digests stand for texts, lists and spans."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcraft.llm import bpe, quality_rules, secrets, sharding
from eventcraft.llm.decontamination import find_benchmark_passages
from eventcraft.llm.licences import licence_statements
from eventcraft.llm.near_duplicates import near_duplicate_groups
from eventcraft.llm.quality_classifier import fit_quality, score_quality
from eventcraft.llm.repeats import remove_repeats
from eventcraft.llm.tables import stored
from eventcraft.llm.token_alignment import align_tokens, count_links
from eventcraft.llm.toxicity import fit_severity, score_severity
from eventcraft.llm.url_reputation import Rule, judge_urls
from eventcraft.sources.tables import read_table

# Sections of sites that are allowed or blocked whatever their reputation.
URL_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it passes the base rules and the limits of its language and source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    judged = quality_rules.judge(stored(quality_rules.measure(docs).drop("text"), "measured-documents"))
    return judged.select(
        "doc_id", *[F.col("measures")[c].alias(c) for c in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, and how many of their words that covers."""
    found = find_benchmark_passages(_documents(spark, folder), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        _sha256(F.array_join("hit_items", ",")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of twenty words that stand earlier in the corpus are removed."""
    cleaned = remove_repeats(_documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with its number of similar other texts and of copies.

    ``class_id`` is the lowest ``doc_id`` of the group; ``keep`` marks one row of each group.
    """
    groups = near_duplicate_groups(_documents(spark, folder), count_links=True)
    names = groups.groupBy("group").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return groups.join(names, "group").select(
        "doc_id", "class_id", "n_links", "n_copies", "class_size", (F.col("row") == F.col("group")).alias("keep"))


def licences_found(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in each document, with the sentences that state them."""
    return licence_statements(_documents(spark, folder)).drop("text")


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of each document, from 0 for harmless to 3, and whether it counts as toxic."""
    docs = _documents(spark, folder)
    return score_severity(docs, fit_severity(docs, read_table(spark, folder, "labels"))).drop("text")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, with digests of its token ids and of the text decoded from them."""
    path = vocabulary("word_bpe_49k.json")
    decoded = bpe.decode(bpe.encode(_documents(spark, folder), path).drop("text"), path)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(F.col("decoded_text")).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for each document; a fifth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _documents(spark, folder)
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document as ``kind:start:end``, with counts and a digest of those that have a known shape."""
    found = secrets.scan_secrets(_documents(spark, folder), vocabulary("byte_bpe_50k.tiktoken"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), _sha256(listed(known)).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document, with shards of nearly equal size in bytes."""
    sized = stored(sharding.measure_sizes(_documents(spark, folder)).drop("text"), "sized-documents")
    return sharding.place(sized).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed, by a rule or by the reputation of its host.

    An address ends with the number of the document that the page shows.  The
    labels of that document say whether the page is bad: poor or toxic.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").cast("string").alias("number"), "quality", "toxic")
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), True).when(F.col("quality") == 1, False)
    number = F.regexp_extract("url", r"/([0-9]+)(?:\.html|/)?(?:[?#].*)?$", 1)
    outcomes = pages.withColumn("number", number).where("number != ''").join(labels, "number").select("url", bad.alias("bad"))
    return judge_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how common its token pairs are in the corpus."""
    aligned = align_tokens(_documents(spark, folder), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model"))
    groups = F.when(F.col("n_groups") > 0, _sha256(F.col("token_groups"))).otherwise("")
    counted = count_links(aligned.withColumn("groups_sha256", groups).drop("text", "token_groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
