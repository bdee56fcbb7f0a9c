"""A corpus cleaned for training, stage by stage: quality, near-duplicates, benchmark passages, secrets, tokens.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last one returns their tokens.  All
stages accept NULLs in any column, empty and repeated rows, empty tables and
further columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcraft.llm import bpe, quality_rules, secrets
from eventcraft.llm.decontamination import find_benchmark_passages
from eventcraft.llm.near_duplicates import near_duplicate_groups
from eventcraft.llm.queries import vocabulary
from eventcraft.llm.tables import packed, stored, unpacked
from eventcraft.session import temporary_folders
from eventcraft.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or lie far outside their language and source."""
    frame = packed(docs).withColumns({"lang": F.col("others.lang"), "source": F.col("others.source")})
    judged = quality_rules.judge(stored(quality_rules.measure(frame), "measured-documents"))
    return unpacked(judged.where("kept"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group; texts without words are never duplicates."""
    groups = near_duplicate_groups(docs)
    key = ["id", "version"]
    kept = groups.where("row = group").select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "version")
    frame = packed(docs).withColumns({
        "id": F.coalesce(F.col("others.doc_id").cast("string"), F.lit("")), "version": F.xxhash64("text")})
    # Rows repeated with the same id and text can't be told apart; one of them stays.
    return unpacked(frame.join(kept, key, "left_semi").dropDuplicates(key), docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(packed(docs), read_table(spark, folder, "benchmark"))
    return unpacked(found.where(F.size("hit_spans") == 0), docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts with a mask; ``n_chars`` follows the new text."""
    cleaned = unpacked(secrets.redact(secrets.scan_secrets(packed(docs), vocabulary("byte_bpe_50k.tiktoken"))), docs.columns)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` of every document."""
    encoded = bpe.encode(docs.select("doc_id", "text"), vocabulary("word_bpe_49k.json"))
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", remove_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; only the result of the last one stays stored."""
    docs = read_table(spark, folder, "documents")
    with temporary_folders(spark) as made:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
        made.pop()
    return docs
