"""Even shards for training: vector bin packing of bytes, tokens and rows.

Packing every document one by one needs a single place that sees them all.
Instead, equal texts stay together and are gathered into a fixed number of
lots by their hash.  The lots are packed largest first; each goes to the shard
whose residual capacity has the highest dot product with the lot's size, among
those that have not had more than their part of the bytes.  Only the lots,
whose number does not depend on the corpus, pass through the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcraft.llm.tables import packed, stored, unpacked

SHARDS = 24
LOTS_PER_SHARD = 256
# Bytes that a stored row needs besides its text.
ROW_BYTES = 8
# A token is about a word, or a character of Thai, Chinese, Japanese, Korean and others written without spaces.
TOKEN = r"[\u0E00-\u0EFF\u2E80-\uD7FF\uF900-\uFAFF]|[^\s\u0E00-\u0EFF\u2E80-\uD7FF\uF900-\uFAFF]+"


def measure_sizes(docs: DataFrame) -> DataFrame:
    """Add ``size`` in bytes, ``n_tokens`` (estimated), ``text_crc32`` and ``text_hash``; a NULL text counts as an empty one."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({
        "size": F.octet_length(text).cast("long") + ROW_BYTES, "n_tokens": F.regexp_count(text, F.lit(TOKEN)).cast("long"),
        "text_crc32": F.crc32(text.cast("binary")), "text_hash": F.xxhash64(text),
    })


def _pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each lot; ``sizes`` has a row per lot and bytes in its first column."""
    sizes = sizes / np.maximum(sizes.sum(axis=0), 1)
    residual = np.full((shards, sizes.shape[1]), 1 / shards)
    out = np.zeros(len(sizes), np.int64)
    for lot in np.lexsort([-sizes[:, 0], -sizes.max(axis=1)]):
        behind = residual[:, 0] >= residual[:, 0].mean() - 1e-15
        out[lot] = np.argmax(np.where(behind, residual @ sizes[lot], -np.inf))
        residual[out[lot]] -= sizes[lot]
    return out


def place(measured: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard) to rows made by :func:`measure_sizes`.

    ``measured`` is read several times, so store it first.  Equal texts share a
    shard unless they make up more than a shard's part of all bytes, tokens or
    rows; such a group is split by ``doc_id``.  Repeated rows are rows like any
    others.  Shards are as even as the largest text or group of equal texts allows.
    """
    lots, same = shards * LOTS_PER_SHARD, ["text_hash", "text_crc32"]
    parts = [F.sum("size").alias("size"), F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_rows")]
    total = measured.agg(*parts).first()
    share = F.greatest(*[F.col(c) / F.lit(float(max(total[c] or 0, 1))) for c in ("size", "n_tokens", "n_rows")]) * shards
    # Shares add up to three times the number of shards at most, so at most that many groups are split.
    split = measured.groupBy(*same).agg(*parts).select(*same, F.ceil(share).alias("pieces")).where("pieces > 1")
    piece = F.when(F.col("pieces").isNotNull(), F.xxhash64("text_hash", F.pmod(F.xxhash64("doc_id"), F.col("pieces"))))
    in_lots = stored(
        measured.join(F.broadcast(split), same, "left")
        .withColumn("lot", F.coalesce(piece, F.pmod("text_hash", F.lit(lots)))).drop("pieces"), "lots")

    sizes = in_lots.groupBy("lot").agg(*parts).orderBy("lot").toArrow()
    lot, rows = sizes["lot"].to_pylist(), sizes["n_rows"].to_numpy()
    shard = _pack(np.stack([sizes[c].to_numpy() for c in ("size", "n_tokens", "n_rows")], axis=1).astype(float), shards)
    first = np.zeros(len(lot), np.int64)
    for s in range(shards):
        own = np.flatnonzero(shard == s)
        first[own] = np.cumsum(rows[own]) - rows[own]
    placed = in_lots.sparkSession.createDataFrame(
        list(zip(lot, shard.tolist(), first.tolist())), "lot long, shard int, first long")
    number = F.row_number().over(Window.partitionBy("lot").orderBy("doc_id", "text_hash"))
    return (
        in_lots.withColumn("number", number).join(F.broadcast(placed), "lot")
        .withColumn("slot", F.col("first") + F.col("number") - 1).drop("lot", "number", "first"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write documents to one folder per shard below ``path``, with their ``slot``.

    Columns ``slot`` and ``shard`` of the documents are replaced, all others kept.
    """
    frame = packed(docs).withColumn("doc_id", F.col("others.doc_id"))
    placed = place(stored(measure_sizes(frame), "sized-documents"), shards)
    kept = [c for c in docs.columns if c.lower() not in ("slot", "shard")]
    unpacked(placed, kept, "slot", "shard").hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
