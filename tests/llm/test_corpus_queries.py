"""The queries over a folder of tables against plain Python.  All texts and secrets are made up."""

import hashlib
import os
import re
import zlib

import pytest
from tokenizers import Tokenizer

from eventcraft.llm import queries
from tests.llm.test_pairs_and_passages import expected_hits, expected_repeats, jaccard_groups
from tests.llm.test_single_documents import expected_counts


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, corpus, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    words = [f"w{i * i % 97}" for i in range(400)]
    texts = [" ".join(words[i:i + 40 + i]) for i in range(0, 60, 2)] + [None, "", "é token=abcdef99 AKIA" + "Q7" * 9, "0123456789abcdef" * 2]
    texts += [texts[0], texts[3].upper(), "so it goes " * 30]
    items = [(1, " ".join(words[20:45])), (2, "W400 only"), (None, "é token")]
    corpus(texts).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(
        str(folder / "labels.parquet"))
    return str(folder), texts, items


def results(query, spark, folder):
    frame = query(spark, folder)
    return frame.columns, {r[0]: tuple(r)[1:] for r in frame.collect()}


def test_counts_repeats_and_passages(spark, tables):
    folder, texts, items = tables
    columns, found = results(queries.quality_verdicts, spark, folder)
    assert columns == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    for i, text in enumerate(texts):
        counts = expected_counts(text)
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        assert found[i][:6] == (*counts, failed) and not (failed and found[i][6])

    columns, found = results(queries.repeated_passages, spark, folder)
    assert columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert found == {i: (n, gone, digest(kept)) for i, (n, gone, kept) in expected_repeats(list(enumerate(texts))).items()}

    columns, found = results(queries.benchmark_passages, spark, folder)
    assert columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    for i, text in enumerate(texts):
        n_words, n_hit, names = expected_hits(text, items)
        assert found[i] == (n_words, n_hit, len(names), digest(",".join(map(str, names))), n_hit > 0)


def test_groups_and_shards(spark, tables):
    folder, texts, _ = tables
    columns, found = results(queries.near_duplicates, spark, folder)
    assert columns[:3] == ["doc_id", "class_id", "n_links"]
    wanted = jaccard_groups(texts)
    assert all((found[i][0] == found[j][0]) == (wanted[i] == wanted[j]) for i in range(len(texts)) for j in range(i)
               if texts[i] and texts[j])
    columns, found = results(queries.shard_assignment, spark, folder)
    assert columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert found[i][:3] == (len(data) + 8, zlib.crc32(data), "bytes") and 0 <= found[i][3] < 24 and found[i][5] is None
    for shard in {row[3] for row in found.values()}:
        slots = sorted(row[4] for row in found.values() if row[3] == shard)
        assert slots == list(range(len(slots)))


def test_tokens_secrets_and_scores(spark, tables):
    folder, texts, _ = tables
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    library = Tokenizer.from_file(queries.vocabulary("word_bpe_49k.json"))
    columns, found = results(queries.token_digests, spark, folder)
    assert columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))

    columns, found = results(queries.secret_spans, spark, folder)
    assert columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    patterns = {"assign": r"token=[a-z0-9]+", "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), kind, m.end()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text or ""))
        listed = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        assert found[i] == (*(sum(s[1] == kind for s in spans) for kind in patterns), digest(listed), listed)

    columns, found = results(queries.quality_scores, spark, folder)
    assert columns == ["doc_id", "held_out", "score", "predicted"]
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.3)
    assert queries.licences_found(spark, folder).count() == queries.toxicity_severity(spark, folder).count() == len(texts)
