"""The stages on a small invented corpus with NULLs, copies, clashing column names and secrets made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def folder(spark, tmp_path, prose):
    passage = prose(30)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), passage


def test_each_stage_acts_and_keeps_the_columns(spark, corpus, prose, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path, passage = folder
    good, copied = [prose(60) for _ in range(40)], prose(90)
    texts = good + [copied, copied + " end", copied, passage + prose(20), prose(30) + " password=abcdef123456 " + prose(30), "short", None, ""]
    docs = corpus(texts + [(None, prose(50)), (3, good[3])])
    clashing = {"measures": F.lit("mine"), "kept": F.lit(None).cast("string"), "others": F.lit(1), "a.b": F.lit(2), "version": F.lit("x"),
                "secrets": F.lit(0), "hit_spans": F.lit("h"), "limits": F.lit(3)}
    docs = docs.withColumns(clashing)
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, path), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *clashing]
        counts.append(docs.count())
    assert counts == [47, 44, 43, 43]
    left = {r.doc_id: r for r in docs.collect()}
    assert set(range(40)) <= set(left) and None in left
    assert len({40, 41, 42} & set(left)) == 1 and 43 not in left
    assert "[removed]" in left[44].text and left[44].n_chars == len(left[44].text) and left[44].measures == "mine"
    tokens = corpus_pipeline.tokenize(spark, docs, path)
    assert tokens.where("n_tokens > 0").count() == counts[-1]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus([]), path).count() == 0
