"""Operators that look at one document at a time, and the models they fit.  All texts and secrets are made up."""

import os
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventcraft.llm import bpe, quality_rules, secrets, sharding
from eventcraft.llm.labelled import labelled_sample
from eventcraft.llm.licences import SENTENCES, licence_statements
from eventcraft.llm.quality_classifier import fit_quality, score_quality
from eventcraft.llm.tables import stored
from eventcraft.llm.toxicity import fit_severity, score_severity


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def expected_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_text_counts_equal_plain_python(corpus, prose):
    text = prose(60)
    texts = [text, text + "\n" + text, None, "", "one", "a b c d e f g h", "a b " * 40, "x\ny\nx\n \n \nx", "é#*$ %&|<> \x1c ü",
             prose(5000) + " " + text + " " + text, " wide space "]
    for row in quality_rules.measure(corpus(texts)).collect():
        assert tuple(row.measures)[:5] == expected_counts(texts[row.doc_id]), row.doc_id


def test_adaptive_limits_drop_outliers_only(corpus, prose):
    texts = [prose(40 + i) for i in range(120)]
    texts += [prose(50).replace(" ", "*** "), prose(50).upper(), "too short", " ".join(["same"] * 60), None]
    judged = quality_rules.judge(stored(quality_rules.measure(corpus(texts)), "test"))
    found = {r.doc_id: (r.base_failed, r.kept) for r in judged.collect()}
    assert all(found[i] == (False, True) for i in range(120))
    assert [found[i] for i in range(120, 125)] == [(False, False)] * 2 + [(True, False)] * 3


def test_small_groups_take_the_limits_of_their_language(corpus, prose):
    docs = corpus([prose(50) for _ in range(80)] + [prose(50).replace(" ", "|| "), None, None])
    docs = docs.withColumn("source", F.when(F.col("doc_id") >= 80, None).otherwise("large"))
    judged = quality_rules.judge(stored(quality_rules.measure(docs), "test"))
    assert [r.kept for r in judged.where("doc_id = 80").collect()] == [False]
    assert quality_rules.judge(stored(quality_rules.measure(corpus([])), "test")).count() == 0


def test_licence_rules(corpus):
    bsd = [SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary")]
    texts = [
        "Text.\nReleased under the MIT License.\nMore", "no end\nLicensed under CC BY-NC 4.0.\n", ".\n".join(bsd) + ".",
        ".\n".join([*bsd, SENTENCES["bsd-endorse"]]).replace(" provided ", "\n  provided ") + ".",
        f"{SENTENCES['mit-grant']}:\n\n{SENTENCES['mit-notice']}.", "The MIT License was released under pressure.", None, "",
        "Licensed under the Apache License, Version 2.0. Released under the MIT License.",
    ]
    found = {r.doc_id: r.licences for r in licence_statements(corpus(texts)).collect()}
    assert [found[i] for i in range(9)] == [
        ["MIT"], ["CC-BY-NC-4.0"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["MIT"], [], [], [], ["MIT", "Apache-2.0"]]


def commented(text, mark):
    return "\n".join([f"{mark} Copyright (c) 2020 Example", mark, *(f"{mark} {line}" for line in textwrap.wrap(text, 70)), mark])


GPL_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
    "version.")
APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
    "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
BSD_2 = ": 1. ".join([SENTENCES["bsd-grant"], f"{SENTENCES['bsd-source']}. 2. {SENTENCES['bsd-binary']}."])
BSD_3 = f"{BSD_2} 3. Neither the name of the University nor the names of its contributors may {SENTENCES['bsd-endorse']}."
MIT = f"{SENTENCES['mit-grant']}: {SENTENCES['mit-notice']}."


@pytest.mark.parametrize("mark", ["", " *", "#", "//", "dnl"])
def test_licence_headers_in_wrapped_comments(corpus, mark):
    texts = [commented(text, mark) for text in (GPL_NOTICE, APACHE_NOTICE, BSD_2, BSD_3, MIT)]
    found = {r.doc_id: r.licences for r in licence_statements(corpus(texts)).collect()}
    assert [found[i] for i in range(5)] == [["GPL-3.0-or-later"], ["Apache-2.0"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["MIT"]]


def test_files_with_several_licences(corpus):
    texts = ["\n\n".join(parts) for parts in ([BSD_2, MIT, BSD_3], [BSD_2, BSD_3], [BSD_3, BSD_3], [MIT, MIT])]
    found = {r.doc_id: r for r in licence_statements(corpus(texts)).collect()}
    assert [found[i].licences for i in range(4)] == [
        ["BSD-3-Clause", "BSD-2-Clause", "MIT"], ["BSD-3-Clause", "BSD-2-Clause"], ["BSD-3-Clause"], ["MIT"]]
    assert found[3].sentence_ids == ["mit-grant", "mit-notice"] * 2


def test_long_runs_of_comment_marks_and_words(corpus):
    texts = ["dnl\n" * 100_000 + "Released under the MIT License.\n", "also " * 100_000 + "under", "x\nmit license and " + "and " * 50_000,
             f"Copyright X. All rights reserved.\n{BSD_3}", "Copyright X.\nAll rights reserved.\n"]
    found = {r.doc_id: r.licences for r in licence_statements(corpus(texts)).collect()}
    assert [found[i] for i in range(5)] == [["MIT"], [], [], ["BSD-3-Clause"], ["All-Rights-Reserved"]]


def test_every_licence_passage_is_found(corpus):
    names = list(SENTENCES)
    found = {r.doc_id: r.sentence_ids for r in licence_statements(corpus([f"x {SENTENCES[k]} y" for k in names])).collect()}
    assert [found[i] for i in range(len(names))] == [[k] for k in names]


def test_common_licences_and_their_variants(corpus):
    later = GPL_NOTICE.replace("version 3", "version 2")
    cases = {
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": ["MIT"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "Licensed under either of the MIT license or the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
        "Foo is released under the GNU GPL v2.": ["GPL-2.0"],
        "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n" + later: ["GPL-2.0"],
        later: ["GPL-2.0-or-later"],
        later.replace("General", "Lesser General").replace("version 2", "version 2.1"): ["LGPL-2.1-or-later"],
        GPL_NOTICE.replace("General", "Affero General"): ["AGPL-3.0-or-later"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Available under CC0 1.0 Universal.": ["CC0-1.0"],
        SENTENCES["mpl-notice"]: ["MPL-2.0"], SENTENCES["isc-grant"]: ["ISC"], SENTENCES["unlicense"]: ["Unlicense"],
        "Unless it is licensed under the MIT License, ask.": [], "This lab is available under MIT supervision.": [],
    }
    found = {r.doc_id: r.licences for r in licence_statements(corpus(list(cases))).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_tokens_equal_the_tokenizers_library(corpus, prose, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    texts = [
        prose(400), "It's DON'T we'll 1234 5,6!?", "aaaa aaaaaaa", "ΟΔΥΣΣΕΥΣ Σ İstanbul", "x<|endoftext|>Y <|startoftext|><|END",
        "é 東京都 🎉🎉 \x1c\x85​", None, "", " \n\t", "ba" * 500, "�\x00",
    ]
    library = Tokenizer.from_file(path)
    encoded = bpe.encode(corpus(texts), path)
    for row in bpe.decode(encoded, path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(corpus([]), path).count() == 0


def test_known_and_random_secrets(corpus, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    key = "AKIA" + "Z7" * 8
    random_key = "q7Zx9Kp2Lw8RtY4vBn6M3sHd"
    texts = [
        'x PassWord = "abc123def" y', "token: abc", f"é {key} {key[:-1]}", "0123456789abcdef01234567 0123456789abcdef0123456",
        f"key {random_key} end", "5f4dcc3b5aa765d61d8327deb882cf99".upper(), "123e4567-e89b-12d3-a456-426614174000",
        "internationalisation_of_documentation", "secret=token:abcdef12", None, "", "ſecret=abcdefgh",
    ]
    scanned = secrets.scan_secrets(corpus(texts), path)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in scanned.collect()}
    assert found[0] == [("assign", 2, 23)]
    assert found[2] == [("access", 2, 22)]
    assert found[3] == [("hex", 0, 24)]
    assert found[4] == [("random", 4, 28)]
    assert [found[i] for i in (1, 5, 6, 7, 8, 9, 10, 11)] == [[]] * 8
    clean = {r.doc_id: r.text for r in secrets.redact(scanned).collect()}
    assert clean[2] == f"é [removed] {key[:-1]}" and clean[4] == "key [removed] end" and clean[9] is None


def test_random_keys_without_digits(corpus, tokenizer_dir):
    # The keys are made up for the test.
    keys = ["qZxKpLwRtYvBnMsHdGfJ", "WqkzTRvbXNmpLcJhgDsyFoUe", "hGtR/bNqLzXw+KdVmPsYcJfQ", "xKqz_WvbTrN-pLmcJhgDsyFU", "QXKZJWVBPRMTHGDLCNFS"]
    names = ["internationalisation_of_documentation", "MAX_CONNECTION_TIMEOUT_SECONDS", "THE_QUICK_BROWN_FOX_JUMPS", "-" * 30,
             "Donaudampfschifffahrtsgesellschaft", "src/main/java/org/apache/spark", "ACGTACGTTGCAACGGTACCA", "z" * 25, "a/b/c/d/" * 4]
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    scanned = secrets.scan_secrets(corpus([f"see {x} end" for x in keys + names]), path)
    found = {r.doc_id: r.text for r in secrets.redact(scanned).collect()}
    assert [found[i] for i in range(len(found))] == ["see [removed] end"] * len(keys) + [f"see {x} end" for x in names]


def test_long_lists_of_digests_take_linear_time(corpus, tokenizer_dir):
    # 6 MB of made-up digests; every one is a secret of known shape.
    text = "\n".join(f"{i * 2654435761 % 2 ** 128:032x}" for i in range(180_000))
    start = time.monotonic()
    scanned = secrets.scan_secrets(corpus([text], 1), os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    assert secrets.redact(scanned).first().text == "\n".join(["[removed]"] * 180_000)
    assert time.monotonic() - start < 60


def test_equal_texts_share_a_shard(spark, corpus, prose, tmp_path):
    texts = [prose(30) for _ in range(40)] * 20 + [prose(60) for _ in range(900)] + ["short"] * 900
    docs = corpus(texts).withColumnsRenamed({"lang": "size", "source": "number"}).withColumn("lot", F.lit(1)).withColumn("slot", F.lit("x"))
    sharding.write_shards(docs, str(tmp_path / "shards"), shards=8)
    rows = spark.read.parquet(str(tmp_path / "shards"))
    assert rows.count() == len(texts) and rows.columns == ["doc_id", "text", "size", "number", "n_chars", "lot", "slot", "shard"]
    assert {r["size"] for r in rows.select("size").distinct().collect()} == {"en"}
    # Only the short texts make up more than one shard's part of the rows.
    spread = rows.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").collect()
    assert [r.text for r in spread] == ["short"]


def test_shards_are_even_and_numbered_without_gaps(corpus, prose):
    hot = prose(300)
    rows = [(i, hot if i % 3 == 0 else prose(5 + i % 50)) for i in range(3000)] + [(7, "twice"), (7, "twice"), (None, None)]
    placed = sharding.place(stored(sharding.measure_sizes(corpus(rows)), "test"), shards=6)
    shards = placed.groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"),
                                         F.countDistinct("slot").alias("slots")).collect()
    sizes = [r["size"] for r in shards]
    assert sum(r["n"] for r in shards) == len(rows) and len(shards) == 6
    assert all(r["n"] == r["slots"] == r["last"] + 1 for r in shards)
    assert max(sizes) - min(sizes) < 0.02 * max(sizes)
    assert sharding.place(stored(sharding.measure_sizes(corpus([])), "test")).count() == 0


def test_lots_do_not_grow_with_the_corpus(corpus, monkeypatch):
    packed = []
    monkeypatch.setattr(sharding, "_pack", lambda sizes, shards: packed.append(len(sizes)) or np.arange(len(sizes)) % shards)
    monkeypatch.setattr(sharding, "LOTS_PER_SHARD", 4)
    sharding.place(stored(sharding.measure_sizes(corpus([f"text {i}" for i in range(500)])), "test"), shards=3)
    assert packed[0] <= 12


def test_severity_finds_held_out_insults(spark, corpus, prose):
    insults = ["knave", "scoundrel", "wretch"]
    texts = [prose(60) + (f" {insults[i % 3]} {insults[i // 3 % 3]} " * (1 + i % 3) if i % 4 == 0 else "") + prose(20) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(500, None), (None, 1)], "doc_id long, toxic int")
    docs = corpus(texts + [None, ""])
    found = {r.doc_id: r for r in score_severity(docs, fit_severity(docs, labels)).collect()}
    assert all(found[i].toxic == (i % 4 == 0) for i in range(600))
    assert not found[600].toxic and not found[601].toxic and 0 <= found[600].severity < 0.5
    assert not any(r.toxic for r in score_severity(docs, fit_severity(docs, labels.limit(0))).collect())


def test_severity_finds_rare_insults_of_each_language(spark, corpus, prose):
    # Every insult is made up and stands in one text only; those of a language share their beginning.
    stems = {0: "knavish", 1: "schurk", 2: "réprouv"}
    texts = [prose(60) + (f" {stems[i // 4 % 3]}{prose(1)}{i} {stems[i // 4 % 3]}{prose(1)}{i}x" if i % 4 == 0 else "") for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    docs = corpus(texts)
    found = {r.doc_id: r.toxic for r in score_severity(docs, fit_severity(docs, labels)).collect()}
    for language in stems:
        held_out = [found[i] for i in range(600, 900, 4) if i // 4 % 3 == language]
        assert sum(held_out) >= 0.9 * len(held_out)
    assert sum(found[i] for i in range(600, 900) if i % 4) <= 5


def test_labelled_sample_counts_repeated_documents_once(spark, corpus):
    docs = corpus([(1, "b"), (1, "a"), (1, None), (2, None), (3, "c"), (None, "d")])
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    assert sorted(labelled_sample(docs, labels, "toxic", 10).collect(), key=str) == [("a", 1), (None, 0)]
    assert labelled_sample(corpus([(1, "a")] * 50), labels, "toxic", 1).count() <= 1


def test_quality_scores_held_out_texts(spark, corpus, prose):
    texts = [prose(80) if i % 4 else prose(80).replace(" ", "%% ").upper() for i in range(500)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(350)], "doc_id long, quality int")
    docs = corpus(texts + [None, "", "word"])
    found = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    right = sum((found[i] >= 0.3) == (i % 4 > 0) for i in range(350, 500))
    assert right >= 147
    assert found[500] == found[501] and all(0 <= s <= 1 for s in found.values())
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}
