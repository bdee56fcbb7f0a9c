"""Token alignment, periodic runs and address filters against plain Python.  All texts, addresses and labels are made up."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventcraft.llm import token_alignment, url_reputation
from eventcraft.llm.periodic_runs import find_runs, periodic_runs
from eventcraft.llm.token_alignment import align_tokens, count_links
from eventcraft.llm.url_reputation import Rule, host_reputation, judge_urls


def runs_of(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, stop, period) for (start, stop), period in found.items())


def word_lists(draw):
    """Random, periodic, Fibonacci and Thue-Morse words, which are rich in runs or in near misses."""
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for _ in range(60):
        kinds, n = draw.choice([1, 2, 3, 50]), draw.choice([0, 1, 11, 12, 13, 40, 200])
        block = [draw.randrange(kinds) for _ in range(draw.randint(1, 30))]
        yield [draw.randrange(kinds) for _ in range(n)]
        yield [7, 8] + (block * (n // len(block) + 1))[:n] + [9]
    yield fibonacci[-1]
    yield [i.bit_count() % 2 for i in range(5000)]


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_brute_force(least):
    lists, wanted, first = list(word_lists(random.Random(3))), [], 0
    for words in lists:
        wanted += [(first + start, first + stop, period) for start, stop, period in runs_of(words, least)]
        first += len(words)
    found = find_runs(np.array([w for words in lists for w in words]), np.cumsum([len(w) for w in lists if w]), least)
    assert list(zip(*(x.tolist() for x in found))) == wanted


def test_runs_and_collapsed_texts(corpus, prose):
    texts = ["so it goes " * 5 + "on", None, "", " \n ", prose(300), prose(20) + "\n" + "x " * 400, "x " * 11, "ä\u00a0b " * 12]
    docs = corpus(texts + [(0, texts[0])]).withColumn("Runs", F.lit(1))
    rows = periodic_runs(docs).collect()
    assert [tuple(map(tuple, r.runs)) for r in rows if r.doc_id == 0] == [((0, 15, 3),)] * 2
    found = {r.doc_id: r for r in rows}
    assert found[0].collapsed_text == "so it goes on" and found[7].collapsed_text == "ä\u00a0b"
    assert [len(found[i].runs) for i in range(1, 8)] == [0, 0, 0, 0, 1, 0, 1]
    assert found[1].collapsed_text == found[3].collapsed_text == "" and found[4].collapsed_text == texts[4]
    assert periodic_runs(corpus([])).count() == 0


@pytest.fixture
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def aligned(text, encode, tokens):
    """Ids of both sides and their groups."""
    ids, ends = encode(text), []
    for own, table in zip(ids, tokens):
        if b"".join(table[i] for i in own) != b" " * bool(text) + text.encode():
            return [], [], []
        ends.append(np.cumsum([len(table[i]) for i in own]).tolist())
    groups, low = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for i, end in zip(*side) if low < end <= cut] for side in zip(ids, ends)))
        low = cut
    return *ids, groups


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_plain_python(corpus, prose, files, monkeypatch, small):
    if small:
        for name, value in {"CHUNK_BYTES": 100, "FAN_IN": 2, "RUNS_PER_COPY": 3}.items():
            monkeypatch.setattr(token_alignment, name, value)
    texts = [prose(40) for _ in range(12)] + [None, "", " ", "a" * 700, "1234567 <|endoftext|> <s>", "日本語のテキスト 😀\n\n\tx", "lower▁mark", "ab\0c"]
    texts += [texts[0], texts[0] + " again"]
    plain = Tokenizer.from_file(files[0])
    plain.encode_special_tokens = True
    both = token_alignment._tokenizers(*files[1:])
    tables = [[t.data[a:a + n].tobytes() for a, n in zip(t.begin, t.size)] for t in (both.left_tokens, both.right_tokens)]
    found = [aligned(t or "", lambda x: (plain.encode(" " + x if x else "", add_special_tokens=False).ids, both.right.encode(x)), tables)
             for t in texts]
    links = [[(a, b) for group in groups for a in group[0] for b in group[1]] for *_, groups in found]
    count, highest = Counter(pair for own in links for pair in set(own)), defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    rows = {r.doc_id: r for r in count_links(align_tokens(corpus(texts).withColumn("n_b", F.lit("x")), *files[1:])).collect()}
    for i, (left, right, groups) in enumerate(found):
        listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert rows[i].token_groups == listed
        assert (rows[i].n_a, rows[i].n_b, rows[i].n_groups, rows[i].n_links) == (len(left), len(right), len(groups), len(links[i]))
        assert rows[i].n_best == sum(count[pair] == highest[pair[0]] for pair in links[i])
        assert rows[i].count_sum == sum(count[pair] for pair in links[i])
    assert count_links(align_tokens(corpus([]), *files[1:])).count() == 0


RULES = [Rule("net", "/", "block"), Rule("shop.net", "/en/", "allow")]


def test_rules_and_odd_addresses(spark):
    urls = ["http://Shop.NET/en/1?x=/", "https://a.shop.net/de/1", "http://shop.net", "http://workshop.net/en/1", "x://y://z", None, "no address",
            "http://internet/a", "http://user@shop.net:80/en/", "http://a.org#/en/", "http://", "\n://b.c/\n?"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(3))
    none = spark.createDataFrame([], "url string, bad boolean")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, none, RULES).collect()}
    assert [rows[i] for i in range(len(urls))] == [
        ("shop.net", "/en/1", "shop.net/en/", "allow"), ("a.shop.net", "/de/1", "net/", "block"), ("shop.net", "", None, "allow"),
        ("workshop.net", "/en/1", "net/", "block"), ("y:", "//z", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("internet", "/a", None, "allow"), ("user@shop.net:80", "/en/", None, "allow"), ("a.org", "", None, "allow"), ("", "", None, "allow"),
        ("b.c", "/\n", None, "allow")]
    assert judge_urls(pages.limit(0), none, RULES).count() == 0


def test_hosts_borrow_from_their_domain(spark):
    known = [(f"http://h{i}.bad.org/{k}", True) for i in range(8) for k in range(10)]
    known += [(f"http://h{i}.good{i % 4}.org/{k}", k == 0) for i in range(40) for k in range(10)] + [("http://h0.good0.org/", None)]
    outcomes = spark.createDataFrame(known, "url string, bad boolean")
    new = ["http://new.bad.org/", "http://new.good1.org/", "http://one.co.uk/", "http://two.co.uk/"]
    urls = spark.createDataFrame([(u,) for u in new + [known[0][0]]], "url string")
    found = {r.host: r for r in host_reputation(urls, outcomes).collect()}
    assert len(found) == 52 and found["h0.good0.org"].n == 10 and found["new.bad.org"].n == 0
    assert found["new.bad.org"].bad_share > 0.8 > 0.2 > found["new.good1.org"].bad_share
    verdicts = {r.url: r.verdict for r in judge_urls(urls, outcomes).collect()}
    assert [verdicts[u] for u in new] == ["block", "allow", "allow", "allow"] and verdicts[known[0][0]] == "block"
    domain = url_reputation.registered_domain(F.col("host"))
    hosts = spark.createDataFrame([("a.b.co.uk:80",), ("a.b.org",), ("org",), ("",)], "host string")
    assert [r[0] for r in hosts.select(domain).collect()] == ["b.co.uk", "b.org", "org", ""]
