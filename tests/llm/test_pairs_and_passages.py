"""Near-duplicates, repeated passages and benchmark passages against brute force on invented texts."""

import re
from collections import defaultdict

import pytest

from eventcraft.llm import near_duplicates
from eventcraft.llm.decontamination import find_benchmark_passages
from eventcraft.llm.near_duplicates import choose_bands, connected, near_duplicate_groups
from eventcraft.llm.repeats import remove_repeats

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def changed(text, places, word="zzz"):
    words = text.split(" ")
    for i in places:
        words[i] = word + str(i)
    return " ".join(words)


def gram_sets(texts):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").encode().lower())
        sets.append(frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset())
    return sets


def jaccard_groups(texts, least=0.8):
    sets = gram_sets(texts)
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= least * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_brute_force(corpus, prose):
    base = [prose(120) for _ in range(12)]
    texts = base + [changed(t, [7]) for t in base[:6]] + [changed(t, [7, 60]) for t in base[:6]]
    texts += [base[0], base[0].upper(), base[1] + " tail", changed(base[2], range(0, 120, 9))]
    texts += [None, "", " \n", None, "two words", "two words", "other"]
    rows = near_duplicate_groups(corpus(texts), count_links=True).collect()
    found = {r.doc_id: r for r in rows}
    wanted = jaccard_groups(texts)
    first = {}
    for i in range(len(texts)):
        assert first.setdefault(wanted[i], found[i].group) == found[i].group
    assert len(set(first.values())) == len(first)
    assert found[0].n_copies == 3 and found[0].n_links >= 1
    assert found[len(texts) - 1].n_links == 0


def test_only_texts_outside_the_largest_group_are_compared_with_others(spark):
    # 90 texts of one band are one group, 10 are alone; a second band is one group already.
    crowded = spark.createDataFrame([(band, node) for band in (1, 2) for node in range(100 if band == 1 else 90)], "band long, node long")
    groups = spark.createDataFrame([(node, 0) for node in range(1, 90)], "node long, other long")
    for draws in (1, 8):
        pairs = near_duplicates._drawn_pairs(near_duplicates._apart(crowded, groups), draws).collect()
        assert {r.node for r in pairs} == set(range(90, 100))
        assert all(r.other < 90 for r in pairs)
        assert len(pairs) <= 10 * draws


@pytest.mark.parametrize("block", [8, 128])
def test_links_equal_brute_force(corpus, prose, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    base, other = prose(200), prose(90)
    # Few changes leave a text close to all others, many only to some of them.
    texts = [changed(base, range(i % 11, 200, 200 // (1 + i % 9)), f"w{i}") for i in range(60)]
    texts += [base, base, other, changed(other, [40]), prose(50), None, ""]
    rows = near_duplicate_groups(corpus(texts), count_links=True).collect()
    sets, wanted = gram_sets(texts), jaccard_groups(texts)
    distinct = set(sets)
    for row in rows:
        own = sets[row.doc_id]
        assert row.n_links == sum(own != s and 10 * len(own & s) >= 8 * len(own | s) for s in distinct if own)
    assert len({r.group for r in rows}) == len(set(wanted))
    assert len({r.n_links for r in rows}) > 5


def test_dense_group_becomes_one_without_all_pairs(corpus, prose):
    base = prose(200)
    texts = [changed(base, [3 + i % 190, (7 * i) % 200], f"w{i}") for i in range(150)]
    groups = near_duplicate_groups(corpus(texts))
    assert groups.select("group").distinct().count() == 1


def test_repeated_rows_and_empty_table(corpus, prose):
    text = prose(50)
    rows = near_duplicate_groups(corpus([(1, text), (1, text), (None, text), (2, None)])).collect()
    assert sorted(r.n_copies for r in rows) == [1, 3, 3, 3]
    assert near_duplicate_groups(corpus([])).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 90)], "node long, other long")
    assert {tuple(r) for r in connected(links).collect()} == {(i, 0) for i in range(1, 41)} | {(100, 90)}


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.995 and bands * rows <= 256
    with pytest.raises(ValueError):
        choose_bands(0.01, 0.999)


def expected_repeats(rows, window=20):
    seen, out = {}, {}
    for doc, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            seen[key] = min(seen.get(key, (doc, i)), (doc, i))
    for doc, text in rows:
        words = (text or "").encode().split()
        covered = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] < (doc, i):
                covered.update(range(i, i + window))
        out[doc] = (len(words), len(covered), b" ".join(w for i, w in enumerate(words) if i not in covered).decode())
    return out


def test_repeats_equal_brute_force(corpus, prose):
    shared, long = prose(60), prose(3000)
    rows = [
        (1, prose(80)), (2, f"{prose(15)} {shared} {prose(30)}"), (3, f"{prose(9)}\t{shared}\n{prose(5)}"),
        (4, " ".join(["again"] * 70)), (5, shared[:200]), (6, None), (7, ""), (8, long + " " + shared + " " + long),
        (9, changed(long, [50, 75, 1000])), (10, "x\x1cy " * 25), (0, f"{shared} {prose(3)}"), (11, "é" + shared),
        (12, "long" * 3000 + " " + shared),
    ]
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(corpus(rows)).collect()}
    assert found == expected_repeats(rows)


def test_repeats_keep_repeated_rows_alike(corpus, prose):
    text = prose(40)
    rows = remove_repeats(corpus([(1, text), (1, text), (None, text)])).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in rows) == [(False, 0), (False, 0), (True, 40)]
    assert remove_repeats(corpus([])).count() == 0


def expected_hits(text, items, window=10):
    words, hit, names = WORD.findall((text or "").encode().lower()), set(), set()
    for item, item_text in items:
        own = WORD.findall((item_text or "").encode().lower())
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    names.add(item)
    return len(words), len(hit), sorted(names - {None}, key=str)


@pytest.mark.parametrize("pass_words", [10, 500_000])
def test_benchmark_passages_equal_brute_force(spark, corpus, prose, pass_words):
    long, other = prose(40), prose(25)
    items = [(1, long), (2, other), (3, "Seven words only, no more than that"), (4, "single"), (5, None), (6, "--"),
             (7, long), (None, "item without an id")]
    texts = [
        prose(60), f"{prose(9)} {long[40:180].upper()} {prose(4)}", other.replace(" ", " -- "), "a single word",
        "seven WORDS only no more than that", None, "", "an item without an id", long + " " + other, other + "é",
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = corpus(texts).withColumnRenamed("lang", "hit_items")
    found = find_benchmark_passages(docs, benchmark, pass_words=pass_words)
    for row in found.collect():
        n_words, n_hit, names = expected_hits(texts[row.doc_id], items)
        assert (row.n_words, sum(s.stop - s.start for s in row.hit_spans)) == (n_words, n_hit)
        assert row.hit_items == [str(n) for n in names]
    assert find_benchmark_passages(docs, benchmark.limit(0)).where("size(hit_spans) > 0").count() == 0
