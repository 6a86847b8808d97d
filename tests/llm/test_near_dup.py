import random
import re
from collections import defaultdict

import numpy as np

from odd_rows import documents

from tidemark.llm import near_dup
from tidemark.llm.components import components


def word_runs(text):
    words = re.findall(r"[^\W]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def brute_force(rows):
    """Links between different sets, and the largest identifier of each class."""
    copies, holders = defaultdict(list), defaultdict(list)
    for doc_id, text in rows:
        if word_runs(text):
            copies[word_runs(text)].append(doc_id)
    sets = list(copies)
    for i, s in enumerate(sets):
        for x in s:
            holders[x].append(i)
    links = defaultdict(set)
    for i, s in enumerate(sets):
        common = defaultdict(int)
        for x in s:
            for j in holders[x]:
                common[j] += 1
        links[i] = {j for j, n in common.items() if j != i and n >= 0.8 * (len(s) + len(sets[j]) - n)}
    out = {doc_id: (doc_id, 0) for doc_id, _ in rows}
    for i, s in enumerate(sets):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        top = max(d for j in seen for d in copies[sets[j]])
        out.update({d: (top, len(links[i])) for d in copies[s]})
    return out


def test_matches_brute_force_over_the_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = {r.doc_id: (r.class_id, r.links) for r in near_dup.near_duplicates_job(spark, sf001).collect()}
    want = brute_force(rows)
    assert set(got) == set(want)
    assert sum(got[d] != want[d] for d in want) <= 0.01 * len(want)


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK_DOCS", 20)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(150):
        words = list(base)
        words[rng.randrange(400)] = f"changed{i}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, " ".join(f"o{i}x{j}" for j in range(50))) for i in range(20)]
    got = {r.doc_id: r for r in near_dup.near_duplicates(documents(spark, rows)).collect()}
    assert all(got[i].class_id == 149 and got[i].links == 149 for i in range(150))
    assert all(got[i].kept and got[i].links == 0 for i in range(1000, 1020))


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, "!!!"), (4, "One two"), (5, "one  TWO."), (6, long), (7, long + " end"), (8, "Ünï cödé"), (8, "Ünï cödé"), (None, "x")]
    docs = documents(spark, rows)
    got = {r.doc_id: (r.class_id, r.copies, r.links, r.kept) for r in near_dup.near_duplicates(docs).collect()}
    assert got[4] == (5, 2, 0, False) and got[5] == (5, 2, 0, True)
    assert got[6] == (7, 1, 1, False) and got[7] == (7, 1, 1, True)
    assert got[8] == (8, 2, 0, True) and all(got[i] == (i, 1, 0, True) for i in (1, 2, 3))
    kept = near_dup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 5, 7, 8]
    assert near_dup.near_duplicates(docs.limit(0)).count() == 0


def test_prefix_is_shortened_to_the_target_recall():
    depth = near_dup.prefix_depth(10, 8, 0.8, 0.99)
    assert 1 - (1 - 0.8**depth) ** 10 >= 0.99 > 1 - (1 - 0.8 ** (depth + 1)) ** 10


def test_prefixes_follow_the_similarity_of_the_corpus(spark):
    """Near pairs that are nearly equal leave prefixes long; pairs at the threshold shorten them."""

    def depth(changed):
        rows = []
        for i in range(60):
            words = [f"d{i}w{j}" for j in range(400)]
            other = list(words)
            for j in range(changed):
                other[j * 400 // changed] = f"new{j}"
            rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(other))]
        signed = near_dup.signatures(documents(spark, rows), 10, 6)
        return near_dup.prefix_depth(10, 6, near_dup.least_similar(signed, 10, 6, 0.8), 0.99)

    assert depth(1) == 6 and depth(8) == 4
    lone = near_dup.signatures(documents(spark, [(1, "one text"), (2, "some other words")]), 10, 6)
    assert near_dup.least_similar(lone, 10, 6, 0.8) == 0.8
    assert near_dup.least_similar(lone.limit(0), 10, 6, 0.8) == 0.8


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 70)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.top for r in components(links).collect()}
    assert got == {**{i: 70 for i in range(71)}, 100: 101, 101: 101}


def test_shingles_do_not_depend_on_place_of_word():
    a, b = near_dup.shingles("a b c d e f"), near_dup.shingles("zz a b c d e")
    assert len(np.intersect1d(a, b)) == 1


def test_one_row_of_each_class_stays_whatever_the_identifiers(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    docs = documents(spark, [(None, a), (7, b), (7, c), (8, c + " end"), (9, a), (9, a)])
    kept = near_dup.without_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(7, b), (8, c + " end"), (9, a)]
