import random
from collections import defaultdict

import numpy as np

from odd_rows import documents

from tidemark.llm import set_sketch


def runs_of(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def brute_force(rows):
    """doc_id -> size of its set and smallest doc_id connected to it, for different doc_ids."""
    holders, sets = defaultdict(list), {d: runs_of(t) for d, t in rows}
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    part = {d: d for d in sets}

    def top(d):
        while part[d] != d:
            d = part[d]
        return d

    for d, s in sets.items():
        common = defaultdict(int)
        for x in s:
            for other in holders[x]:
                common[other] += 1
        for other, n in common.items():
            if 100 * n >= 85 * (len(s) + len(sets[other]) - n):
                a, b = sorted((top(d), top(other)))
                part[b] = a
    return {d: (len(sets[d]), top(d)) for d in sets}


def test_matches_brute_force_over_the_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_sketch.near_copies_job(spark, sf001).collect()}
    assert got == brute_force(rows)


def test_large_families_are_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(set_sketch, "BLOCK_SETS", 20)
    rng = random.Random(3)
    rows = []
    for family in range(3):  # members differ from their base in up to four words of 300: many pairs lie around the limit
        for i in range(120):
            words = [f"f{family}w{j}" for j in range(300)]
            for at in rng.sample(range(300), rng.randint(1, 4)):
                words[at] = f"new{i}"
            rows.append((family * 1000 + i + 1, " ".join(words)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_sketch.near_copy_classes(documents(spark, rows)).collect()}
    assert got == brute_force(rows)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [
        (1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one\x0btwo\n"), (6, long + " end"), (7, long), (8, "Ünï cödé"), (9, "ünï cödé"),
        (10, "a b c d e f"), (10, "a b c d e f"), (10, "one two"), (None, "x y"), (None, "x y"), (None, long),
    ]
    docs = documents(spark, rows)
    got = sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in set_sketch.near_copy_classes(docs).collect()), key=str)
    want = [
        (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False), (6, 29_997, 6, True), (7, 29_996, 6, False),
        (8, 1, 8, True), (9, 1, 9, True), (10, 2, 10, True), (10, 2, 10, True), (10, 1, 4, False), (None, 1, None, True), (None, 1, None, True), (None, 29_996, 6, False),
    ]
    assert got == sorted(want, key=str)
    assert set_sketch.near_copy_classes(docs.limit(0)).count() == 0


def test_registers_of_parts_merge_and_tell_the_similarity():
    rng = np.random.default_rng(7)
    a = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    b = np.concatenate([a[:2700], rng.integers(0, 1 << 63, 300, dtype=np.uint64)])
    assert (set_sketch.merged(set_sketch.registers(a), set_sketch.registers(b)) == set_sketch.registers(np.union1d(a, b))).all()
    kept = []
    for shared in (2800, 1000):
        for _ in range(200):
            a, b = (np.concatenate([rng.integers(0, 1 << 63, 3000 - shared, dtype=np.uint64)]) for _ in range(2))
            both = rng.integers(0, 1 << 63, shared, dtype=np.uint64)
            x, y = (set_sketch.registers(np.concatenate([s, both])) for s in (a, b))
            kept.append(bool(set_sketch.plausible(x, y[None], 3000, np.array([3000]), 0.85)[0]))
    assert all(kept[:200]) and not any(kept[200:])
