import math
import re
from collections import Counter, defaultdict

from odd_rows import documents
from pyspark.sql import functions as F

from tidemark.llm import mixing


def expected_targets(sizes: dict, share=1.5, most=2) -> dict:
    """Reshare the excess again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = sum(w for s, w in weight.items() if s not in full)
        over = {s for s in sizes if s not in full and rest * weight[s] / free > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else rest * weight[s] / free for s in sizes}
        full |= over


def check(rows, sources):
    size, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        size[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    want = expected_targets(size)
    for r in rows:
        s = sources[r.doc_id]
        assert r.source_size == size[s] and math.isclose(r.target, want[s], rel_tol=1e-9)
        assert abs(taken[s] - want[s]) <= max(x.size for x in rows if sources[x.doc_id] == s)


def test_targets_and_quotas_over_the_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    rows = mixing.source_mixing_job(spark, sf001).collect()
    assert len(rows) == len(docs)
    text = {d.doc_id: d.text for d in docs}
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text[r.doc_id] or "")) for r in rows)
    check(rows, {d.doc_id: d.source for d in docs})
    assert sorted(rows) == sorted(mixing.source_mixing_job(spark, sf001).collect())


def test_splitting_tree_keeps_quotas_exact(spark):
    rows = spark.createDataFrame([("a", 90, 1, 40), ("b", 30, 2, None), (None, 8, 0, 3)], "source string, blocks int, passes int, cut_block int")
    dealt = mixing.splitting_tree(rows, 8).collect()
    drawn = Counter(r.source for r in dealt for _ in r.dealt)
    assert drawn == {"a": 90 + 41, "b": 60, None: 4}
    per_shard = Counter(s for r in dealt for s in r.dealt)
    assert set(per_shard) == set(range(8)) and max(per_shard.values()) - min(per_shard.values()) <= 3


def test_odd_rows(spark):
    rows = [(i, "w " * (i % 9 + 1), "hot" if i % 3 else f"s{i % 7}") for i in range(600)]
    rows += [(1000, None, None), (1001, "", None), (1002, "some words here", None), (1003, "x " * 50_000, "long"), (1004, None, "none")]
    docs = documents(spark, rows)
    got = mixing.mixed(docs).select("row.doc_id", "size", "source_size", "target", "taken").collect()
    check(got, {r[0]: r[2] for r in rows})
    out = mixing.mixed_rows(docs)
    assert out.columns == docs.columns
    assert out.select(F.sum(mixing.words(F.col("text")))).first()[0] == sum(r.taken for r in got)
    assert mixing.mixed(docs.limit(0)).count() == 0
    assert mixing.mixed(documents(spark, [(1, "a b"), (1, "a b")])).count() == 2
