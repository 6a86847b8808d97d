import random
import re
from collections import Counter

import numpy as np

from odd_rows import SCHEMA

from tidemark.llm import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows, least=10, most=2000):
    """Collocations by their definition, from (lang, text)."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in (1, 2, 3):
                f.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    often = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    dropped = {p for q, b in often.items() if len(q) == 4 for p in (q[:3], (q[0], *q[2:])) if 100 * b >= 50 * often[p]}
    found = {}
    for p, a in often.items():
        if p not in dropped:
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[(p[0], *p[k:])]), k, f[p[:k]], f[(p[0], *p[k:])]) for k in range(2, len(p))]
            found.setdefault(p[0], []).append((-min(cuts)[0], -a, " ".join(p[1:]).encode(), min(cuts)))
    return sorted(
        (lang, i, phrase.decode(), -a, cut[2], cut[3], n[lang], -score)
        for lang, each in found.items() for i, (score, a, phrase, cut) in enumerate(sorted(each)[:most], 1)
    )


def got(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


def test_matches_plain_counts_over_the_documents(spark, sf001, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 20_000)
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert got(collocations.collocations_job(spark, sf001)) == plain(rows)


def test_odd_rows(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", None, "und"]), " ".join(rng.choice(["New York", "new", "YORK", "é", "x.y", "b\tc", "d\x0be"]) for _ in range(30))) for _ in range(60)]
    rows += [(None, None), ("a", ""), ("a", " . \n"), ("b", "ab " * 30_000)] + [("c", "same old story")] * 12
    docs = spark.createDataFrame([(1, text, lang, None, 1, None, None, "x", "y") for lang, text in rows], SCHEMA)
    assert got(collocations.collocations(docs)) == plain(rows)
    assert got(collocations.collocations(docs, least=11, most=3)) == plain(rows, 11, 3)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_entries_can_be_read_back():
    rng = np.random.default_rng(1)
    for bits in (1, 17, 21, 22, 31):
        words = rng.integers(0, 1 << bits, (1000, 3))
        assert (collocations.unpacked(collocations.packed(words, bits), bits) == words).all()
