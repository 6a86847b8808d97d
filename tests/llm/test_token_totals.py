import os

import tiktoken
from odd_rows import documents
from pyspark.sql import functions as F

from tidemark.llm import token_totals
from tidemark.llm.bpe import PATTERN, RANKS_FILE, read_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def counts(spark, ledger):
    return {(r.source, r.lang): (r.documents, r.tokens) for r in token_totals.totals(spark, ledger).collect()}


def test_totals_of_the_documents(spark, sf001):
    codec = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    want = {}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        n, tokens = want.get((r.source, r.lang), (0, 0))
        want[r.source, r.lang] = (n + 1, tokens + len(codec.encode_ordinary(r.text or "")))
    rows = token_totals.token_totals_job(spark, sf001).collect()
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in rows} == want


def test_inserts_revisions_deletes_and_repeated_commits(spark, tmp_path):
    ledger = str(tmp_path / "ledger")

    def commit(batch, rows, deleted=False):
        token_totals.commit_batch(ledger, batch, documents(spark, rows).withColumn("deleted", F.lit(deleted)), RANKS, "v1")

    commit(1, [(1, "one two three", "a"), (2, None, None), (3, "x", "b"), (3, "x", "b")])
    first = {("a", None): (1, 3), (None, None): (1, 0), ("b", None): (1, 1)}
    assert counts(spark, ledger) == first
    commit(1, [(9, "never counted", "a")])
    assert counts(spark, ledger) == first
    commit(2, [(1, "one", "b"), (4, "four five", "a")])
    assert counts(spark, ledger) == {("a", None): (1, 2), (None, None): (1, 0), ("b", None): (2, 2)}
    commit(3, [(1, None), (3, None), (77, None)], deleted=True)
    assert counts(spark, ledger) == {("a", None): (1, 2), (None, None): (1, 0)}


def test_no_documents_have_no_totals(spark, tmp_path):
    nothing = documents(spark, [(1, "x")]).limit(0).withColumn("deleted", F.lit(False))
    found = token_totals.totals_after({1: nothing}, str(tmp_path / "ledger"))
    assert found.columns == ["source", "lang", "tokenizer", "documents", "tokens"] and found.count() == 0


def test_half_written_and_doubled_attempts_do_not_count(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    token_totals.commit_batch(ledger, 1, documents(spark, [(1, "x", "a"), (2, "x", "b")]).withColumn("deleted", F.lit(False)), RANKS, "v1")
    before = counts(spark, ledger)
    rows = spark.read.parquet(f"{ledger}/totals")
    doubled = spark.createDataFrame(rows.withColumn("attempt", F.lit("zz")).collect(), rows.schema)
    half = spark.createDataFrame(rows.withColumn("attempt", F.lit("00")).limit(1).collect(), rows.schema)
    doubled.unionByName(half).write.mode("append").parquet(f"{ledger}/totals")
    assert counts(spark, ledger) == before
