from odd_rows import documents
from oracle import assert_same

from tidemark.llm import exact_dedup


def test_matches_sql_over_the_documents(spark, sf001):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    assert_same(exact_dedup.exact_dedup_job(spark, sf001), con.execute(exact_dedup.GROUPS_SQL).fetchdf(), ["doc_id"])


def test_many_runs_merge_to_one_verdict(spark):
    rows = [(i, "same" if i % 3 else f"text {i}") for i in range(400)]
    got = {r.doc_id: r for r in exact_dedup.exact_groups(documents(spark, rows).repartition(37), fan_in=3).collect()}
    assert len(got) == 400
    assert got[1].keep_id == 398 and got[1].group_size == 266 and not got[1].kept and got[398].kept
    assert got[3].keep_id == 3 and got[3].group_size == 1


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " "), (4, "a" * 300_000), (5, "a" * 300_000), (6, "x"), (6, "x"), (None, "x")]
    docs = documents(spark, rows)
    got = {(r.doc_id): (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(docs).collect()}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True), 6: (6, 3, True), None: (6, 3, False)}
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6]
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_text_stays_whatever_the_identifiers(spark):
    docs = documents(spark, [(None, "a"), (None, "b"), (5, "b"), (7, "c"), (7, "d"), (8, "d"), (9, "e"), (9, "e")])
    kept = exact_dedup.without_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "a"), (5, "b"), (7, "c"), (8, "d"), (9, "e")]
