"""Tables that are kept up to date step by step equal tables built at once."""

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tidemark.operators import upsert as up
from tidemark.operators.dedupe import dedupe_latest
from tidemark.plans import fact, features, ingest, refresh, token_changes
from tidemark.session import new_work_dir
from tidemark.sources import tables


def test_refreshed_features_equal_a_full_rebuild(spark, sf0001):
    raw = tables.price_loads(spark, sf0001).cache()
    whole = features.feature_table(fact.backfill(dedupe_latest(raw, fact.FACT_INPUT), keep_day=True)).toPandas()
    path = new_work_dir(spark, "test-features")
    rows = refresh.feature_refresh_job(spark, sf0001, "2000-01-01", new_work_dir(spark, "test-features"))
    assert_same(rows, whole, refresh.FEATURE_KEY)  # everything is new to an empty table
    until = ["2022-06-01", "2024-03-05 12:00:00", "2030-01-01"]  # portions by load time, with gaps and late rows in between
    for since, end in zip(["2000-01-01", *until], until):
        changed = refresh.refresh(spark, raw.where(F.col("loaded_at") < F.lit(end).cast("timestamp")), since, path)
        assert changed.count() == changed.select(*refresh.FEATURE_KEY).distinct().count()
    assert 0 < changed.count() < len(whole)
    assert_same(up.read_table(spark, path, list(whole.columns)), whole, refresh.FEATURE_KEY)


def test_columns_are_recorded_beside_the_table(spark):
    path = new_work_dir(spark, "test-columns")
    day = F.lit("2025-01-05").cast("date").alias("report_date")
    up.overwrite(spark.range(3).select(F.col("id").cast("string").alias("id"), day, F.lit(1.5).alias("price")), path)
    up.upsert(spark, spark.range(1).select(F.lit("9").alias("id"), F.add_months(day, 1).alias("report_date"), F.lit("x").alias("note")), path, ["id", "report_date"])
    assert up.stored_columns(spark, path).names == ["id", "report_date", "price", "report_month", "note"]
    rows = {r.id: (r.price, r.note) for r in up.read_table(spark, path).collect()}
    assert rows == {"0": (1.5, None), "1": (1.5, None), "2": (1.5, None), "9": (None, "x")}


def settled_plainly(requests, responses):
    """Each request takes its recorded answers in order until one is no refusal."""
    answers = defaultdict(list)
    for r in sorted(responses, key=lambda r: (r.requested_at, r.request_id)):
        answers[r.coin, r.report_date].append((r.status, r.body))
    out = []
    for r in requests:
        got = []
        for answer in answers[r.coin, r.report_date]:
            got.append(answer)
            if answer[0] != 429 and answer[0] < 500:
                break
        status, body = got[-1] if got else (None, None)
        out.append((r.coin, r.report_date, len(got), bool(got) and status != 429 and status < 500, status, body))
    return sorted(out)


def test_refused_requests_are_made_again_until_answered(spark, sf001):
    period = ("2019-01-01", "2025-12-31")
    want = settled_plainly(ingest.request_grid_job(spark, sf001, *period).collect(), tables.api_responses(spark, sf001).collect())
    got = ingest.fetch_with_retries_job(spark, sf001, *period)
    assert sorted(tuple(r) for r in got.collect()) == want and max(r[2] for r in want) > 1


def totals_plainly(changes):
    stored, out, batches = {}, [], defaultdict(dict)
    for r in changes:
        if r.change_id >= batches[r.committed_at].get(r.doc_id, r).change_id:
            batches[r.committed_at][r.doc_id] = r
    for at in sorted(batches):
        for doc, r in batches[at].items():
            stored.pop(doc, None)
            if not r.deleted:
                stored[doc] = (r.source, len(re.findall(r"[^ \t\n\r]+", r.text or "")))
        sums = defaultdict(lambda: [0, 0])
        for source, tokens in stored.values():
            sums[source][0] += 1
            sums[source][1] += tokens
        out += [(at, source, *counts) for source, counts in sums.items()]
    return sorted(out, key=str)


def test_token_totals_follow_the_changes(spark, sf001):
    changes = tables.document_changes(spark, sf001).cache()
    want = totals_plainly(changes.collect())
    assert sorted((tuple(r) for r in token_changes.token_changes_job(spark, sf001).collect()), key=str) == want
    folder = new_work_dir(spark, "test-tokens")
    for end in ("2025-02-01", "2025-02-20"):  # two calls that each stop before the totals, then one over everything
        token_changes.log_changes(changes.where(F.col("committed_at") < end), folder)
        if end == "2025-02-01":
            token_changes.add_totals(spark, folder)
    for _ in range(2):
        assert sorted((tuple(r) for r in token_changes.token_changes_job(spark, sf001, folder).collect()), key=str) == want
