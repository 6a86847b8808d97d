"""Landed-response parsing, quarantine, lineage and raw-table loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from tidemark.plans import check_sql, ingest
from tidemark.schema import RAW_COLUMNS, RESPONSE_SCHEMA
from tidemark.session import new_work_dir
from tidemark.sources import tables

KEYS = {
    "drop_failed_responses": ["request_id"],
    "response_quarantine": ["request_id"],
    "flatten_snapshot": ["request_id"],
    "request_grid": ["coin", "report_date"],
    "refetch_list": ["coin", "report_date"],
    "fetch_status_summary": ["report_date", "status", "outcome"],
    "renamed_responses": ["coin", "body_id"],
}
JOBS = {
    "drop_failed_responses": ingest.drop_failed_responses_job,
    "response_quarantine": ingest.response_quarantine_job,
    "flatten_snapshot": ingest.flatten_snapshot_job,
    "request_grid": ingest.request_grid_job,
    "refetch_list": ingest.refetch_list_job,
    "fetch_status_summary": ingest.fetch_status_summary_job,
    "renamed_responses": ingest.renamed_responses_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), duck(odd_dir, check_sql(name)), KEYS[name])


DAY = dt.date(2025, 2, 1)
AT = dt.datetime(2025, 2, 2, 8, 30)


def landed(spark, rows):
    """rows: (request_id, coin, status, body) landed for DAY."""
    return spark.createDataFrame([(i, c, DAY, AT, s, b) for i, c, s, b in rows], RESPONSE_SCHEMA)


def test_request_grid_is_empty_when_start_after_end(spark, sf0001):
    assert ingest.request_grid_job(spark, sf0001, "2025-02-02", "2025-02-01").count() == 0
    g = ingest.request_grid_job(spark, sf0001, "2025-02-01", "2025-02-01").collect()
    assert g and all(r["date_param"] == "01-02-2025" for r in g)
    assert all(r["path"] == f"/coins/{r['coin']}/history" for r in g)


def test_load_lineage_ids_are_new_and_distinct(spark, sf001):
    out = ingest.load_lineage_job(spark, sf001)
    raw = tables.price_loads(spark, sf001)
    assert out.select("load_id").distinct().count() == 1
    assert out.select("row_id").distinct().count() == out.count()
    assert out.join(raw, "load_id", "left_semi").count() == 0
    assert out.join(raw, "row_id", "left_semi").count() == 0


def test_raw_append_keeps_old_rows_and_adds_the_load(spark, sf001):
    out = ingest.raw_append_job(spark, sf001)
    raw = tables.price_loads(spark, sf001)
    n_load = ingest.flatten_snapshot_job(spark, sf001).where(F.col("report_date") == "2025-12-31").count()
    assert out.columns == RAW_COLUMNS
    assert out.count() == raw.count() + n_load
    assert out.exceptAll(raw).count() == n_load


def test_daily_ingest_appends_one_load_and_skips_empty_days(spark, sf001):
    batch = ingest.daily_ingest_job(spark, sf001)
    assert batch.columns == RAW_COLUMNS
    assert batch.select("load_id").distinct().count() <= 1
    registry = tables.coin_registry(spark, sf001)
    raw_path = new_work_dir(spark, "raw-empty")
    empty = ingest.daily_ingest(
        spark, registry, tables.api_responses(spark, sf001), raw_path, "2030-01-01", existing_raw=None
    )
    assert empty.count() == 0
    from tidemark.session import read_parquet_or_none

    assert read_parquet_or_none(spark, raw_path) is None
