"""Operational reports and training tables: hand-worked cases, and their SQL statements."""

import datetime as dt

import pytest
from tidemark.plans import monitoring as mon
from tidemark.plans import training as tr

JOBS = {
    "coverage_gaps": mon.coverage_gaps_job,
    "coin_coverage": mon.coin_coverage_job,
    "reload_audit": mon.reload_audit_job,
    "late_arrivals": mon.late_arrivals_job,
    "registry_drift": mon.registry_drift_job,
    "load_summary": mon.load_summary_job,
    "symbol_collisions": mon.symbol_collisions_job,
    "run_targets": mon.run_targets_job,
    "chronological_split": tr.chronological_split_job,
    "stratified_folds": tr.stratified_folds_job,
    "encode_category": tr.encode_category_job,
    "label_balance": tr.label_balance_job,
    "classification_metrics": tr.classification_metrics_job,
    "confusion_matrix": tr.confusion_matrix_job,
}


def day(n):
    return dt.date(2025, 2, n)


def at(n, hour=0):
    return dt.datetime(2025, 2, n, hour)


@pytest.fixture(scope="module")
def raw(spark):
    """Coin a: days 1, 2 (loaded twice) and 6; coin b: day 1 with no price; one row without a coin."""
    rows = [
        ("r1", 1, "a", " AA ", day(1), at(2, 8), 10.0),
        ("r2", 2, "a", "aa", day(2), at(3, 8), 11.0),
        ("r3", 3, "a", "aa", day(2), at(4, 8), 12.0),
        ("r3", 3, "a", "aa", day(2), at(4, 8), 12.0),
        ("r4", 4, "a", "aa", day(6), at(7, 8), 13.0),
        ("r5", 1, "b", "bb", day(1), at(2, 8), None),
        ("r6", 1, None, None, day(1), at(2, 8), 1.0),
    ]
    return spark.createDataFrame(
        rows, f"row_id string, load_id long, id string, symbol string, report_date date, loaded_at timestamp, {mon.PRICE} double"
    )


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([("a", "AA", True), ("c", "aa", True), ("d", "dd", False)], "coin_id string, symbol string, tracked boolean")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_gaps_and_coverage(raw):
    staged = raw.where("id IS NOT NULL").dropDuplicates(["id", "report_date"])
    assert rows_of(mon.coverage_gaps(staged)) == [("a", day(3), day(5), 3)]
    assert rows_of(mon.coin_coverage(raw, staged)) == [("a", day(1), day(6), 3, 3, 5, 0), ("b", day(1), day(1), 1, 0, 1, 1)]


def test_reloads_keep_the_newest_price(raw):
    assert rows_of(mon.reload_audit(raw)) == [("a", day(2), 2, 1, 11.0, 12.0, 12.0, True)]


def test_rows_are_late_after_their_due_run(spark, raw):
    """Day 2's run ended before its second load; day 6 has only a failed run."""
    runs = spark.createDataFrame(
        [("x1", day(2), at(2, 7), at(2, 9), "success"), ("x2", day(3), at(3, 7), at(3, 9), "success"), ("x6", day(7), at(7, 7), at(7, 9), "failed")],
        "run_id string, logical_date date, started_at timestamp, ended_at timestamp, state string",
    )
    late = {r.row_id: (r.due_run_id, r.delay_hours) for r in mon.late_arrivals(raw, runs).collect()}
    assert late == {"r3": ("x2", 23.0), "r4": (None, None)}


def test_registry_reports(raw, registry):
    assert rows_of(mon.registry_drift(raw, registry)) == [("never_loaded", "c", 0), ("unregistered", "b", 1)]
    assert rows_of(mon.symbol_collisions(raw, registry)) == [("aa", 2, ["a", "c"])]


def test_load_summary_counts_repeats_once(raw):
    summary = {r.load_id: (r.row_count, r.distinct_rows, r.coins) for r in mon.load_summary(raw).collect()}
    assert summary == {1: (3, 3, 2), 2: (1, 1, 1), 3: (2, 1, 1), 4: (1, 1, 1)}
