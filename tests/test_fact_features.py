"""Fact and feature jobs: checked against their SQL statements and hand-worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, plan_text
from tidemark.plans import fact, features
from tidemark.schema import RAW_SCHEMA

KEYS = {
    "dedupe_latest": ["id", "report_date"],
    "fact_full_refresh": ["id", "report_date"],
    "fact_backfill": ["id", "report_date"],
    "fact_incremental": ["id", "report_date"],
    "feature_table": ["coin_id", "report_date"],
}

JOBS = {
    "dedupe_latest": fact.dedupe_latest_job,
    "fact_full_refresh": fact.fact_full_refresh_job,
    "fact_backfill": fact.fact_backfill_job,
    "fact_incremental": fact.fact_incremental_job,
    "feature_table": features.feature_table_job,
}


DAY1 = dt.date(2025, 2, 1)


def raw_rows(spark, rows):
    """rows: (id, day number, price[, loaded_at offset seconds, row id]) -> raw table rows."""
    out = []
    for i, r in enumerate(rows):
        coin, day, price = r[:3]
        offset = r[3] if len(r) > 3 else 0
        row_id = r[4] if len(r) > 4 else f"r{i}"
        d = DAY1 + dt.timedelta(days=day - 1)
        loaded = dt.datetime.combine(d, dt.time(23, 0)) + dt.timedelta(seconds=offset)
        out.append(
            (coin, coin, coin, None, None, price, price, price, None, None, None, d, 1 + i, row_id, loaded)
        )
    return spark.createDataFrame(out, RAW_SCHEMA)


def by_day(df, column, key="report_date"):
    return {r[key]: r[column] for r in df.collect()}


def test_indicators_worked_example(spark):
    prices = [10, 12, 11, 11, 14, 13, 16, 18, 17, 20]
    staged = fact.dedupe_latest(raw_rows(spark, [("a", i + 1, float(p)) for i, p in enumerate(prices)]))
    feats = features.feature_table(fact.backfill(staged))
    vol = features.volatility(fact.backfill(staged))
    rows = {r["report_date"]: r for r in feats.collect()}

    def day(n):
        return DAY1 + dt.timedelta(days=n - 1)

    assert rows[day(5)]["price_moving_avg_7d"] == pytest.approx(11.6)
    assert rows[day(9)]["price_moving_avg_7d"] == pytest.approx(14.285714, abs=1e-6)
    assert rows[day(3)]["rsi_7d"] == pytest.approx(66.666667, abs=1e-6)
    assert rows[day(9)]["rsi_7d"] == pytest.approx(72.727273, abs=1e-6)
    assert rows[day(1)]["rsi_7d"] == 100.0
    assert rows[day(8)]["price_diff_7d"] == pytest.approx(0.8)
    assert [rows[day(n)]["target_direction"] for n in range(1, 11)] == [1, 0, -1, 1, 0, 1, 1, 0, 1, None]
    v = by_day(vol, "volatility_7d")
    assert v[day(1)] is None
    assert v[day(2)] == pytest.approx(1.414214, abs=1e-6)
    assert v[day(10)] == pytest.approx(3.101459, abs=1e-6)


def test_gap_caps_incremental_but_not_full_refresh(spark):
    staged = fact.dedupe_latest(raw_rows(spark, [("a", d, float(d)) for d in [1, 2, 3, 4, 5, 6, 7, 12]]))
    d12 = DAY1 + dt.timedelta(days=11)
    assert by_day(fact.backfill(staged), "price_moving_avg_7d")[d12] == pytest.approx(7.5)
    assert by_day(fact.incremental(staged, d12), "price_moving_avg_7d")[d12] == pytest.approx(7.5)
    assert by_day(fact.full_refresh(staged), "price_moving_avg_7d")[d12] == pytest.approx(5.571429, abs=1e-6)
    feats = features.feature_table(fact.backfill(staged))
    assert by_day(feats, "lag_price_7d")[d12] == 1.0


def test_reload_keeps_one_row_per_day(spark):
    # day 2 loaded twice; the later load wins; an exact repeat (same row id) counts once
    staged = fact.dedupe_latest(
        raw_rows(spark, [("a", 1, 10.0), ("a", 2, 19.0, 0, "x"), ("a", 2, 20.0, 60, "y"), ("a", 2, 20.0, 60, "y")])
    )
    f = fact.backfill(staged)
    assert f.count() == 2
    assert by_day(f, "price_moving_avg_7d")[DAY1 + dt.timedelta(days=1)] == pytest.approx(15.0)


def test_zero_and_null_prices(spark):
    staged = fact.dedupe_latest(raw_rows(spark, [("a", 1, 0.0), ("a", 2, 5.0), ("a", 3, None), ("a", 4, 4.0)]))
    rows = {r["report_date"]: r for r in features.feature_table(fact.backfill(staged)).collect()}
    d = [DAY1 + dt.timedelta(days=i) for i in range(4)]
    assert [rows[x]["price_moving_avg_7d"] for x in d] == pytest.approx([0.0, 2.5, 2.5, 3.0])
    assert [rows[x]["price_diff_1d"] for x in d] == [None, None, None, None]
    assert rows[d[1]]["price_diff_avg_7d"] == pytest.approx(1.0)
    assert rows[d[2]]["price_diff_avg_7d"] is None
    assert rows[d[3]]["price_diff_avg_7d"] == pytest.approx(0.333333, abs=1e-6)
    assert [rows[x]["rsi_7d"] for x in d] == [100.0] * 4
    assert [rows[x]["target_direction"] for x in d] == [1, None, -1, None]


def test_backfill_equals_day_by_day_runs(spark, sf0001):
    staged = fact.staged_prices(spark, sf0001).cache()
    days = sorted({r[0] for r in staged.select("report_date").distinct().orderBy(F.rand(7)).limit(25).collect()})
    one_pass = fact.backfill(staged).where(F.col("report_date").isin(days))
    day_by_day = None
    for d in days:
        part = fact.incremental(staged, d)
        day_by_day = part if day_by_day is None else day_by_day.unionByName(part)
    assert_same(one_pass, day_by_day.toPandas(), ["id", "report_date"], rel=1e-9)


def test_feature_windows_share_one_exchange(spark, sf001):
    plan = plan_text(features.feature_table_job(spark, sf001))
    # one exchange for the dedupe aggregate, one for all per-coin windows
    assert plan.count("Exchange hashpartitioning") <= 2, plan
    # two sorts inside the sort-based dedupe aggregate, one shared by every window
    assert plan.count("Sort [") <= 3, plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_move_quantiles_within_rank_tolerance(spark, sf001):
    import math

    feats = features.feature_table_job(spark, sf001)
    got = {r.coin_id: r for r in features.daily_move_quantiles(feats).collect()}
    moves = feats.where(F.col("price_diff_1d").isNotNull()).select("coin_id", "price_diff_1d").toPandas()
    assert set(got) == set(moves.coin_id)
    for coin, grp in moves.groupby("coin_id"):
        values = sorted(grp.price_diff_1d)
        n = len(values)
        assert got[coin].n == n
        reported = []
        for name, q in features.QUANTILES.items():
            v = got[coin][name]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (coin, name)
            reported.append(v)
        assert reported == sorted(reported)
