"""Price history, point-in-time features, catching up and landing answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keys import KEYS
from oracle import assert_same, duck
from tidemark.operators.dedupe import dedupe_latest
from tidemark.plans import catch_up, check_sql, fact, features, ingest, market
from tidemark.schema import FEATURE_COLUMNS, RAW_SCHEMA
from tidemark.session import new_work_dir
from tidemark.sources import tables

JOBS = {
    "price_versions": market.price_versions_job,
    "market_index": market.market_index_job,
    "land_snapshots": ingest.land_snapshots_job,
    "catch_up_runs": catch_up.catch_up_runs_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same(JOBS[name](spark, data_dir), duck(data_dir, check_sql(name)), KEYS[name])


DAY1 = dt.date(2025, 2, 1)


def day(n):
    return DAY1 + dt.timedelta(days=n - 1)


def raw_rows(spark, rows):
    """(coin, day, price, days until it was loaded) -> raw rows; a row is loaded at noon."""
    out = []
    for i, (coin, n, price, delay) in enumerate(rows):
        loaded = dt.datetime.combine(day(n + delay), dt.time(12))
        out.append((coin, coin, coin, None, None, price, price, price, None, None, None, day(n), i, f"r{i}", loaded))
    return spark.createDataFrame(out, RAW_SCHEMA)


def daily_runs(spark, ends):
    """Target day -> days until its run ended (at 18:00)."""
    rows = [
        (n, day(n + 1), 1, dt.datetime.combine(day(n), dt.time(8)), dt.datetime.combine(day(n + delay), dt.time(18)), "success")
        for n, delay in ends.items()
    ]
    return spark.createDataFrame(rows, "run_id long, logical_date date, attempt int, started_at timestamp, ended_at timestamp, state string")


def test_a_value_that_returns_is_a_new_version(spark):
    raw = raw_rows(spark, [("a", 1, 5.0, 0), ("a", 1, 5.0, 1), ("a", 1, None, 2), ("a", 1, None, 3), ("a", 1, 5.0, 4)])
    found = market.price_versions(raw).orderBy("version").collect()
    assert [(r.version, r.market_data__current_price__usd, r.load_id) for r in found] == [(1, 5.0, 0), (2, None, 2), (3, 5.0, 4)]
    assert [r.valid_to for r in found] == [found[1].valid_from, found[2].valid_from, None]


def test_index_skips_coins_without_the_day_before(spark):
    raw = raw_rows(spark, [("a", 1, 10.0, 0), ("a", 2, 11.0, 0), ("a", 4, 50.0, 0), ("a", 5, 25.0, 0), ("b", 4, 1.0, 0)])
    found = market.market_index(dedupe_latest(raw)).orderBy("report_date").collect()
    assert [(r.report_date, r.members, r.advancers, r.decliners) for r in found] == [(day(2), 1, 1, 0), (day(5), 1, 0, 1)]
    assert [r.index_value for r in found] == pytest.approx([110.0, 55.0])


def seen_by_each_run(spark, raw, runs):
    """The same features, one run at a time over just the rows it saw."""
    out = []
    labels = {(r.coin_id, r.report_date): r.target_direction for r in features.feature_table(fact.backfill(dedupe_latest(raw))).collect()}
    for run in fact.successful_runs(runs).collect():
        seen = raw.where((F.col("loaded_at") <= F.lit(run.cutoff)) & (F.col("report_date") <= F.lit(run.target_date)))
        rows = features.feature_table(fact.backfill(dedupe_latest(seen))).where(F.col("report_date") == F.lit(run.target_date))
        out += [(*r[:-1], labels[r.coin_id, r.report_date], run.run_id) for r in rows.collect()]
    return out


def test_features_as_each_run_saw_them(spark):
    """Coin a has gaps, late days, a revised day and a day that never came in time; run 9 ended after run 10."""
    late = {3: 9, 5: 1, 7: 30}
    rows = [("a", n, 10.0 + n * n % 7, late.get(n, 0)) for n in (1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13, 14, 15, 30, 31)]
    rows += [("a", 8, 99.0, 3), ("b", 1, 1.0, 5), ("b", 2, 2.0, 4), ("b", 6, 3.0, 0), ("b", 9, 3.0, 2), ("b", 10, 4.0, 0)]
    raw, runs = raw_rows(spark, rows), daily_runs(spark, {n: 3 if n == 9 else 0 for n in range(1, 32) if n != 4})
    found = features.features_as_loaded(raw, runs)
    assert found.columns == [*FEATURE_COLUMNS, "run_id"]
    expected = seen_by_each_run(spark, raw, runs)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
    assert len(expected) == 15


def test_on_time_coins_have_their_usual_features(spark):
    raw = raw_rows(spark, [("a", n, float(n * n % 11), 0) for n in range(1, 25) if n not in (6, 7)])
    usual = features.feature_table(fact.backfill(dedupe_latest(raw)))
    found = features.features_as_loaded(raw, daily_runs(spark, {n: 0 for n in range(1, 26)})).drop("run_id")
    assert found.count() == 22 and found.exceptAll(usual).count() == 0


def test_catching_up_in_portions_gives_the_same_fact(spark, sf0001):
    registry, responses = tables.coin_registry(spark, sf0001), tables.api_responses(spark, sf0001)
    whole = catch_up.catch_up(spark, registry, responses, new_work_dir(spark, "test-whole"))
    store = new_work_dir(spark, "test-portions")
    for part in (F.col("request_id") % 3 != 0, F.lit(True)):
        portions = catch_up.catch_up(spark, registry, responses.where(part), store)
    assert portions.count() == whole.count() > 0
    assert portions.exceptAll(whole).count() == 0
    before = set(portions.inputFiles())
    assert set(catch_up.catch_up(spark, registry, responses, store).inputFiles()) == before


def test_catching_up_finishes_after_a_stop(spark, sf0001, monkeypatch):
    registry, responses = tables.coin_registry(spark, sf0001), tables.api_responses(spark, sf0001)
    store = new_work_dir(spark, "test-stop")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(catch_up, "renew_fact", stop)
        with pytest.raises(RuntimeError):
            catch_up.catch_up(spark, registry, responses, store)
    whole = catch_up.catch_up(spark, registry, responses, new_work_dir(spark, "test-whole"))
    assert catch_up.catch_up(spark, registry, responses, store).exceptAll(whole).count() == 0
