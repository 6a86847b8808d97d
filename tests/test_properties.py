"""Plan shape and properties that hold for any input."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import assert_same, plan_text
from tidemark.operators.asof import fact_as_of, landed_day_targets
from tidemark.plans import fact, features
from tidemark.schema import FEATURE_COLUMNS
from tidemark.sources import tables


def test_incremental_day_prunes_columns_and_pushes_dates(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = plan_text(fact.incremental(fact.staged_fact_input(spark, sf001), "2025-12-31"))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "GreaterThanOrEqual(report_date,2025-12-24)" in scan and "LessThanOrEqual(report_date,2025-12-31)" in scan
    assert "community_data" not in scan and "image__thumb" not in scan


def test_backfill_equals_full_refresh_without_gaps(spark, sf001):
    staged = fact.staged_fact_input(spark, sf001)
    # the same rows moved onto consecutive days, so no coin has a gap
    w = Window.partitionBy("id").orderBy("report_date")
    dense = staged.withColumn(
        "report_date", F.date_add(F.lit(dt.date(2019, 1, 1)), (F.row_number().over(w) - 1).cast("int"))
    )
    assert_same(fact.backfill(dense), fact.full_refresh(dense).toPandas(), ["id", "report_date"], rel=1e-12)
    assert fact.capped_vs_full(dense).count() == 0


def test_rsi_is_bounded_and_never_null(spark, sf001):
    feats = features.feature_table_job(spark, sf001)
    bad = feats.where(F.col("rsi_7d").isNull() | (F.col("rsi_7d") < 0) | (F.col("rsi_7d") > 100))
    assert bad.count() == 0


def test_no_feature_depends_on_a_later_row(spark, sf001):
    cut = dt.date(2023, 6, 30)
    raw = tables.price_loads(spark, sf001)
    full = features.feature_table(fact.backfill(fact.dedupe_latest(raw, fact.FACT_INPUT)))
    early = features.feature_table(
        fact.backfill(fact.dedupe_latest(raw.where(F.col("report_date") <= F.lit(cut)), fact.FACT_INPUT))
    )
    inputs = [c for c in FEATURE_COLUMNS if c != "target_direction"]
    assert_same(
        early.select(inputs),
        full.where(F.col("report_date") <= F.lit(cut)).select(inputs).toPandas(),
        ["coin_id", "report_date"],
        rel=1e-12,
    )


def test_in_order_arrival_gives_the_backfill(spark, sf0001):
    raw = tables.price_loads(spark, sf0001)
    # every day's rows land before any later day's: load time = the day's midnight plus the original order
    ordered = raw.withColumn(
        "loaded_at",
        F.timestamp_seconds(
            F.unix_date("report_date").cast("bigint") * 86400
            + F.dense_rank().over(
                Window.partitionBy("report_date").orderBy("loaded_at")
            )
        ),
    )
    as_of = fact_as_of(ordered, landed_day_targets(ordered))
    assert_same(as_of, fact.backfill(fact.dedupe_latest(ordered, fact.FACT_INPUT)).toPandas(),
                ["id", "report_date"], rel=1e-12)


def test_raw_rows_are_not_repeated_for_the_days_they_serve(spark, sf0001):
    raw = tables.price_loads(spark, sf0001)
    repeated = [ln for ln in plan_text(fact.as_loaded(raw, tables.daily_runs(spark, sf0001))).splitlines() if "Generate" in ln]
    assert len(repeated) == 1 and "target_date" in repeated[0]


def test_newest_row_selection_combines_before_the_shuffle(spark, sf001):
    plan = plan_text(fact.staged_prices(spark, sf001))
    lines = plan.splitlines()
    first_exchange = next(i for i, ln in enumerate(lines) if "Exchange" in ln)
    assert any("partial_max" in ln for ln in lines[first_exchange:]), plan


def test_hot_coin_with_a_third_of_rows(spark, sf0001):
    """One coin reloaded so often that it holds a third of the raw rows (made up for the test)."""
    raw = tables.price_loads(spark, sf0001).where(F.col("id").isNotNull())
    n = raw.count()
    hot_days = raw.where(F.col("id") == F.lit(raw.first().id)).select("report_date").distinct().limit(40)
    copies = max(1, (n // 2) // max(1, hot_days.count()))
    reloads = (
        raw.join(hot_days, "report_date", "left_semi")
        .where(F.col("id") == F.lit(raw.first().id))
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        .withColumn("loaded_at", F.col("loaded_at") + F.make_interval(secs=F.col("k").cast("int") + 1))
        .withColumn("row_id", F.concat_ws("-", "row_id", F.col("k").cast("string")))
        .withColumn("market_data__current_price__usd", F.col("market_data__current_price__usd") + F.col("k"))
        .drop("k")
    )
    skewed = raw.unionByName(reloads).cache()
    hot = skewed.where(F.col("id") == F.lit(raw.first().id)).count()
    assert hot * 3 >= skewed.count()
    got = fact.full_refresh(fact.dedupe_latest(skewed, fact.FACT_INPUT)).toPandas()
    pdf = skewed.toPandas().sort_values(["loaded_at", "load_id", "row_id"])
    newest = pdf.groupby(["id", "report_date"], as_index=False).tail(1).sort_values(["id", "report_date"])
    newest["avg"] = (
        newest.groupby("id")["market_data__current_price__usd"].transform(lambda s: s.rolling(7, min_periods=1).mean())
    )
    expected = {(r.id, r.report_date): r.avg for r in newest.itertuples()}
    assert len(got) == len(expected)
    for r in got.itertuples():
        e = expected[(r.id, r.report_date)]
        assert (e != e and r.price_moving_avg_7d != r.price_moving_avg_7d) or abs(r.price_moving_avg_7d - e) <= 1e-9 * max(1.0, abs(e))


def test_positions_match_a_global_sort_with_a_crowded_day(spark):
    from tidemark.operators.ranking import positions, with_prefix

    # made-up rows: one day holds a third of them, coin ids share prefixes and include non-ASCII letters
    rows = [(f"c{i % 97:02d}é{i}", dt.date(2025, 1, 1 + (i % 20)) if i % 3 else dt.date(2025, 1, 15)) for i in range(3000)]
    df = spark.createDataFrame(rows, "coin_id string, report_date date")
    got = positions(with_prefix(df, "coin_id"), ["report_date", "_prefix"], ["coin_id"]).select(
        "coin_id", "report_date", "position"
    )
    expected = sorted(rows, key=lambda r: (r[1], r[0].encode("utf-8")))
    want = {(c, d): i + 1 for i, (c, d) in enumerate(expected)}
    assert {(r.coin_id, r.report_date): r.position for r in got.collect()} == want
