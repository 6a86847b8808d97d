"""Direction-model features from the fact: lags, relative changes, RSI, label.

All per-coin windows share one partitioning (coin) and one ordering (day
number), so the whole table costs one exchange and one sort after the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import direction_label, gain, loss, relative_change, rsi
from tidemark.operators.asof import series_as_of
from tidemark.operators.dedupe import dedupe_latest
from tidemark.operators.windows import DAY, FRAME_ROWS, capped_moving_average, lags, rolling_mean_of, rolling_stddev, with_day
from tidemark.plans import fact as fact_plan
from tidemark.schema import AVG_SUFFIX, FEATURE_COLUMNS, LABEL, MEASURES
from tidemark.sources import tables

#: Rows of a coin that its newest feature row depends on: a frame of price changes and the price before it.
SERIES_ROWS = FRAME_ROWS + 1
SHORT = list(MEASURES)  # price, cap, volume


def _day_of(df: DataFrame) -> list[str]:
    return [DAY] if DAY in df.columns else []


def feature_base(fact: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename the fact to the model's vocabulary: coin_id, price, cap, volume.

    The columns ``keep`` stay as they are. A day-number column on the fact is carried along, so the feature windows
    order by the same attribute as the fact's and need no new sort.
    """
    return fact.select(
        F.col("id").alias("coin_id"),
        "report_date",
        *[F.col(src).alias(short) for short, src in MEASURES.items()],
        *[F.col(f"{x}{AVG_SUFFIX}") for x in SHORT],
        *keep,
        *_day_of(fact),
    )


def with_gain_loss(df: DataFrame, key: str | Sequence[str] = "coin_id") -> DataFrame:
    """Adds lag_price_1d when missing, then 7-row mean gain and loss of the price."""
    if "lag_price_1d" not in df.columns:
        df = lags(df, {"lag_price_1d": ("price", 1)}, key)
    delta = F.col("price") - F.col("lag_price_1d")
    return rolling_mean_of(df, {"avg_gain": gain(delta), "avg_loss": loss(delta)}, key)


def feature_table(fact: DataFrame, series: Sequence[str] = ()) -> DataFrame:
    """The 25-column feature and label table, one row per fact row.

    With ``series``, a coin has one series of rows for each value of these
    columns, and they are added to the output.
    """
    base = feature_base(fact, series)
    key = ["coin_id", *series]
    lagged = lags(
        base,
        {
            **{f"lag_{x}_{n}d": (x, n) for x in SHORT for n in (1, 7)},
            "_next_price": ("price", -1),
        },
        key,
    )
    scored = with_gain_loss(lagged, key)
    return scored.select(
        "coin_id",
        "report_date",
        *[F.col(c) for x in SHORT for c in (x, f"lag_{x}_1d", f"lag_{x}_7d", f"{x}{AVG_SUFFIX}")],
        *[
            relative_change(x, base_col).alias(f"{x}_diff_{suffix}")
            for x in SHORT
            for suffix, base_col in (("1d", f"lag_{x}_1d"), ("7d", f"lag_{x}_7d"), ("avg_7d", f"{x}{AVG_SUFFIX}"))
        ],
        rsi("avg_gain", "avg_loss").alias("rsi_7d"),
        direction_label("price", "_next_price").alias("target_direction"),
        *series,
    ).select(*FEATURE_COLUMNS, *series)


def features_as_loaded(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """The feature rows each successful daily run could have computed when it ended.

    Lags and averages use every earlier day as that run saw it. Only the label
    looks ahead: it is the one that all rows give.
    """
    seen = series_as_of(raw, fact_plan.successful_runs(runs), fact_plan.FACT_INPUT, SERIES_ROWS)
    fact = capped_moving_average(with_day(seen), fact_plan.AVERAGES, key=["id", "target_date", "run_id"])
    as_seen = feature_table(fact, ["target_date", "run_id"]).where(F.col("report_date") == F.col("target_date"))
    fact_now = fact_plan.backfill(dedupe_latest(raw, fact_plan.FACT_INPUT), keep_day=True)
    labels = feature_table(fact_now).select("coin_id", "report_date", LABEL)
    return as_seen.drop(LABEL).join(labels, ["coin_id", "report_date"]).select(*FEATURE_COLUMNS, "run_id")


def rsi_table(fact: DataFrame) -> DataFrame:
    """Per coin and day: 7-row mean gain and loss of the price and the simple RSI."""
    scored = with_gain_loss(feature_base(fact).select("coin_id", "report_date", "price", *_day_of(fact)))
    return scored.select(
        "coin_id", "report_date", "avg_gain", "avg_loss", rsi("avg_gain", "avg_loss").alias("rsi_7d")
    )


def volatility(fact: DataFrame) -> DataFrame:
    """Trailing 7-row sample standard deviation of the price (left out of the features)."""
    base = fact.select(
        F.col("id").alias("coin_id"), "report_date", F.col(MEASURES["price"]).alias("price"), *_day_of(fact)
    )
    return rolling_stddev(base, "price", "volatility_7d", "coin_id").select(
        "coin_id", "report_date", "price", "volatility_7d"
    )


def latest_features(features: DataFrame) -> DataFrame:
    """Each coin's newest feature row (what a scoring run predicts from).

    A max-by aggregate per coin: combines map-side, no per-coin sort.
    """
    packed = F.max(F.struct("report_date", *[c for c in FEATURE_COLUMNS if c not in ("coin_id", "report_date")]))
    return features.groupBy("coin_id").agg(packed.alias("_r")).select("coin_id", "_r.*").select(*FEATURE_COLUMNS)


QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def daily_move_quantiles(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per coin: approximate percentiles of the daily relative price change.

    ``percentile_approx`` keeps a mergeable quantile summary per coin, so a
    coin with a third of all rows is still summarised map-side. With the
    default accuracy the rank error is at most n / 10000.
    """
    moves = features.where(F.col("price_diff_1d").isNotNull())
    qs = F.percentile_approx("price_diff_1d", list(QUANTILES.values()), accuracy)
    return (
        moves.groupBy("coin_id")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select("coin_id", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(QUANTILES)])
    )


# Jobs over a data folder -------------------------------------------------------------------------


def backfilled_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-by-day fact of every staged day, carrying its day number for the windows after it."""
    return fact_plan.backfill(fact_plan.staged_fact_input(spark, data_dir), keep_day=True)


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature and label table over the day-by-day fact of all dates."""
    return feature_table(backfilled_fact(spark, data_dir))


def features_as_loaded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_as_loaded(tables.price_loads(spark, data_dir), tables.daily_runs(spark, data_dir))


def rolling_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return volatility(backfilled_fact(spark, data_dir))


def rsi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rsi_table(backfilled_fact(spark, data_dir))


def latest_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_features(feature_table_job(spark, data_dir))


def daily_move_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_move_quantiles(feature_table_job(spark, data_dir))


def lag_features(fact: DataFrame) -> DataFrame:
    """Price, cap and volume one and seven rows back, per coin and day."""
    lagged = lags(feature_base(fact), {f"lag_{x}_{n}d": (x, n) for x in SHORT for n in (1, 7)}, "coin_id")
    return lagged.select("coin_id", "report_date", *[f"lag_{x}_{n}d" for x in SHORT for n in (1, 7)])


def lead_price(fact: DataFrame) -> DataFrame:
    """The next row's price of the coin (what the direction label compares with)."""
    base = feature_base(fact).select("coin_id", "report_date", "price", *_day_of(fact))
    led = lags(base, {"lead_price": ("price", -1)}, "coin_id")
    return led.select("coin_id", "report_date", "price", "lead_price")


def ordered_features(features: DataFrame) -> DataFrame:
    """The feature table sorted by coin, then date (NULL coins last), as a report reads it."""
    return features.orderBy(F.asc_nulls_last("coin_id"), F.asc_nulls_last("report_date"))


def lag_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag_features(backfilled_fact(spark, data_dir))


def lead_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lead_price(backfilled_fact(spark, data_dir))


def rolling_gain_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-row mean price gain and loss per coin and day (the RSI's inputs)."""
    return rsi_table(backfilled_fact(spark, data_dir)).select("coin_id", "report_date", "avg_gain", "avg_loss")


def ordered_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordered_features(feature_table_job(spark, data_dir))
