"""Training data for the direction model: rows, date split, folds, labels, metrics.

Fold scores are not a backtest: folds are cut per label in date order but
are not forward in time, so a fold can be scored by a model fitted on later
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranking import consecutive_block, positions, with_prefix
from tidemark.plans import features as feature_plan
from tidemark.schema import FEATURE_COLUMNS, LABEL

TRAIN_SHARE = 0.8
N_FOLDS = 5


def labelled(features: DataFrame) -> DataFrame:
    """Rows with a label and a 7-row price lag (labels may still be -1)."""
    return features.where(F.col(LABEL).isNotNull() & F.col("lag_price_7d").isNotNull())


def up_or_down(features: DataFrame) -> DataFrame:
    """Labelled rows whose label is 0 or 1."""
    return labelled(features).where(F.col(LABEL) != -1)


def training_set(features: DataFrame) -> DataFrame:
    """Rows the binary model learns from: labelled, with a 7-row lag, label 0 or 1."""
    return up_or_down(features).select(*FEATURE_COLUMNS)


def removed_unchanged(features: DataFrame) -> DataFrame:
    """One row: how many labelled rows were dropped for the label -1."""
    return labelled(features).agg(F.count_if(F.col(LABEL) == -1).alias("removed_label_minus_one"))


def chronological_split(train_rows: DataFrame, share: float = TRAIN_SHARE) -> DataFrame:
    """Order all rows by date, ties by coin id; the first floor(share * n) train, the rest test."""
    ranked = positions(
        with_prefix(train_rows, "coin_id"), ["report_date", "_prefix"], ["coin_id"], "position", total="_n"
    )
    split = F.when(F.col("position") <= F.floor(F.col("_n") * F.lit(share)), F.lit("train")).otherwise(F.lit("test"))
    return ranked.withColumn("split", split).drop("_n", "_prefix")


def stratified_folds(train_split: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Per label, cut the rows (in position order) into ``n_folds`` consecutive blocks."""
    ranked = positions(
        with_prefix(train_split, "coin_id"), ["report_date", "_prefix"], ["coin_id"], "_k", strata=[LABEL], total="_m"
    )
    fold = consecutive_block(F.col("_k") - 1, F.col("_m"), n_folds)
    return ranked.withColumn("fold", fold).drop("_k", "_m", "_prefix")


def category_index(train_rows: DataFrame) -> DataFrame:
    """Coin ids seen in training, indexed 0, 1, ... in ascending binary text order.

    Ids are bucketed by their first two characters (a prefix orders like the
    whole string), so the ranking never gathers every id in one task.
    """
    ids = with_prefix(train_rows.select("coin_id").distinct(), "coin_id")
    ranked = positions(ids, "_prefix", ["coin_id"], "_p")
    return ranked.select("coin_id", (F.col("_p") - 1).cast("int").alias("coin_index"))


def label_balance(features: DataFrame, split: DataFrame) -> DataFrame:
    """Row counts by stage (excluded, removed, train, test) and label."""
    stage_of = split.select("coin_id", "report_date", F.col("split").alias("_split"))
    staged = features.select("coin_id", "report_date", LABEL, "lag_price_7d").join(
        stage_of, ["coin_id", "report_date"], "left"
    )
    stage = (
        F.when(F.col(LABEL).isNull() | F.col("lag_price_7d").isNull(), F.lit("excluded"))
        .when(F.col(LABEL) == -1, F.lit("removed"))
        .otherwise(F.col("_split"))
    )
    return staged.groupBy(stage.alias("stage"), F.col(LABEL)).agg(F.count(F.lit(1)).alias("row_count"))


def rule_prediction() -> Column:
    """A fixed baseline predictor: up when the price is above its 7-row average."""
    return F.coalesce((F.col("price") > F.col("price_moving_avg_7d")).cast("int"), F.lit(0))


def classification_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1, in one aggregate (0 for a zero denominator)."""
    y, p = F.col(label), F.col(prediction)
    counts = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.select(
        "rows",
        ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    ).select(
        "rows",
        "accuracy",
        "precision",
        "recall",
        ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"),
    )


def confusion_matrix(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Counts for all four (actual, predicted) cells of {0, 1} x {0, 1}, empty cells included."""
    y, p = F.col(label), F.col(prediction)
    counts = scored.agg(
        *[
            F.count_if((y == a) & (p == b)).alias(f"c{a}{b}")
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    args = []
    for a in (0, 1):
        for b in (0, 1):
            args += [F.lit(a), F.lit(b), F.col(f"c{a}{b}")]
    return counts.select(F.stack(F.lit(4), *args).alias("actual", "predicted", "row_count"))


# Jobs over a data folder -------------------------------------------------------------------------


def training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set(feature_plan.feature_table_job(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Training rows with their split: coin, day, label and the columns ``more``.

    Positions need the rows more than once, so the features behind them are
    computed once and kept.
    """
    rows = training_set_job(spark, data_dir).select("coin_id", "report_date", LABEL, *more)
    return chronological_split(rows.checkpoint())


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("coin_id", "report_date", LABEL, "position", "split")


def stratified_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_rows(spark, data_dir).where(F.col("split") == "train")
    return stratified_folds(train).select("coin_id", "report_date", LABEL, "fold")


def encode_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_index(training_set_job(spark, data_dir).select("coin_id").distinct().checkpoint())


def label_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = feature_plan.feature_table_job(spark, data_dir)
    feats = feats.select("coin_id", "report_date", LABEL, "lag_price_7d").checkpoint()
    return label_balance(feats, chronological_split(up_or_down(feats)))


def rule_scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    test = split_rows(spark, data_dir, "price", "price_moving_avg_7d").where(F.col("split") == "test")
    return test.withColumn("prediction", rule_prediction())


def classification_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the fixed price-above-average predictor on the test rows."""
    return classification_metrics(rule_scored_test_rows(spark, data_dir))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the fixed price-above-average predictor on the test rows."""
    return confusion_matrix(rule_scored_test_rows(spark, data_dir))
