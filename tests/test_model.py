"""Training data splits, metrics and the boosted-tree model."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import plan_text
from tidemark.operators.ranking import consecutive_block
from tidemark.plans import model as M
from tidemark.plans import quality
from tidemark.plans import training as tr
from tidemark.schema import FEATURE_COLUMNS, MODEL_INPUTS
from tidemark.session import new_work_dir


def test_fold_blocks_worked_example(spark):
    df = spark.range(7).withColumn("fold", consecutive_block(F.col("id"), F.lit(7), 5))
    assert [r.fold for r in df.orderBy("id").collect()] == [0, 0, 1, 1, 2, 3, 4]
    small = spark.range(3).withColumn("fold", consecutive_block(F.col("id"), F.lit(3), 5))
    assert [r.fold for r in small.orderBy("id").collect()] == [0, 1, 2]


def feature_rows(spark, n_rows, start=dt.date(2025, 2, 1)):
    """One coin, one row per day, label alternating; the other columns left NULL."""
    rows = [("a", start + dt.timedelta(days=i)) + (None,) * 22 + (i % 2,) for i in range(n_rows)]
    schema = ", ".join(
        ["coin_id string", "report_date date"] + [f"{c} double" for c in FEATURE_COLUMNS[2:-1]] + ["target_direction int"]
    )
    return spark.createDataFrame(rows, schema)


def test_split_thirteen_rows(spark):
    split = tr.chronological_split(feature_rows(spark, 13))
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 10, "test": 3}
    assert split.where("split = 'train'").agg(F.max("report_date")).first()[0] < split.where(
        "split = 'test'"
    ).agg(F.min("report_date")).first()[0]


def test_folds_are_stratified_and_ordered(spark, sf0001):
    split = tr.chronological_split(tr.training_set_job(spark, sf0001))
    folds = tr.stratified_folds(split.where("split = 'train'"))
    sizes = folds.groupBy("target_direction", "fold").count().collect()
    for label in (0, 1):
        s = [r["count"] for r in sizes if r.target_direction == label]
        assert len(s) == 5 and max(s) - min(s) <= 1
    rows = folds.orderBy("position").collect()
    for label in (0, 1):
        seq = [r.fold for r in rows if r.target_direction == label]
        assert seq == sorted(seq)


def scored(spark, actual, predicted):
    return spark.createDataFrame(list(zip(actual, predicted)), "target_direction int, prediction int")


def test_metrics_worked_example(spark):
    df = scored(spark, [1, 1, 1, 1, 1, 0, 0, 0, 0, 0], [1, 1, 1, 0, 0, 1, 0, 0, 0, 0])
    m = tr.classification_metrics(df).first()
    assert (m.rows, m.accuracy, m.precision, m.recall) == (10, 0.7, 0.75, 0.6)
    assert m.f1 == pytest.approx(0.666667, abs=1e-6)
    cells = {(r.actual, r.predicted): r.row_count for r in tr.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 4, (0, 1): 1, (1, 0): 2, (1, 1): 3}
    zero = tr.classification_metrics(scored(spark, [1, 1, 1, 1, 1, 0, 0, 0, 0, 0], [0] * 10)).first()
    assert (zero.accuracy, zero.precision, zero.recall, zero.f1) == (0.5, 0.0, 0.0, 0.0)


@pytest.fixture(scope="module")
def planted(spark, sf001):
    """Training rows whose label is 1 exactly when the price rose (a planted rule, made up for the test)."""
    t = M.Trainer(spark, sf001)
    rows = t.split.where(F.col("price_diff_1d").isNotNull()).withColumn(
        "target_direction", (F.col("price_diff_1d") > 0).cast("int")
    )
    return rows.cache()


def test_planted_signal_is_learned(spark, planted):
    train = planted.where("split = 'train'")
    test = planted.where("split = 'test'")
    model = M.fit_model(train, M.DEFAULT_CANDIDATE)
    out = M.score(model, test)
    acc = tr.classification_metrics(out).first().accuracy
    assert acc > 0.9
    assert out.where((F.col("prediction") == 1) != (F.col("probability_up") > 0.5)).count() == 0


def test_model_roundtrip_unseen_coins_and_importance(spark, planted):
    train = planted.where("split = 'train'")
    model = M.fit_model(train, M.Candidate(1, 10, 3, 0.1))
    path = new_work_dir(spark, "test-model")
    model.save(spark, path)
    loaded = M.DirectionModel.load(spark, path)
    rows = planted.where("split = 'test'").withColumn(
        "coin_id", F.when(F.col("position") % 2 == 0, F.lit("never-seen-coin")).otherwise(F.col("coin_id"))
    ).withColumn("price_diff_7d", F.lit(None).cast("double"))
    before = M.score(model, rows).collect()
    after = M.score(loaded, rows).collect()
    assert before == after
    assert all(r.prediction in (0, 1) and 0.0 <= r.probability_up <= 1.0 for r in after)
    imp = M.feature_importance(spark, model).collect()
    assert sorted(r.feature for r in imp) == sorted(MODEL_INPUTS)
    internal = (model.trees.feature >= 0).sum()
    assert sum(r.splits for r in imp) == internal
    assert sum(r.gain_share for r in imp) == pytest.approx(1.0)
    assert sorted(r.rank for r in imp) == list(range(1, 24))


def test_grid_search_chooses_one(spark, planted):
    folded = tr.stratified_folds(planted.where("split = 'train'"))
    grid = [M.Candidate(1, 4, 2, 0.1), M.Candidate(2, 8, 2, 0.1), M.Candidate(3, 4, 3, 0.3)]
    res = M.grid_search(spark, folded, grid).collect()
    assert len(res) == 3 and sum(r.chosen for r in res) == 1
    for r in res:
        assert len(r.fold_accuracy) == 5 and all(0.0 <= a <= 1.0 for a in r.fold_accuracy)
        assert r.mean_accuracy == pytest.approx(sum(r.fold_accuracy) / 5)
    best = max(res, key=lambda r: (r.mean_accuracy, -r.candidate_id))
    assert [r for r in res if r.chosen][0].candidate_id == best.candidate_id


def test_grid_search_fits_and_scores_all_rows_of_a_fold(spark, planted):
    """Each fold's accuracy is that of a model of all other rows, whether one task or all tasks fit it."""
    folded = tr.stratified_folds(planted.where("split = 'train'")).cache()
    coins, candidate = M.training_coins(folded), M.Candidate(1, 3, 2, 0.3)
    one_task = M.grid_search(spark, folded, [candidate], coins=coins).first()
    all_tasks = M.grid_search(spark, folded, [candidate], coins=coins, task_rows=60).first()
    assert one_task == all_tasks
    model = M.fit_model(folded.where("fold <> 3"), candidate, coins)
    own = tr.classification_metrics(M.score(model, folded.where("fold = 3"))).first()
    assert own.rows > 60 and one_task.fold_accuracy[3] == pytest.approx(own.accuracy)


def coded(rng, rows, categories):
    """Random codes: a category and three binned numbers, some missing."""
    return np.column_stack([rng.integers(0, categories, rows), rng.integers(0, 32, (rows, 3))]).astype(np.int32)


def test_coins_are_indexed_over_all_training_rows(spark):
    """A coin that appears only in the test rows has the same index for the model."""
    rows = feature_rows(spark, 20).unionByName(feature_rows(spark, 3, dt.date(2026, 1, 1)).withColumn("coin_id", F.lit("0-late")))
    t = M.Trainer(spark, "", rows.withColumn("lag_price_7d", F.lit(1.0)))
    assert t.train.where("coin_id = '0-late'").count() == 0
    index = {r.coin_id: r.coin_index for r in tr.category_index(t.training).collect()}
    assert t.refit(M.Candidate(1, 2, 2, 0.1)).coins == sorted(index, key=index.get) == ["0-late", "a"]


def test_run_log_keeps_earlier_runs(spark, sf0001):
    out = new_work_dir(spark, "test-log")
    assert M.run_log_job(spark, sf0001, out).count() == 10
    assert M.run_log_job(spark, sf0001, out).count() == 20


def test_training_run_record_and_tables_agree(spark, sf0001):
    grid = [M.Candidate(7, 5, 2, 0.1), M.Candidate(8, 10, 2, 0.1)]
    out = new_work_dir(spark, "test-training")
    run = M.train_direction_model(spark, sf0001, out, grid, enforce_gate=False)
    rec = {(r.kind, r.name): r.value for r in run.record.collect()}
    assert len(rec) == 10 and run.record.select("run_id").distinct().count() == 1
    assert (int(rec[("param", "n_trees")]), int(rec[("param", "max_depth")]), float(rec[("param", "learning_rate")])) in {
        (c.n_trees, c.max_depth, c.learning_rate) for c in grid
    }
    assert rec[("info", "feature_count")] == "23" and rec[("info", "features")].split(",") == MODEL_INPUTS
    cm = {(r.actual, r.predicted): r.row_count for r in spark.read.parquet(f"{out}/confusion_matrix").collect()}
    total = sum(cm.values())
    assert float(rec[("metric", "accuracy")]) == pytest.approx((cm[(0, 0)] + cm[(1, 1)]) / total)
    p, r = float(rec[("metric", "precision")]), float(rec[("metric", "recall")])
    f1 = float(rec[("metric", "f1_score")])
    assert f1 == pytest.approx(0.0 if p + r == 0 else 2 * p * r / (p + r))
    assert all(0.0 <= float(rec[("metric", k)]) <= 1.0 for k in ("accuracy", "precision", "recall", "f1_score"))
    assert spark.read.parquet(f"{out}/feature_importance").count() == 23
    removed = spark.read.parquet(f"{out}/run_stats").first().removed_label_minus_one
    feats = M.Trainer(spark, sf0001).features
    assert removed == tr.labelled(feats).where("target_direction = -1").count()
    assert len(M.DirectionModel.load(spark, run.model_path).trees.value) in (5, 10)


def test_rows_that_fail_the_gate_are_set_aside(spark, sf001):
    out = new_work_dir(spark, "test-gated")
    run = M.train_direction_model(spark, sf001, out, [M.Candidate(7, 5, 2, 0.1)])
    assert run.record.count() == 10
    raw, fact = (spark.read.parquet(f"{out}/set_aside/{table}") for table in ("price_loads", "price_fact"))
    assert raw.count() == spark.read.parquet(f"{sf001}/price_loads.parquet").where("id IS NULL").count() > 0
    assert raw.where("failed_rules <> array('raw_id_not_null')").count() == 0
    price = "market_data__current_price__usd"
    assert fact.count() > 0 == fact.where(f"{price} >= 0 AND price_moving_avg_7d >= 0").count()
    used = run.predictions.join(fact.select(F.col("id").alias("coin_id"), "report_date"), ["coin_id", "report_date"])
    assert used.count() == 0


def test_training_stops_when_too_many_rows_fail_the_gate(spark, sf001):
    with pytest.raises(quality.QualityGateFailed):
        M.gated_features(spark, sf001, new_work_dir(spark, "test-gated"), "run", max_share=0.0)


def test_assembled_inputs(spark, sf0001):
    from tidemark.schema import NUMERIC_FEATURES

    t = M.Trainer(spark, sf0001)
    x = M.assembled_inputs(t.train)
    inputs = ["coin_index", *NUMERIC_FEATURES]
    assert x.columns == ["coin_id", "report_date", *inputs, "target_direction"]
    nulls = x.select([F.count_if(F.col(c).isNull()).alias(c) for c in inputs]).first()
    assert all(v == 0 for v in nulls)
    seen = {r.coin_id: int(r.coin_index) for r in x.select("coin_id", "coin_index").distinct().collect()}
    assert [seen[c] for c in sorted(seen)] == list(range(len(seen)))


@pytest.mark.parametrize("job", [tr.stratified_folds_job, tr.label_balance_job, tr.encode_category_job])
def test_features_are_computed_once(spark, sf0001, job):
    """What is left to do after the training rows are kept reads no stored table."""
    plan = plan_text(job(spark, sf0001))
    assert "ExistingRDD" in plan and "parquet" not in plan.lower()
