"""The next-day direction model: gradient-boosted trees over the feature table.

Inputs are the coin (a category, indexed in ascending text order over all
training rows; an unseen coin gets the one extra index) and the 22 numeric
features, which may be NULL.

Every fit uses all of its rows. A single fit of more than ``ALONE_ROWS`` rows is
made by all Spark tasks together, which gives the same trees as one task. In the
grid search every (fold, depth, learning rate) is a fit, enough to keep the tasks
busy with one fit each, up to the ``TASK_ROWS`` rows that a task can hold. The
fitted trees then score every row of their fold where it lies. Boosting is
sequential and deterministic, so the first k trees of a fit are the k-tree
model: candidates that differ only in their number of trees share one fit per
fold. Bins are cut by the rows of the fit alone.
"""

from __future__ import annotations

import functools
import itertools
import json
import pickle
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.boosting import CodedRows, Trees, binned, fit_packed, fit_rows, packed, quantile_edges, staged_accuracy
from tidemark.operators.dedupe import dedupe_latest
from tidemark.plans import fact as fact_plan
from tidemark.plans import features as feature_plan
from tidemark.plans import quality
from tidemark.plans import training as tr
from tidemark.schema import LABEL, MODEL_INPUTS, NUMERIC_FEATURES
from tidemark.session import new_work_dir
from tidemark.sources import tables

#: Rows up to which one task makes a single fit faster than all tasks together.
ALONE_ROWS = 2_000_000
#: Rows that one task of the grid search holds, at about 120 bytes each.
TASK_ROWS = 4_000_000
RUN_NAME = "price_changes_direction"
#: Largest share of a table's rows that may be set aside before training.
MAX_SHARE = 0.1


@dataclass(frozen=True)
class Candidate:
    candidate_id: int
    n_trees: int
    max_depth: int
    learning_rate: float


DEFAULT_CANDIDATE = Candidate(0, 100, 5, 0.1)


def load_candidates(grid: DataFrame) -> list[Candidate]:
    """The search candidates (a small declared table)."""
    return [
        Candidate(r.candidate_id, r.n_trees, r.max_depth, float(r.learning_rate))
        for r in grid.orderBy("candidate_id").collect()
    ]


@dataclass
class DirectionModel:
    """Fitted trees with what turns a feature row into their inputs."""

    coins: list[str]
    edges: list[np.ndarray]
    trees: Trees

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder as two small tables."""
        t = self.trees
        about = json.dumps({"coins": self.coins, "edges": [e.tolist() for e in self.edges], "base": t.base})
        spark.createDataFrame([(about,)], "about string").write.parquet(f"{path}/inputs")
        rows = [
            (i, feature.tolist(), bytearray(right.tobytes()), gain.tolist(), value.tolist())
            for i, (feature, right, gain, value) in enumerate(zip(t.feature, t.right, t.gain, t.value))
        ]
        spark.createDataFrame(rows, "tree int, feature array<int>, right binary, gain array<double>, value array<double>").write.parquet(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DirectionModel:
        about = json.loads(spark.read.parquet(f"{path}/inputs").first()[0])
        rows = spark.read.parquet(f"{path}/trees").orderBy("tree").collect()
        feature, gain, value = (np.array([r[c] for r in rows], dtype=kind) for c, kind in (("feature", np.int16), ("gain", float), ("value", float)))
        right = np.stack([np.frombuffer(r.right, dtype=np.uint8).reshape(feature.shape[1], -1) for r in rows])
        return cls(about["coins"], [np.array(e) for e in about["edges"]], Trees(about["base"], feature, right, gain, value))


def training_coins(train_rows: DataFrame) -> list[str]:
    """Coins in the order of their category index."""
    return [r.coin_id for r in tr.category_index(train_rows).orderBy("coin_index").collect()]


def _codes(rows: pd.DataFrame, coins: dict[str, int], edges: Sequence[np.ndarray]) -> np.ndarray:
    """Codes of feature rows; a coin outside ``coins`` gets the one extra category."""
    coin = rows["coin_id"].map(coins).fillna(len(coins)).to_numpy(dtype=np.int32)
    return binned(coin, rows[NUMERIC_FEATURES].to_numpy(dtype=np.float64), edges)


def coded_rows(rows: DataFrame, coins: Sequence[str], edges: Sequence[np.ndarray]) -> DataFrame:
    """Labelled rows as the fits take them: ``codes`` and ``label``."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = {coin: i for i, coin in enumerate(coins)}
        for batch in batches:
            yield pd.DataFrame({"codes": list(_codes(batch, index, edges)), "label": batch[LABEL].astype("float64")})

    return rows.select("coin_id", *NUMERIC_FEATURES, LABEL).mapInPandas(encode, "codes array<int>, label double")


def at_once[T, R](job: Callable[[T], R], items: Sequence[T]) -> list[R]:
    """Results of a Spark job for each item; the jobs share the cluster's free tasks."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        return list(pool.map(job, items))


def fit_model(train_rows: DataFrame, c: Candidate = DEFAULT_CANDIDATE, coins: list[str] | None = None, task_rows: int = ALONE_ROWS) -> DirectionModel:
    """Boosted trees fitted on all ``train_rows``; ``coins`` defaults to the coins of these rows."""
    coins = training_coins(train_rows) if coins is None else coins
    edges = quantile_edges(train_rows, NUMERIC_FEATURES)
    blocks = packed(coded_rows(train_rows, coins, edges)).checkpoint()
    settings = (len(coins) + 1, c.n_trees, c.max_depth, c.learning_rate)
    if (blocks.agg(F.sum(F.length("label"))).first()[0] or 0) > task_rows:
        return DirectionModel(coins, edges, fit_packed(blocks, *settings))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"trees": [pickle.dumps(fit_rows(_gathered(batches), *settings))]})

    return DirectionModel(coins, edges, pickle.loads(blocks.repartition(1).mapInPandas(fit, "trees binary").first()[0]))


def _gathered(batches: Iterator[pd.DataFrame]) -> CodedRows:
    """All rows of a task's blocks."""
    blocks = pd.concat([pd.DataFrame({"category": [], "numbers": [], "label": []}), *batches])
    return CodedRows.unpack(blocks) if len(blocks) else CodedRows.of(np.zeros((0, len(MODEL_INPUTS)), dtype=np.int32), np.zeros(0))


def score(model: DirectionModel, rows: DataFrame, keep: Sequence[str] = ("coin_id", "report_date", LABEL)) -> DataFrame:
    """Rows with ``prediction`` (1 exactly when probability_up > 0.5) and ``probability_up``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        m = shared.value
        coins = {coin: i for i, coin in enumerate(m.coins)}
        for batch in batches:
            yield pd.Series(m.trees.probability(_codes(batch, coins, m.edges)))

    out = rows.withColumn("probability_up", probability(F.struct("coin_id", *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES])))
    return out.select(*[c for c in keep if c in rows.columns], (F.col("probability_up") > 0.5).cast("int").alias("prediction"), "probability_up")


def assembled_inputs(train_rows: DataFrame, rows: DataFrame | None = None, all_rows: DataFrame | None = None) -> DataFrame:
    """The 23 inputs as numbers: the coin's category index (``coin_index``, from
    ``all_rows`` or else ``train_rows``) and the 22 numerics with NULLs filled by
    the medians of ``train_rows``."""
    index = tr.category_index(train_rows if all_rows is None else all_rows)
    medians = train_rows.agg(*[F.percentile_approx(c, 0.5, 10000).alias(c) for c in NUMERIC_FEATURES]).first()
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c] or 0.0))).alias(c) for c in NUMERIC_FEATURES]
    unseen = F.lit(index.count())
    out = (train_rows if rows is None else rows).join(index, "coin_id", "left")
    return out.select("coin_id", "report_date", F.coalesce("coin_index", unseen).cast("double").alias("coin_index"), *filled, F.col(LABEL))


def _fits_by_task(rest: Sequence[DataFrame], tasks: Sequence[tuple], categories: int) -> list[Trees]:
    """One Spark task for each (fold, depth, rate, tree counts); ``rest`` has the blocks of rows that each fold is fitted on."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is not None:
            number = int(first["task"].iloc[0])
            _, depth, rate, counts = tasks[number]
            trees = fit_rows(_gathered(itertools.chain([first], batches)), categories, counts[-1], depth, rate)
            yield pd.DataFrame({"task": [number], "trees": [pickle.dumps(trees)]})

    users = [F.explode(F.array(*[F.lit(i) for i, task in enumerate(tasks) if task[0] == fold])) for fold in range(len(rest))]
    sent = functools.reduce(DataFrame.unionByName, [blocks.withColumn("task", each) for blocks, each in zip(rest, users)])
    fitted = sent.repartitionById(len(tasks), F.col("task")).mapInPandas(fit, "task int, trees binary").collect()
    found = {r.task: pickle.loads(r.trees) for r in fitted}
    nothing = _gathered(iter(()))
    return [found[i] if i in found else fit_rows(nothing, categories, counts[-1], depth, rate) for i, (_, depth, rate, counts) in enumerate(tasks)]


def grid_search(
    spark: SparkSession, folded: DataFrame, candidates: Sequence[Candidate], n_folds: int = tr.N_FOLDS,
    coins: list[str] | None = None, task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Mean ``n_folds``-fold accuracy of every candidate; rank 1 is chosen.

    ``folded`` holds the training rows with a ``fold`` column.
    """
    folded = folded.select("coin_id", *NUMERIC_FEATURES, LABEL, "fold").checkpoint()
    coins = training_coins(folded) if coins is None else coins
    index = {coin: i for i, coin in enumerate(coins)}
    settings: dict[tuple[int, float], set[int]] = {}
    for c in candidates:
        settings.setdefault((c.max_depth, c.learning_rate), set()).add(c.n_trees)
    edges = at_once(lambda f: quantile_edges(folded.where(F.col("fold") != f), NUMERIC_FEATURES), range(n_folds))
    tasks = [(f, depth, rate, sorted(counts)) for (depth, rate), counts in sorted(settings.items(), reverse=True) for f in range(n_folds)]
    rest = [packed(coded_rows(folded.where(F.col("fold") != f), coins, edges[f])) for f in range(n_folds)]
    if folded.count() > task_rows:
        rest = [blocks.checkpoint() for blocks in rest]
        fitted = [fit_packed(rest[f], len(coins) + 1, counts[-1], depth, rate) for f, depth, rate, counts in tasks]
    else:
        fitted = _fits_by_task(rest, tasks, len(coins) + 1)
    scorers = spark.sparkContext.broadcast([(*task[:3], zlib.compress(pickle.dumps(trees), 1)) for task, trees in zip(tasks, fitted)])

    def count_hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for f, own in batch.groupby("fold"):
                codes, label = _codes(own, index, edges[f]), own[LABEL].to_numpy(dtype=np.float64)
                for fold, depth, rate, trees in scorers.value:
                    if fold == f:
                        found = staged_accuracy(pickle.loads(zlib.decompress(trees)), codes, label, sorted(settings[depth, rate]))
                        yield pd.DataFrame({
                            "fold": f, "max_depth": depth, "learning_rate": rate, "n_trees": list(found),
                            "hits": [round(share * len(own)) for share in found.values()], "scored": len(own),
                        })

    spread = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    scores = (
        folded.repartition(spread)
        .mapInPandas(count_hits, "fold int, max_depth int, learning_rate double, n_trees int, hits long, scored long")
        .groupBy("n_trees", "max_depth", "learning_rate", "fold").agg((F.sum("hits") / F.sum("scored")).alias("accuracy")).collect()
    )
    by_fold = {(r.n_trees, r.max_depth, r.learning_rate, r.fold): r.accuracy for r in scores}
    rows = []
    for c in candidates:
        each = [by_fold.get((c.n_trees, c.max_depth, c.learning_rate, f), 0.0) for f in range(n_folds)]
        rows.append((c.candidate_id, c.n_trees, c.max_depth, c.learning_rate, each, sum(each) / n_folds))
    table = spark.createDataFrame(
        rows,
        "candidate_id int, n_trees int, max_depth int, learning_rate double, "
        "fold_accuracy array<double>, mean_accuracy double",
    )
    rank = F.row_number().over(Window.orderBy(F.desc("mean_accuracy"), F.asc("candidate_id"))).cast("int")
    return table.withColumn("rank", rank).withColumn("chosen", F.col("rank") == 1)


def chosen_candidate(results: DataFrame) -> Candidate:
    r = results.where(F.col("chosen")).first()
    return Candidate(r.candidate_id, r.n_trees, r.max_depth, r.learning_rate)


def feature_importance(spark: SparkSession, model: DirectionModel) -> DataFrame:
    """Split counts and shares of the total split gain of the 23 inputs."""
    t = model.trees
    splits = np.bincount(t.feature[t.feature >= 0], minlength=len(MODEL_INPUTS))
    gains = np.bincount(t.feature[t.feature >= 0], t.gain[t.feature >= 0], len(MODEL_INPUTS))
    shares = gains / gains.sum() if gains.sum() > 0 else gains
    order = sorted(range(len(MODEL_INPUTS)), key=lambda i: (-splits[i], MODEL_INPUTS[i]))
    rows = [(MODEL_INPUTS[i], int(splits[i]), float(shares[i]), rank) for rank, i in enumerate(order, 1)]
    return spark.createDataFrame(rows, "feature string, splits bigint, gain_share double, rank int")


def run_record(run_id: str, chosen: Candidate, metrics_row) -> list[tuple[str, str, str, str]]:
    """The ten rows that describe one training run."""
    return [
        (run_id, "param", "n_trees", str(chosen.n_trees)),
        (run_id, "param", "max_depth", str(chosen.max_depth)),
        (run_id, "param", "learning_rate", repr(float(chosen.learning_rate))),
        (run_id, "metric", "accuracy", repr(float(metrics_row["accuracy"]))),
        (run_id, "metric", "precision", repr(float(metrics_row["precision"]))),
        (run_id, "metric", "recall", repr(float(metrics_row["recall"]))),
        (run_id, "metric", "f1_score", repr(float(metrics_row["f1"]))),
        (run_id, "info", "run_name", RUN_NAME),
        (run_id, "info", "features", ",".join(MODEL_INPUTS)),
        (run_id, "info", "feature_count", str(len(MODEL_INPUTS))),
    ]


RUN_LOG_SCHEMA = "run_id string, kind string, name string, value string"


@dataclass
class TrainingRun:
    run_id: str
    search: DataFrame
    chosen: Candidate
    model: DirectionModel
    model_path: str
    predictions: DataFrame
    record: DataFrame


class Trainer:
    """The training steps over one data folder, each step computed once."""

    def __init__(self, spark: SparkSession, data_dir: str, features: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.features = features if features is not None else feature_plan.feature_table_job(spark, data_dir)
        self.labelled = tr.labelled(self.features).checkpoint()
        self.training = tr.training_set(self.labelled)
        self.coins = training_coins(self.training)
        self.split = tr.chronological_split(self.training).checkpoint()
        self.train = self.split.where(F.col("split") == "train")
        self.test = self.split.where(F.col("split") == "test")

    def search(self, candidates: Sequence[Candidate] | None = None) -> DataFrame:
        if candidates is None:
            candidates = load_candidates(tables.search_grid(self.spark, self.data_dir))
        return grid_search(self.spark, tr.stratified_folds(self.train), candidates, coins=self.coins)

    def refit(self, chosen: Candidate) -> DirectionModel:
        return fit_model(self.train, chosen, self.coins)

    def searched_model(self) -> DirectionModel:
        """The refit of the candidate that the search chooses."""
        return self.refit(chosen_candidate(self.search()))

    def predict_test(self, model: DirectionModel) -> DataFrame:
        return score(model, self.test)


def gated_features(spark: SparkSession, data_dir: str, out_dir: str, run_id: str, max_share: float = MAX_SHARE) -> DataFrame:
    """The feature table that the quality gate lets the model train on.

    If the gate fails, the rows that fail an ``error`` rule are written to
    ``set_aside`` below ``out_dir``: first those of the raw table, then those of
    the fact built from what is left of it. Averages stay as the fact has them.
    Stops with ``QualityGateFailed`` when the gate fails on what is left, or
    when more than ``max_share`` of either table was set aside.
    """
    if quality.quality_gate_job(spark, data_dir).where(F.col("status") == "error").isEmpty():
        return feature_plan.feature_table_job(spark, data_dir)
    rules = quality.load_rules(tables.quality_rules(spark, data_dir))
    left: dict[str, DataFrame] = {}

    def set_aside(table: str, rows: DataFrame) -> DataFrame:
        checked = quality.with_failed_rules(rows, [r for r in rules if r.table == table]).checkpoint()
        bad = F.size("failed_rules") > 0
        checked.where(bad).select(F.lit(run_id).alias("run_id"), *rows.columns, "failed_rules").write.mode("append").parquet(f"{out_dir}/set_aside/{table}")
        total, failed = checked.agg(F.count("*"), F.count_if(bad)).first()
        if failed > max_share * total:
            raise quality.QualityGateFailed(f"quality gate failed: {failed} of {total} rows of {table} fail an error rule")
        left[table] = checked.where(~bad).drop("failed_rules")
        return left[table]

    raw = set_aside(quality.RAW_TABLE, tables.price_loads(spark, data_dir))
    fact = set_aside(quality.FACT_TABLE, fact_plan.backfill(dedupe_latest(raw, fact_plan.FACT_INPUT), keep_day=True))
    quality.require_gate(quality.evaluate(left, rules))
    return feature_plan.feature_table(fact)


def train_direction_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    candidates: Sequence[Candidate] | None = None,
    enforce_gate: bool = True,
    features: DataFrame | None = None,
) -> TrainingRun:
    """The training job: gate, training rows, split, folds, search, refit, test
    metrics, confusion matrix, importance, run record and saved model.

    With ``enforce_gate`` the features are those of ``gated_features``, which
    sets bad rows aside and stops with ``QualityGateFailed`` before a model or
    run record is saved if that doesn't mend the tables. Given ``features`` are
    taken as they are. Tables below ``out_dir`` keep the rows of earlier runs;
    each run saves its model in a folder of its own.
    """
    out_dir, run_id = out_dir.rstrip("/"), uuid.uuid4().hex
    if enforce_gate and features is None:
        features = gated_features(spark, data_dir, out_dir, run_id)
    t = Trainer(spark, data_dir, features)
    removed = tr.removed_unchanged(t.labelled).first()[0]
    search = t.search(candidates)
    chosen = chosen_candidate(search)
    model = t.refit(chosen)
    model_path = f"{out_dir}/models/{run_id}"
    model.save(spark, model_path)
    predictions = t.predict_test(model).checkpoint()
    metrics = tr.classification_metrics(predictions).first()
    stamp = F.lit(run_id).alias("run_id")
    tr.confusion_matrix(predictions).select(stamp, "*").write.mode("append").parquet(f"{out_dir}/confusion_matrix")
    feature_importance(spark, model).select(stamp, "*").write.mode("append").parquet(f"{out_dir}/feature_importance")
    stats = spark.createDataFrame([(run_id, int(removed))], "run_id string, removed_label_minus_one bigint")
    stats.write.mode("append").parquet(f"{out_dir}/run_stats")
    record = spark.createDataFrame(run_record(run_id, chosen, metrics), RUN_LOG_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{out_dir}/run_log")
    written = spark.read.parquet(f"{out_dir}/run_log").where(F.col("run_id") == run_id)
    return TrainingRun(run_id, search, chosen, model, model_path, predictions, written)


# Jobs over a data folder -------------------------------------------------------------------------


def train_boosted_trees_job(spark: SparkSession, data_dir: str, candidate: Candidate = DEFAULT_CANDIDATE) -> DataFrame:
    """Fit on the train rows with one parameter set; predict the test rows."""
    t = Trainer(spark, data_dir)
    return t.predict_test(t.refit(candidate))


def grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every search candidate by five-fold accuracy, choose the best, refit and save it."""
    t = Trainer(spark, data_dir)
    search = t.search()
    t.refit(chosen_candidate(search)).save(spark, new_work_dir(spark, "model"))
    return search


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows as model inputs (coin index, medians filled in)."""
    t = Trainer(spark, data_dir)
    return assembled_inputs(t.train, all_rows=t.training)


def predict_direction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of the chosen, refitted model."""
    t = Trainer(spark, data_dir)
    return t.predict_test(t.searched_model())


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs of the chosen model ranked by split count."""
    return feature_importance(spark, Trainer(spark, data_dir).searched_model())


def model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the chosen model, load it back and compare test predictions."""
    t = Trainer(spark, data_dir)
    model, path = t.searched_model(), new_work_dir(spark, "model")
    model.save(spark, path)

    def named(m: DirectionModel, when: str) -> DataFrame:
        return score(m, t.test).select(
            "coin_id", "report_date", F.col("prediction").alias(f"prediction_{when}"), F.col("probability_up").alias(f"probability_{when}")
        )

    return named(model, "before").join(named(DirectionModel.load(spark, path), "after"), ["coin_id", "report_date"]).select(
        "coin_id", "report_date", "prediction_before", "prediction_after", "probability_before", "probability_after"
    )


def run_log_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record one training run below ``out_dir`` and return the whole log (the quality gate is not applied here)."""
    out = out_dir or new_work_dir(spark, "training")
    train_direction_model(spark, data_dir, out, enforce_gate=False)
    return spark.read.parquet(f"{out}/run_log")


def direction_model_training_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The gated training job: rows that fail the gate are set aside; stops with an error when it still fails."""
    return train_direction_model(spark, data_dir, out_dir or new_work_dir(spark, "training"), enforce_gate=True).record


def model_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each coin's newest feature row with a saved model of the chosen parameters."""
    t, path = Trainer(spark, data_dir), new_work_dir(spark, "model")
    t.searched_model().save(spark, path)
    return score(DirectionModel.load(spark, path), feature_plan.latest_features(t.features), keep=("coin_id", "report_date"))
