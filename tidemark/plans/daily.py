"""The whole daily job: ingest, fact, checks, features, training - in that order.

Every step writes to the tables under one work folder: the raw table, the
stored fact, the quality report and, when the gate lets it, the model and
its run record. A failing ``error`` rule stops the run before training;
failing ``warn`` rules do not. The result is one row per step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import upsert as up
from tidemark.operators.dedupe import dedupe_latest
from tidemark.plans import fact as fact_plan
from tidemark.plans import features as feature_plan
from tidemark.plans import ingest, model, quality
from tidemark.plans import training as tr
from tidemark.schema import FACT_KEY
from tidemark.session import new_work_dir
from tidemark.sources import raw as rawio
from tidemark.sources import tables

STEP_SCHEMA = "step string, status string, rows bigint, detail string"


def daily_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    logical_date: dt.date | str = ingest.DEFAULT_LOGICAL_DATE,
    candidates: list[model.Candidate] | None = None,
) -> DataFrame:
    """Run one day against the tables in ``work_dir`` (seeded from ``data_dir`` on first use)."""
    logical = dt.date.fromisoformat(str(logical_date))
    target = logical - dt.timedelta(days=1)
    raw_path, fact_path = f"{work_dir}/price_loads", f"{work_dir}/price_fact"
    steps = []

    raw = rawio.read_raw(spark, raw_path)
    if raw is None:
        rawio.copy_raw(tables.price_loads(spark, data_dir), raw_path)
        raw = rawio.read_raw(spark, raw_path)
    batch = ingest.daily_ingest(
        spark, tables.coin_registry(spark, data_dir), tables.api_responses(spark, data_dir), raw_path, logical
    )
    n_loaded = batch.count()
    steps.append(("ingest", "ok" if n_loaded else "empty", n_loaded, f"target {target}"))

    raw = rawio.read_raw(spark, raw_path)
    staged = dedupe_latest(raw)
    if fact_plan.read_fact(spark, fact_path) is None:
        up.overwrite(fact_plan.backfill(staged), fact_path)
        steps.append(("fact_seed", "ok", fact_plan.read_fact_or_empty(spark, fact_path).count(), "day-by-day backfill"))
    up.upsert(spark, fact_plan.incremental(staged, target), fact_path, FACT_KEY)
    n_fact = fact_plan.read_fact_or_empty(spark, fact_path, target, target).count()
    steps.append(("fact", "ok", n_fact, f"upserted {target}"))

    rules = quality.load_rules(tables.quality_rules(spark, data_dir))
    as_of = dt.datetime.combine(logical + dt.timedelta(days=1), dt.time(8, 30))
    report = quality.evaluate(
        {quality.RAW_TABLE: raw, quality.FACT_TABLE: fact_plan.read_fact_or_empty(spark, fact_path)}, rules, as_of
    ).checkpoint()
    report.write.mode("append").parquet(f"{work_dir}/quality_reports")
    failed = [r.rule_name for r in report.where(F.col("status") == "error").collect()]
    warned = [r.rule_name for r in report.where(F.col("status") == "warn").collect()]
    steps.append(("checks", "failed" if failed else "ok", len(failed) + len(warned),
                  "errors: " + ",".join(failed) + "; warnings: " + ",".join(warned)))

    feats = feature_plan.feature_table(fact_plan.read_fact_or_empty(spark, fact_path))
    n_train = tr.training_set(feats).count()
    steps.append(("features", "ok", n_train, "training rows"))

    if failed:
        steps.append(("train", "blocked", 0, "quality gate failed"))
    else:
        run = model.train_direction_model(
            spark, data_dir, f"{work_dir}/training", candidates, enforce_gate=False, features=feats
        )
        steps.append(("train", "ok", run.predictions.count(), f"run {run.run_id}"))
    return spark.createDataFrame(steps, STEP_SCHEMA)


def daily_run_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, logical_date: dt.date | str = ingest.DEFAULT_LOGICAL_DATE
) -> DataFrame:
    """The daily job for one logical date against the tables in ``work_dir`` (a fresh folder by default)."""
    return daily_run(spark, data_dir, work_dir or new_work_dir(spark, "daily"), logical_date)
