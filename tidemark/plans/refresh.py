"""Keeping a stored feature table up to date after new loads.

A feature row depends on its coin's seven rows before it and, for the label,
on the next one. So a new or revised price reaches the row before its own, its
own, and the seven after it, counted in rows. Only these are computed again,
from the rows around them, and upserted.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import upsert as up
from tidemark.operators.dedupe import dedupe_latest
from tidemark.operators.windows import FRAME_ROWS
from tidemark.plans import fact, features
from tidemark.schema import FACT_KEY, MEASURES
from tidemark.session import new_work_dir
from tidemark.sources import tables

FEATURE_KEY = ["coin_id", "report_date"]
DEFAULT_SINCE = "2025-10-01"


def refreshed_features(raw: DataFrame, since: dt.datetime | str) -> DataFrame:
    """Feature rows that the raw rows loaded at or after ``since`` (UTC) reach, with their present values."""
    clock = F.lit(str(since)).cast("timestamp")
    before = dedupe_latest(raw.where(F.col("loaded_at") < clock), [*FACT_KEY, *MEASURES.values()])
    before = before.select(*FACT_KEY, F.struct(*MEASURES.values()).alias("_before"))
    same = functools.reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_before.{c}")) for c in MEASURES.values()])
    marked = dedupe_latest(raw, fact.FACT_INPUT).join(before, FACT_KEY, "left").withColumn("_touched", F.col("_before").isNull() | ~same)
    series = Window.partitionBy("id").orderBy("report_date")
    around = marked.select(
        *fact.FACT_INPUT,
        F.max("_touched").over(series.rowsBetween(-FRAME_ROWS, 1)).alias("_reached"),
        F.max("_touched").over(series.rowsBetween(-FRAME_ROWS - 1, FRAME_ROWS + 1)).alias("_needed"),
    ).where("_needed").checkpoint()
    reached = around.where("_reached").select(F.col("id").alias("coin_id"), "report_date")
    return features.feature_table(fact.backfill(around, keep_day=True)).join(reached, FEATURE_KEY, "left_semi")


def refresh(spark: SparkSession, raw: DataFrame, since: dt.datetime | str, path: str) -> DataFrame:
    """Bring the feature table at ``path`` up to date with the rows loaded at or after ``since``; returns the rows it replaced or added."""
    rows = refreshed_features(raw, since).checkpoint()
    up.upsert(spark, rows, path, FEATURE_KEY)
    return rows


def feature_refresh_job(spark: SparkSession, data_dir: str, since: dt.datetime | str = DEFAULT_SINCE, path: str | None = None) -> DataFrame:
    """Refresh the feature table at ``path``; without one, a table of all rows loaded before ``since`` is stored first."""
    raw = tables.price_loads(spark, data_dir)
    if path is None:
        path = new_work_dir(spark, "features")
        earlier = dedupe_latest(raw.where(F.col("loaded_at") < F.lit(str(since)).cast("timestamp")), fact.FACT_INPUT)
        up.overwrite(features.feature_table(fact.backfill(earlier, keep_day=True)), path, FEATURE_KEY)
    return refresh(spark, raw, since, path)
