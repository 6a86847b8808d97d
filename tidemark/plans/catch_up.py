"""Catch up on all scheduled days against one lasting store.

The store holds the raw rows, the quarantine and the price fact. Every call
loads the responses it has not stored yet, however late they landed, and brings
the fact in line with the raw rows. Nothing but these tables is remembered: what
to load and what to renew is found by comparing them, so a call after a stop
simply finishes the work, and a call with nothing new writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import upsert as up
from tidemark.operators.dedupe import latest_per_key
from tidemark.operators.windows import capped_moving_average
from tidemark.plans import fact, ingest
from tidemark.schema import FACT_COLUMNS, FACT_KEY
from tidemark.session import new_work_dir
from tidemark.sources import tables

STORED_SCHEMA = T.StructType([*fact.FACT_SCHEMA.fields, T.StructField("request_id", T.LongType())])


def renew_fact(spark: SparkSession, raw: DataFrame, fact_path: str) -> None:
    """Upsert the fact rows that the raw rows give and the stored fact lacks or holds otherwise.

    A late row changes its coin's averages for seven more days; comparing whole
    rows finds those too, and also rows that a stopped write left behind.
    """
    columns = [*FACT_COLUMNS, "request_id"]
    staged = latest_per_key(
        raw.where(F.col("id").isNotNull()), FACT_KEY, ["loaded_at", "request_id"], [*fact.FACT_INPUT, "loaded_at", "request_id"]
    )
    current = capped_moving_average(staged, fact.AVERAGES).select(*columns)
    stored = up.conform(spark, fact.read_fact(spark, fact_path), STORED_SCHEMA)
    stored = stored.select(*FACT_KEY, F.struct(*columns).alias("_stored"))
    stale = current.join(stored, FACT_KEY, "left").where(~F.col("_stored").eqNullSafe(F.struct(*[current[c] for c in columns])))
    up.upsert(spark, stale.drop("_stored"), fact_path, FACT_KEY)


def catch_up(spark: SparkSession, registry: DataFrame, responses: DataFrame, store: str) -> DataFrame:
    """Load the tracked coins' responses into the store, renew its fact and return the fact."""
    tracked = responses.join(ingest.tracked_coins(registry), "coin", "left_semi")
    raw = ingest.ingest_all(spark, tracked, f"{store}/price_loads")
    if raw is not None:
        renew_fact(spark, raw, f"{store}/price_fact")
    return up.conform(spark, fact.read_fact(spark, f"{store}/price_fact"), STORED_SCHEMA)


def catch_up_runs_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Catch up against the store in the folder ``store`` (a fresh one by default)."""
    return catch_up(spark, tables.coin_registry(spark, data_dir), tables.api_responses(spark, data_dir), store or new_work_dir(spark, "catch-up"))
