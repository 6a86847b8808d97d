"""Operational reports over the raw table, the run calendar and the registry.

All are grouped aggregates or per-coin windows over one row per coin-day;
none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import hours_between, utc_date
from tidemark.operators.dedupe import LOAD_ORDER, dedupe_latest
from tidemark.plans import fact as fact_plan
from tidemark.schema import MEASURES
from tidemark.sources import tables

PRICE = MEASURES["price"]


def coverage_gaps(staged: DataFrame) -> DataFrame:
    """Runs of missing calendar days strictly between each coin's first and last staged day."""
    w = Window.partitionBy("id").orderBy("report_date")
    nxt = staged.select("id", "report_date").withColumn("_next", F.lead("report_date").over(w))
    return nxt.where(F.datediff("_next", "report_date") > 1).select(
        "id",
        F.date_add("report_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "report_date") - 1).cast("int").alias("gap_days"),
    )


def coin_coverage(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Per coin: first and last day, days present and missing, raw rows, days with no price."""
    spans = (
        raw.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.countDistinct("report_date").alias("days_present"),
            F.count(F.lit(1)).alias("raw_rows"),
        )
    )
    null_days = staged.groupBy("id").agg(F.count_if(F.col(PRICE).isNull()).alias("null_price_days"))
    return spans.join(null_days, "id", "left").select(
        "id",
        "first_date",
        "last_date",
        "days_present",
        (F.datediff("last_date", "first_date") + 1 - F.col("days_present")).cast("bigint").alias("days_missing"),
        "raw_rows",
        F.coalesce(F.col("null_price_days"), F.lit(0)).cast("bigint").alias("null_price_days"),
    )


def reload_audit(raw: DataFrame) -> DataFrame:
    """Coin-days loaded more than once, and whether the loads disagree on price.

    The kept price (the newest load's) comes from the same aggregate, so no
    join back to the staged table is needed.
    """
    newest = F.max(F.struct(*[F.col(c) for c in LOAD_ORDER], F.col(PRICE).alias("price")))
    return (
        raw.where(F.col("id").isNotNull())
        .groupBy("id", "report_date")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.countDistinct("row_id").alias("loads"),
            F.min(PRICE).alias("min_price"),
            F.max(PRICE).alias("max_price"),
            newest.alias("_newest"),
        )
        .where(F.col("_rows") >= 2)
        .select(
            "id",
            "report_date",
            "loads",
            (F.col("_rows") - F.col("loads")).alias("exact_repeats"),
            "min_price",
            "max_price",
            F.col("_newest.price").alias("kept_price"),
            F.coalesce(F.col("min_price") < F.col("max_price"), F.lit(False)).alias("disagree"),
        )
    )


def due_runs(runs: DataFrame) -> DataFrame:
    """For each report date, the successful run due to load it (logical date = day + 1;
    the latest started one when there are several)."""
    ok = runs.where(F.col("state") == "success")
    newest = F.max(F.struct("started_at", "run_id", "ended_at"))
    return ok.groupBy(F.date_sub("logical_date", 1).alias("report_date")).agg(newest.alias("_r")).select(
        "report_date", F.col("_r.run_id").alias("due_run_id"), F.col("_r.ended_at").alias("due_ended_at")
    )


def late_arrivals(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw rows loaded after their day's due run ended (or whose day has no due run).

    The run calendar has one row per day, so the due-run table is bounded
    by the calendar; the join is left to adaptive execution, which
    broadcasts it when it is small.
    """
    rows = raw.select("row_id", "id", "report_date", "loaded_at").dropDuplicates(["row_id"])
    joined = rows.join(due_runs(runs), "report_date", "left")
    late = F.col("due_run_id").isNull() | (F.col("loaded_at") > F.col("due_ended_at"))
    return joined.where(late).select(
        "row_id",
        "id",
        "report_date",
        "loaded_at",
        "due_run_id",
        hours_between("due_ended_at", "loaded_at").alias("delay_hours"),
    )


def registry_drift(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Loaded ids missing from the registry, and tracked coins never loaded."""
    loaded = raw.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("coin_id")).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    unregistered = loaded.join(registry.select("coin_id"), "coin_id", "left_anti").select(
        F.lit("unregistered").alias("kind"), "coin_id", "raw_rows"
    )
    never = (
        registry.where(F.col("tracked"))
        .select("coin_id")
        .join(loaded.select("coin_id"), "coin_id", "left_anti")
        .select(F.lit("never_loaded").alias("kind"), "coin_id", F.lit(0).cast("bigint").alias("raw_rows"))
    )
    return unregistered.unionByName(never)


def load_summary(raw: DataFrame) -> DataFrame:
    """Per load: rows, distinct rows, coins, report-date span and load-time span."""
    return raw.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("row_id").alias("distinct_rows"),
        F.countDistinct("id").alias("coins"),
        F.min("report_date").alias("min_report_date"),
        F.max("report_date").alias("max_report_date"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def normalize_symbol(c: str) -> F.Column:
    """Trim Unicode white space at both ends and lower-case."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def symbol_collisions(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Normalised ticker symbols held by two or more coin ids."""
    pairs = (
        raw.where(F.col("id").isNotNull() & F.col("symbol").isNotNull())
        .select(F.col("id").alias("coin_id"), normalize_symbol("symbol").alias("symbol"))
        .unionByName(registry.select("coin_id", normalize_symbol("symbol").alias("symbol")))
        .distinct()
    )
    return (
        pairs.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("coins"), F.array_sort(F.collect_list("coin_id")).alias("coin_ids"))
        .where(F.col("coins") >= 2)
    )


def run_targets(runs: DataFrame) -> DataFrame:
    """Each run's target report date: its logical date minus one day
    (the UTC date it started on, had it no logical date)."""
    target = F.coalesce(F.date_sub("logical_date", 1), utc_date("started_at"))
    return runs.select("run_id", "logical_date", target.alias("target_date"), "attempt", "state")


# Jobs over a data folder -------------------------------------------------------------------------


def coverage_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_gaps(fact_plan.staged_prices(spark, data_dir, ["id", "report_date"]))


def coin_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.price_loads(spark, data_dir)
    return coin_coverage(raw, dedupe_latest(raw, ["id", "report_date", PRICE]))


def reload_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reload_audit(tables.price_loads(spark, data_dir))


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(tables.price_loads(spark, data_dir), tables.daily_runs(spark, data_dir))


def registry_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_drift(tables.price_loads(spark, data_dir), tables.coin_registry(spark, data_dir))


def load_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_summary(tables.price_loads(spark, data_dir))


def symbol_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_collisions(tables.price_loads(spark, data_dir), tables.coin_registry(spark, data_dir))


def run_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_targets(tables.daily_runs(spark, data_dir))
