"""The quality gate as each successful daily run met it.

Counts of failing rows add up over time, so nothing is counted again for each
run. Every row is counted at the first run that sees it, and running sums over
the runs give what each of them met. A key that must be unique fails from the
run that sees its second row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans import fact as fact_plan
from tidemark.plans.quality import FACT_TABLE, RAW_TABLE, ROW_KINDS, Rule, failing, freshness_failure, load_rules, stacked
from tidemark.schema import FACT_COLUMNS, FACT_KEY
from tidemark.sources import tables

SEEN = "_seen"


def first_seen(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Adds the end of the first run that sees a row; rows that no run sees are left out.

    Each calendar day lists the runs that end on it and the first one after it,
    so a row is compared with those of the day it was loaded on only.
    """
    ends = runs.groupBy(F.to_date("cutoff").alias("_day")).agg(F.sort_array(F.collect_set("cutoff")).alias("_ends"))
    in_order = Window.orderBy("_day")
    since = F.coalesce(F.date_add(F.lag("_day").over(in_order), 1), "_day")
    following = F.array_append("_ends", F.lead(F.col("_ends")[0]).over(in_order))
    days = ends.select(following.alias("_ends"), since.alias("_since"), "_day").select("_ends", F.explode(F.sequence("_since", "_day")).alias("_day"))
    first = runs.agg(F.min(F.to_date("cutoff"))).first()[0]
    loaded = raw.withColumn("_day", F.greatest(F.to_date("loaded_at"), F.lit(first).cast("date")))
    seen = F.array_min(F.filter("_ends", lambda end: end >= F.col("loaded_at")))
    return loaded.join(days, "_day").withColumn(SEEN, seen).drop("_day", "_ends").where(F.col(SEEN).isNotNull())


def _second_rows(rows: DataFrame, rule: Rule) -> DataFrame:
    """Per moment: how many keys of a uniqueness rule get their second row then."""
    so_far = F.sum("count").over(Window.partitionBy(*rule.columns).orderBy(SEEN))
    counts = rows.groupBy(*rule.columns, SEEN).count().withColumn("_so_far", so_far)
    return counts.where((F.col("_so_far") > 1) & (F.col("_so_far") - F.col("count") < 2)).groupBy(SEEN)


def fact_columns(rules: list[Rule]) -> list[str]:
    """The key of the fact and every column that a rule names, also within its expression."""
    named = " ".join(f"{r.column} {r.argument}" for r in rules if r.table == FACT_TABLE).lower()
    return [c for c in FACT_COLUMNS if c in FACT_KEY or c in named]


def replay(rows: DataFrame, rules: list[Rule], runs: DataFrame, moment: str) -> DataFrame:
    """run_id, rule_name and failures of every run over the rows whose ``_seen`` is not after its ``moment``."""
    names = {r: f"_f{i}" for i, r in enumerate(rules)}
    counts = [F.count_if(failing(r)).alias(names[r]) for r in rules if r.kind in ROW_KINDS]
    moments = runs.select(F.col(moment).alias(SEEN)).distinct()
    moments = moments.join(rows.groupBy(SEEN).agg(F.max("report_date").alias("_latest"), *counts), SEEN, "left")
    for r in rules:
        if r.kind == "unique":
            moments = moments.join(_second_rows(rows, r).agg(F.count("*").alias(names[r])), SEEN, "left")
    until = Window.orderBy(SEEN)
    added = [F.coalesce(F.sum(names[r]).over(until), F.lit(0)).alias(names[r]) for r in rules if r.kind != "freshness"]
    met = runs.join(moments.select(F.col(SEEN).alias(moment), F.max("_latest").over(until).alias("_latest"), *added), moment)

    def failures(rule: Rule) -> Column:
        if rule.kind != "freshness":
            return F.col(names[rule])
        stale = freshness_failure(F.col("_latest"), F.col("cutoff"), rule.argument)
        return F.when(F.col("_latest").isNull(), 0).otherwise(stale)

    return met.select("run_id", "target_date", stacked([(r.name, failures(r)) for r in rules]))


def gate_as_loaded(raw: DataFrame, runs: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per successful daily run and rule, over the tables as they stood when the run ended.

    A run sees the raw rows loaded until its end, and of the fact the days up
    to its target, each as that day's own run wrote it. An empty table has no
    failures.
    """
    ended = fact_plan.successful_runs(runs).where(F.col("cutoff").isNotNull())
    seen = {
        RAW_TABLE: lambda: (first_seen(raw, ended), "cutoff"),
        FACT_TABLE: lambda: (fact_plan.as_loaded(raw, runs, fact_columns(rules)).withColumn(SEEN, F.col("report_date")), "target_date"),
    }
    found = None
    for table, rows_of in seen.items():
        mine = [r for r in rules if r.table == table]
        if mine:
            rows, moment = rows_of()
            part = replay(rows, mine, ended, moment)
            found = part if found is None else found.unionByName(part)
    if found is None:
        raise ValueError("no rule is enabled")
    severity = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.severity)])
    status = F.when(F.col("failures") == 0, "pass").otherwise(severity[F.col("rule_name")])
    passed = ~F.max(F.col("status") == "error").over(Window.partitionBy("run_id"))
    return found.withColumn("status", status).select(
        "run_id", F.date_add("target_date", 1).alias("logical_date"), "rule_name", "failures", "status", passed.alias("gate_ok")
    )


def gate_as_loaded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which daily runs the enabled rules let train, by what each run could see."""
    rules = load_rules(tables.quality_rules(spark, data_dir))
    return gate_as_loaded(tables.price_loads(spark, data_dir), tables.daily_runs(spark, data_dir), rules)
