"""Declared quality rules on the raw table and the fact, and the training gate.

Rules come from a small declared table (rule_name, table_name, column_name,
check_kind, argument, severity, enabled). Kinds:

* ``not_null``   - rows where the column is NULL;
* ``min_value``  - rows where the column is below the numeric argument (NULL passes);
* ``expression`` - rows where ``<column> <argument>`` is false (NULL passes);
* ``unique``     - key values of the comma-separated columns that occur more than once;
* ``freshness``  - 1 when the clock is more than ``argument`` hours after
  midnight UTC of the newest report date, else 0.

All row rules of a table are counted in a single scan (one ``count_if`` per
rule); results are turned into rows with ``stack``, so no joins are needed.
A failing ``warn`` rule lets training run; a failing ``error`` rule stops it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import date_lit, hours_between, midnight_utc, timestamp_lit
from tidemark.plans import fact as fact_plan
from tidemark.sources import tables

DEFAULT_AS_OF = "2026-01-02 08:30:00"
ROW_KINDS = ("not_null", "min_value", "expression")
KINDS = (*ROW_KINDS, "unique", "freshness")
RAW_TABLE = "price_loads"
FACT_TABLE = "price_fact"


class QualityGateFailed(RuntimeError):
    """Raised when an ``error`` rule fails and the caller asked to stop."""


@dataclass(frozen=True)
class Rule:
    name: str
    table: str
    column: str
    kind: str
    argument: str | None
    severity: str

    @property
    def columns(self) -> list[str]:
        return [c.strip() for c in self.column.split(",")]


def load_rules(rules: DataFrame, table: str | None = None) -> list[Rule]:
    """The enabled rules (a small declared table), optionally for one table only.

    An enabled rule of an unknown kind or on an unknown table is an error: it
    would otherwise never be checked.
    """
    df = rules.where(F.col("enabled"))
    unknown = df.where(~F.col("check_kind").isin(*KINDS) | ~F.col("table_name").isin(RAW_TABLE, FACT_TABLE)).collect()
    if unknown:
        raise ValueError("unknown check kind or table in rules: " + ", ".join(sorted(r.rule_name for r in unknown)))
    if table is not None:
        df = df.where(F.col("table_name") == table)
    return [
        Rule(r.rule_name, r.table_name, r.column_name, r.check_kind, r.argument, r.severity)
        for r in df.orderBy("rule_name").collect()
    ]


def failing(rule: Rule) -> Column:
    """True on a row that fails a row-level rule (NULL counts as passing)."""
    c = F.col(rule.column)
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "min_value":
        return c < F.lit(float(rule.argument))
    if rule.kind == "expression":
        return ~F.expr(f"{rule.column} {rule.argument}")
    raise ValueError(f"{rule.name}: {rule.kind} is not a row-level rule")


def freshness_failure(latest_date: Column, as_of: Column, hours: str | None) -> Column:
    """1 when ``as_of`` is more than ``hours`` after midnight of the latest date (or there is none)."""
    age = hours_between(midnight_utc(latest_date), as_of)
    return F.when(age > F.lit(float(hours or 24)), 1).when(age.isNotNull(), 0).otherwise(1).cast("bigint")


def stacked(pairs: list[tuple[str, Column]]) -> Column:
    """``stack`` of (rule_name, failures) pairs into rows."""
    args = []
    for name, value in pairs:
        args += [F.lit(name), value.cast("bigint")]
    return F.stack(F.lit(len(pairs)), *args).alias("rule_name", "failures")


def _table_counts(df: DataFrame, rules: list[Rule], as_of: Column | None, by_date: bool) -> DataFrame | None:
    """Long rows (report_date?, rule_name, failures) for the row and freshness rules of one table."""
    simple = [r for r in rules if r.kind in ROW_KINDS or r.kind == "freshness"]
    if not simple:
        return None
    keys = ["report_date"] if by_date else []
    aggs = [F.count_if(failing(r)).alias(f"_f{i}") for i, r in enumerate(simple) if r.kind in ROW_KINDS]
    aggs.append(F.max("report_date").alias("_latest"))
    counted = df.groupBy(*keys).agg(*aggs)
    clock = as_of if as_of is not None else F.col("_as_of")
    if as_of is None:
        counted = counted.withColumn("_as_of", day_clock(F.col("report_date")))
    pairs = [
        (r.name, F.col(f"_f{i}") if r.kind in ROW_KINDS else freshness_failure(F.col("_latest"), clock, r.argument))
        for i, r in enumerate(simple)
    ]
    return counted.select(*keys, stacked(pairs))


def _unique_counts(df: DataFrame, rule: Rule, by_date: bool) -> DataFrame:
    keys = ["report_date"] if by_date else []
    groups = df.groupBy(*dict.fromkeys(keys + rule.columns)).count()
    out = groups.groupBy(*keys).agg(F.count_if(F.col("count") > 1).cast("bigint").alias("failures"))
    if not by_date:
        # a grouping with no keys yields one row even on an empty table
        return out.select(F.lit(rule.name).alias("rule_name"), "failures")
    return out.select("report_date", F.lit(rule.name).alias("rule_name"), "failures")


def _zero_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """A zero count for every (report date of ``df``, rule), so each day lists every rule."""
    return df.select("report_date").distinct().select("report_date", stacked([(r.name, F.lit(0)) for r in rules]))


def day_clock(report_date: Column, days_after: int = 2, at: dt.time = dt.time(8, 30)) -> Column:
    """The clock a daily check runs at: ``days_after`` days after the day, at ``at`` UTC."""
    seconds = days_after * 86400 + at.hour * 3600 + at.minute * 60
    return F.timestamp_seconds(F.unix_date(report_date).cast("bigint") * 86400 + seconds)


def _report(long_rows: DataFrame, rules: list[Rule], by_date: bool) -> DataFrame:
    """Attach rule metadata (from the declared list, as literals), status and gate_ok."""
    meta = F.create_map(*[x for r in rules for x in (F.lit(r.name), F.struct(
        F.lit(r.table).alias("t"), F.lit(r.column).alias("c"), F.lit(r.severity).alias("s")))])
    m = meta[F.col("rule_name")]
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(m["s"])
    out = long_rows.select(
        *(["report_date"] if by_date else []),
        "rule_name",
        m["t"].alias("table_name"),
        m["c"].alias("column_name"),
        m["s"].alias("severity"),
        F.col("failures").cast("bigint").alias("failures"),
        status.alias("status"),
    )
    w = Window.partitionBy("report_date") if by_date else Window.partitionBy()
    return out.withColumn("gate_ok", ~F.max(F.col("status") == "error").over(w))


def evaluate(
    table_frames: dict[str, DataFrame],
    rules: list[Rule],
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """One row per rule: failures, status and gate_ok over the given tables."""
    clock = timestamp_lit(as_of)
    pieces: list[DataFrame] = []
    for table, df in table_frames.items():
        if start is not None:
            df = df.where(F.col("report_date") >= date_lit(start))
        if end is not None:
            df = df.where(F.col("report_date") <= date_lit(end))
        mine = [r for r in rules if r.table == table]
        counted = _table_counts(df, mine, clock, by_date=False)
        if counted is not None:
            pieces.append(counted)
        pieces += [_unique_counts(df, r, by_date=False) for r in mine if r.kind == "unique"]
    return _report(_union(pieces), [r for r in rules if r.table in table_frames], by_date=False)


def evaluate_by_date(table_frames: dict[str, DataFrame], rules: list[Rule], days_table: str = RAW_TABLE) -> DataFrame:
    """The gate for each report date of ``days_table`` on its own (S = E = that date),
    with the clock two days after the date at 08:30 UTC.

    Every other table must only hold days that ``days_table`` holds (the fact
    is built from the raw table, so it does).
    """
    used = [r for r in rules if r.table in table_frames]
    pieces = [_zero_rows(table_frames[days_table], used)]
    for table, df in table_frames.items():
        mine = [r for r in used if r.table == table]
        counted = _table_counts(df, mine, None, by_date=True)
        if counted is not None:
            pieces.append(counted)
        pieces += [_unique_counts(df, r, by_date=True) for r in mine if r.kind == "unique"]
    summed = (
        _union(pieces)
        .groupBy("report_date", "rule_name")
        .agg(F.sum("failures").alias("failures"))
    )
    return _report(summed, used, by_date=True).select(
        "report_date", "rule_name", "failures", "status", "gate_ok"
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def require_gate(report: DataFrame) -> None:
    """Raise when any ``error`` rule failed; warnings pass."""
    bad = report.where(F.col("status") == "error").select("rule_name").collect()
    if bad:
        raise QualityGateFailed("quality gate failed: " + ", ".join(r[0] for r in bad))


def with_failed_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``failed_rules``, the names of the row-level ``error`` rules that a row fails."""
    failed = [F.when(failing(r), F.lit(r.name)) for r in rules if r.kind in ROW_KINDS and r.severity == "error"]
    return df.withColumn("failed_rules", F.array_compact(F.array(*failed).cast("array<string>")))


def violations(table_frames: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Every row failing a row-level rule: one scan per table, rules exploded per row."""
    out = None
    for table, df in table_frames.items():
        mine = [r for r in rules if r.table == table and r.kind in ROW_KINDS]
        if not mine:
            continue
        numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
        checks = F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule_name"),
                    F.lit(r.severity).alias("severity"),
                    failing(r).alias("failed"),
                    (F.col(r.column).cast("double") if r.column in numeric else F.lit(None).cast("double")).alias(
                        "value"
                    ),
                )
                for r in mine
            ]
        )
        row_id = F.col("row_id") if "row_id" in df.columns else F.lit(None).cast("string")
        rows = (
            df.select("id", "report_date", row_id.alias("row_id"), F.explode(checks).alias("_c"))
            .where(F.col("_c.failed"))
            .select(
                "_c.rule_name",
                F.lit(table).alias("table_name"),
                "_c.severity",
                "id",
                "report_date",
                "row_id",
                "_c.value",
            )
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def check_unique(raw: DataFrame) -> DataFrame:
    """Coin-day keys stored more than once, with row, distinct-row and load counts."""
    return (
        raw.groupBy("id", "report_date")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.countDistinct("row_id").alias("distinct_rows"),
            F.countDistinct("load_id").alias("distinct_loads"),
        )
        .where(F.col("occurrences") > 1)
    )


def check_freshness(
    raw: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF, warn_hours: float = 24, error_hours: float | None = None
) -> DataFrame:
    """The newest report date, its age in hours at ``as_of``, and pass / warn / error."""
    age = hours_between(midnight_utc("latest_date"), timestamp_lit(as_of))
    status = F.when(age > F.lit(float(warn_hours)), F.lit("warn")).otherwise(F.lit("pass"))
    if error_hours is not None:
        status = F.when(age > F.lit(float(error_hours)), F.lit("error")).otherwise(status)
    return (
        raw.agg(F.max("report_date").alias("latest_date"))
        .select("latest_date", age.alias("age_hours"), status.alias("status"))
    )


def coin_freshness(registry: DataFrame, raw: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Each tracked coin's newest raw day and whether it is over 24 hours old."""
    latest = raw.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("coin_id")).agg(
        F.max("report_date").alias("latest_date")
    )
    age = hours_between(midnight_utc("latest_date"), timestamp_lit(as_of))
    return (
        registry.where(F.col("tracked"))
        .select("coin_id")
        .join(latest, "coin_id", "left")
        .select("coin_id", "latest_date", age.alias("age_hours"), (age.isNull() | (age > 24)).alias("stale"))
    )


# Jobs over a data folder -------------------------------------------------------------------------


def quality_tables(spark: SparkSession, data_dir: str, start=None, end=None) -> dict[str, DataFrame]:
    """The raw table as stored and the day-by-day fact built from it."""
    staged = fact_plan.staged_fact_input(spark, data_dir)
    return {RAW_TABLE: tables.price_loads(spark, data_dir), FACT_TABLE: fact_plan.backfill(staged, start, end)}


def quality_gate_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, start=None, end=None) -> DataFrame:
    rules = load_rules(tables.quality_rules(spark, data_dir))
    return evaluate(quality_tables(spark, data_dir, start, end), rules, as_of, start, end)


def raw_source_checks_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, start=None, end=None) -> DataFrame:
    rules = load_rules(tables.quality_rules(spark, data_dir), RAW_TABLE)
    return evaluate({RAW_TABLE: tables.price_loads(spark, data_dir)}, rules, as_of, start, end)


def rule_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return violations(quality_tables(spark, data_dir), load_rules(tables.quality_rules(spark, data_dir)))


def daily_gate_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = load_rules(tables.quality_rules(spark, data_dir))
    return evaluate_by_date(quality_tables(spark, data_dir), rules)


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_unique(tables.price_loads(spark, data_dir))


def check_freshness_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return check_freshness(tables.price_loads(spark, data_dir), as_of)


def coin_freshness_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return coin_freshness(tables.coin_registry(spark, data_dir), tables.price_loads(spark, data_dir), as_of)


def _kind_job(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    rules = [r for r in load_rules(tables.quality_rules(spark, data_dir)) if r.kind == kind]
    return evaluate(quality_tables(spark, data_dir), rules)


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enabled not-null rules on their own, with their own gate."""
    return _kind_job(spark, data_dir, "not_null")


def check_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enabled lower-bound rules on their own, with their own gate."""
    return _kind_job(spark, data_dir, "min_value")


def check_expression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enabled expression rules on their own, with their own gate."""
    return _kind_job(spark, data_dir, "expression")
