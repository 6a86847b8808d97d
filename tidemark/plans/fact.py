"""The daily price fact: trailing 7-row averages of price, cap and volume.

Three builds give the same columns:

* full refresh - every staged row, uncapped 7-row frames over all history;
* incremental  - one target day D from an 8-day lookback (D-7 .. D), so rows
  before D-7 never count even after a gap;
* backfill     - the result of running the incremental day for every day of
  a range, in one pass (capped frame, see ``capped_moving_average``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import date_lit
from tidemark.operators import upsert as up
from tidemark.operators.asof import fact_as_of
from tidemark.operators.dedupe import dedupe_latest
from tidemark.operators.windows import DAY, LOOKBACK_DAYS, capped_moving_average, moving_average, with_day
from tidemark.schema import AVG_SUFFIX, FACT_COLUMNS, FACT_KEY, MEASURES
from tidemark.session import new_work_dir
from tidemark.sources import tables

AVERAGES = {f"{short}{AVG_SUFFIX}": src for short, src in MEASURES.items()}
DEFAULT_DAY = "2025-12-31"
FACT_INPUT = [c for c in FACT_COLUMNS if not c.endswith(AVG_SUFFIX)]


def staged_prices(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Newest load of every coin and day from the raw table (all columns, or ``columns``)."""
    return dedupe_latest(tables.price_loads(spark, data_dir), columns)


def staged_fact_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with only the columns the fact needs, so the scan reads only those."""
    return staged_prices(spark, data_dir, FACT_INPUT)


def _fact_input(staged: DataFrame) -> DataFrame:
    return staged.select(*FACT_INPUT)


def full_refresh(staged: DataFrame) -> DataFrame:
    """Fact rows from all history with uncapped 7-row frames."""
    return moving_average(_fact_input(staged), AVERAGES).select(*FACT_COLUMNS)


def incremental(staged: DataFrame, day: dt.date | str) -> DataFrame:
    """Fact rows of one day, computed from the day and the 7 days before it only."""
    d = date_lit(day)
    window_rows = _fact_input(staged).where(F.col("report_date").between(F.date_sub(d, LOOKBACK_DAYS), d))
    return moving_average(window_rows, AVERAGES).where(F.col("report_date") == d).select(*FACT_COLUMNS)


def backfill(
    staged: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    keep_day: bool = False,
) -> DataFrame:
    """What running ``incremental`` for every day from start to end gives, in one pass.

    Without bounds, every staged day is covered. With bounds, rows from
    start - 7 days are read so the first days see their lookback. With
    ``keep_day`` the day-number column stays on the rows, so windows chained
    after this one (the features) reuse its ordering instead of sorting again.
    """
    rows = _fact_input(staged)
    if start is not None:
        rows = rows.where(F.col("report_date") >= F.date_sub(date_lit(start), LOOKBACK_DAYS))
    if end is not None:
        rows = rows.where(F.col("report_date") <= date_lit(end))
    out = capped_moving_average(with_day(rows), AVERAGES)
    if start is not None:
        out = out.where(F.col("report_date") >= date_lit(start))
    return out.select(*FACT_COLUMNS, *([DAY] if keep_day else []))


FACT_SCHEMA = T.StructType(
    [T.StructField(c, T.DateType() if c == "report_date" else T.StringType()) for c in FACT_INPUT[:5]]
    + [T.StructField(c, T.DoubleType()) for c in FACT_COLUMNS[5:]]
)


def read_fact(
    spark: SparkSession, path: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame | None:
    """The stored fact, optionally only the days start..end (None when nothing is stored)."""
    return up.read_table(spark, path, FACT_COLUMNS, start, end)


def read_fact_or_empty(
    spark: SparkSession, path: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """The stored fact with at least the fact columns; empty when nothing is stored."""
    return up.conform(spark, read_fact(spark, path, start, end), FACT_SCHEMA)


def write_full_refresh(spark: SparkSession, staged: DataFrame, fact_path: str) -> DataFrame:
    """Replace the stored fact with a full rebuild and return it read back."""
    up.overwrite(full_refresh(staged), fact_path)
    return read_fact_or_empty(spark, fact_path)


def write_incremental(spark: SparkSession, staged: DataFrame, fact_path: str, day: dt.date | str) -> DataFrame:
    """Upsert day D into the stored fact; return the stored rows of D."""
    up.upsert(spark, incremental(staged, day), fact_path, FACT_KEY)
    return read_fact_or_empty(spark, fact_path, day, day)


def write_backfill(
    spark: SparkSession,
    staged: DataFrame,
    fact_path: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Upsert the days start..end into the stored fact; return the stored rows of that range."""
    up.upsert(spark, backfill(staged, start, end), fact_path, FACT_KEY)
    return read_fact_or_empty(spark, fact_path, start, end)


def successful_runs(runs: DataFrame) -> DataFrame:
    """One row per target day of a successful daily run: ``target_date``,
    ``cutoff`` (when it ended) and ``run_id``. Of several successful runs of a
    logical date the latest started one counts."""
    newest = F.max(F.struct("started_at", "run_id", "ended_at"))
    return (
        runs.where(F.col("state") == "success")
        .groupBy("logical_date")
        .agg(newest.alias("_r"))
        .select(
            F.date_sub("logical_date", 1).alias("target_date"),
            F.col("_r.ended_at").alias("cutoff"),
            F.col("_r.run_id").alias("run_id"),
        )
    )


def as_loaded(raw: DataFrame, runs: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """The fact rows (``columns`` and run_id) each successful daily run wrote, seeing only rows loaded before it ended."""
    return fact_as_of(raw, successful_runs(runs), ["run_id"], columns)


def late_row_repair(staged: DataFrame, late_row_ids: DataFrame) -> DataFrame:
    """Fact rows made stale by late staged rows, with their day-by-day values.

    A late row dated d affects its coin's rows dated d .. d + 7; each affected
    row carries the earliest late date that reaches it.
    """
    late = staged.join(late_row_ids.select("row_id").distinct(), "row_id", "left_semi").select(
        "id", F.col("report_date").alias("_late")
    )
    reach = late.select(
        "id", "_late", F.explode(F.sequence("_late", F.date_add("_late", LOOKBACK_DAYS))).alias("report_date")
    )
    affected = reach.groupBy("id", "report_date").agg(F.min("_late").alias("first_late_date"))
    return backfill(staged).join(affected, ["id", "report_date"]).select(*FACT_COLUMNS, "first_late_date")


def capped_vs_full(staged: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Fact values where the day-by-day (capped) average differs from the full-history one.

    Both averages come from one windowed pass over the staged rows.
    """
    rows = with_day(_fact_input(staged))
    capped = capped_moving_average(rows, {f"_c_{x}": src for x, src in MEASURES.items()})
    both = moving_average(capped, {f"_f_{x}": src for x, src in MEASURES.items()})
    args = []
    for x in MEASURES:
        args += [F.lit(x), F.col(f"_c_{x}"), F.col(f"_f_{x}")]
    long = both.select(
        "id", "report_date", F.stack(F.lit(len(MEASURES)), *args).alias("measure", "capped_avg", "full_avg")
    )
    c, f = F.col("capped_avg"), F.col("full_avg")
    differs = (c.isNull() != f.isNull()) | (
        c.isNotNull() & f.isNotNull() & (F.abs(c - f) > F.lit(rel_tol) * F.greatest(F.abs(c), F.abs(f)))
    )
    return long.where(differs)


# Jobs over a data folder -------------------------------------------------------------------------


def dedupe_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged prices: newest loaded raw row per coin and day."""
    return staged_prices(spark, data_dir)


def fact_full_refresh_job(spark: SparkSession, data_dir: str, fact_path: str | None = None) -> DataFrame:
    """Rebuild the stored fact from all history."""
    return write_full_refresh(spark, staged_fact_input(spark, data_dir), fact_path or new_work_dir(spark, "price_fact"))


def fact_incremental_job(
    spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULT_DAY, fact_path: str | None = None
) -> DataFrame:
    """Compute day D from its lookback and upsert it into the stored fact."""
    return write_incremental(
        spark, staged_fact_input(spark, data_dir), fact_path or new_work_dir(spark, "price_fact"), day
    )


def fact_backfill_job(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    fact_path: str | None = None,
) -> DataFrame:
    """Upsert the day-by-day result for a range (default: every staged day)."""
    return write_backfill(
        spark, staged_fact_input(spark, data_dir), fact_path or new_work_dir(spark, "price_fact"), start, end
    )


def fact_as_loaded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows each successful daily run wrote, from what it could see."""
    return as_loaded(tables.price_loads(spark, data_dir), tables.daily_runs(spark, data_dir))


def late_row_repair_job(spark: SparkSession, data_dir: str, fact_path: str | None = None) -> DataFrame:
    """Recompute the fact rows that late raw rows made stale and upsert them into the stored fact."""
    from tidemark.plans.monitoring import late_arrivals

    raw = tables.price_loads(spark, data_dir)
    staged = dedupe_latest(raw, FACT_INPUT + ["row_id"])
    repaired = late_row_repair(staged, late_arrivals(raw, tables.daily_runs(spark, data_dir))).checkpoint()
    up.upsert(spark, repaired.select(*FACT_COLUMNS), fact_path or new_work_dir(spark, "price_fact"), FACT_KEY)
    return repaired


def backfill_vs_refresh_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return capped_vs_full(staged_fact_input(spark, data_dir))


def keyed_upsert_job(
    spark: SparkSession, data_dir: str, start="2025-12-02", end="2025-12-31", fact_path: str | None = None
) -> DataFrame:
    """Store a full refresh, merge the day-by-day rows of start..end into it and read it back."""
    staged = staged_fact_input(spark, data_dir)
    path = fact_path or new_work_dir(spark, "price_fact")
    up.overwrite(full_refresh(staged), path)
    up.upsert(spark, backfill(staged, start, end), path, FACT_KEY)
    return read_fact_or_empty(spark, path)


def schema_evolution_job(spark: SparkSession, data_dir: str, day=DEFAULT_DAY, fact_path: str | None = None) -> DataFrame:
    """Merge a batch that lacks image__small and adds reddit_posts_48h into a stored full refresh."""
    staged = staged_prices(spark, data_dir, FACT_INPUT + ["community_data__reddit_average_posts_48h"])
    path = fact_path or new_work_dir(spark, "price_fact")
    up.overwrite(full_refresh(staged), path)
    extra = staged.where(F.col("report_date") == date_lit(day)).select(
        "id", "report_date", F.col("community_data__reddit_average_posts_48h").alias("reddit_posts_48h")
    )
    batch = incremental(staged, day).drop("image__small").join(extra, FACT_KEY, "left")
    up.upsert(spark, batch, path, FACT_KEY)
    schema = T.StructType(FACT_SCHEMA.fields + [T.StructField("reddit_posts_48h", T.DoubleType())])
    return up.conform(spark, read_fact(spark, path), schema).select(*FACT_COLUMNS, "reddit_posts_48h")


STAGING_VIEW = "stg_prices"


def staging_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row and column, read with the declared schema and registered as ``stg_prices``."""
    tables.price_loads(spark, data_dir).createOrReplaceTempView(STAGING_VIEW)
    return spark.table(STAGING_VIEW)


def upsert_anti_join_job(spark: SparkSession, data_dir: str, start="2025-12-02", end="2025-12-31") -> DataFrame:
    """Stored full-refresh rows that a day-by-day batch for start..end does not replace."""
    staged = staged_fact_input(spark, data_dir)
    batch_keys = backfill(staged, start, end).select(*FACT_KEY)
    return full_refresh(staged).join(batch_keys, FACT_KEY, "left_anti").select(*FACT_COLUMNS)
