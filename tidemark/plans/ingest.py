"""Ingestion: which snapshots to request, what landed, and loading it into raw.

Loads are append-only. A daily load stamps one new load id on its rows; the
catch-up load processes landed responses a chunk of months at a time,
records each finished month, and on a restart skips finished months and
rewrites any half-written one, so nothing is loaded twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import date_lit, date_param, snapshot_path, timestamp_lit
from tidemark.operators import upsert as up
from tidemark.schema import RAW_COLUMNS
from tidemark.session import new_work_dir
from tidemark.sources import http
from tidemark.sources import raw as rawio
from tidemark.sources import responses as resp
from tidemark.sources import tables

DEFAULT_START = "2019-01-01"
DEFAULT_END = "2025-12-31"
DEFAULT_DAY = "2025-12-31"
DEFAULT_LOAD_TIME = "2026-01-02 08:30:00"
DEFAULT_LOGICAL_DATE = "2026-01-01"


def tracked_coins(registry: DataFrame) -> DataFrame:
    return registry.where(F.col("tracked")).select(F.col("coin_id").alias("coin"))


def request_grid(registry: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every tracked coin with every date from start to end (empty when start > end).

    Each coin row expands to its dates with a generator, so the grid is built
    without a join and grows only with its own output.
    """
    s, e = date_lit(start), date_lit(end)
    days = F.when(s <= e, F.sequence(s, e))
    return (
        tracked_coins(registry)
        .select("coin", F.explode(days).alias("report_date"))
        .select("coin", "report_date", date_param("report_date").alias("date_param"), snapshot_path("coin").alias("path"))
    )


def refetch_list(registry: DataFrame, responses: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Requested coin-days with no accepted landed response, with attempts and the last status."""
    s, e = date_lit(start), date_lit(end)
    landed = (
        resp.with_outcome(responses.where(F.col("report_date").between(s, e)))
        .groupBy("coin", "report_date")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.struct("requested_at", "request_id", "status")).alias("_last"),
            F.max(F.col("outcome") == resp.ACCEPTED).alias("_covered"),
        )
    )
    grid = request_grid(registry, start, end).select("coin", "report_date")
    return (
        grid.join(landed, ["coin", "report_date"], "left")
        .where(~F.coalesce(F.col("_covered"), F.lit(False)))
        .select(
            "coin",
            "report_date",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            F.col("_last.status").alias("last_status"),
        )
    )


def fetch_status_summary(responses: DataFrame) -> DataFrame:
    """Responses per report date, status and outcome, with the distinct coins among them."""
    return (
        resp.with_outcome(responses)
        .groupBy("report_date", "status", "outcome")
        .agg(F.count(F.lit(1)).alias("responses"), F.countDistinct("coin").alias("coins"))
    )


def renamed_responses(responses: DataFrame) -> DataFrame:
    """Accepted responses whose body id differs from the requested coin, per (coin, body id)."""
    parsed = resp.with_outcome(responses).where(F.col("outcome") == resp.ACCEPTED)
    flat = resp.flatten_parsed(parsed, ["coin"])
    return (
        flat.where(F.col("id").isNotNull() & (F.col("id") != F.col("coin")))
        .groupBy("coin", F.col("id").alias("body_id"))
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
    )


def day_load(responses: DataFrame, day: dt.date | str, load_id: int, loaded_at=None) -> DataFrame:
    """Flattened rows of one report date, stamped as one load (request_id kept)."""
    flat = resp.flatten_snapshots(responses.where(F.col("report_date") == date_lit(day)))
    return rawio.stamp_lineage(flat, load_id, loaded_at)


def daily_ingest(
    spark: SparkSession,
    registry: DataFrame,
    responses: DataFrame,
    raw_path: str,
    logical_date: dt.date | str,
    run_time: dt.datetime | str | None = None,
    existing_raw: DataFrame | None = None,
    quarantine_path: str | None = None,
    load_id: int | None = None,
) -> DataFrame:
    """Load the run's target day (logical date minus one) for the tracked coins.

    Every landed response of a tracked coin for that day is used (a retried
    request gives repeated rows); rejects go to the quarantine table. The
    batch gets one load id above every id in ``existing_raw`` and in the
    target table, and ``loaded_at = run_time``; an empty batch writes
    nothing. Rerunning a day appends again, unless the run names the
    ``load_id`` of a load that stopped: then only what that load still lacks
    is written. Returns the rows of the load.
    """
    logical = dt.date.fromisoformat(str(logical_date))
    target = logical - dt.timedelta(days=1)
    if run_time is None:
        run_time = dt.datetime.combine(logical + dt.timedelta(days=1), dt.time(8, 30))
    grid = request_grid(registry, target, target).select("coin", "report_date")
    todays = responses.where(F.col("report_date") == date_lit(target)).join(grid, ["coin", "report_date"], "left_semi")
    parsed = resp.with_outcome(todays).checkpoint()
    rejects = parsed.where(F.col("outcome") != resp.ACCEPTED).select(
        "request_id", "coin", "report_date", "status", F.col("outcome").alias("reason"), "body"
    )
    quarantine_path = quarantine_path or f"{raw_path.rstrip('/')}_quarantine"
    resumed = load_id is not None
    if resumed and (kept := up.read_table(spark, quarantine_path, start=target, end=target)) is not None:
        rejects = rejects.join(kept.select("request_id"), "request_id", "left_anti")
    if rejects.limit(1).count():
        up.append(rejects, quarantine_path)
    if not resumed:
        known = [df for df in (existing_raw, rawio.read_raw(spark, raw_path)) if df is not None]
        load_id = max([rawio.next_load_id(df) for df in known], default=1)
    accepted = resp.flatten_parsed(parsed.where(F.col("outcome") == resp.ACCEPTED), ["request_id"])
    batch = rawio.stamp_lineage(accepted, load_id, run_time)
    if resumed and (stored := up.read_table(spark, raw_path, start=target, end=target)) is not None:
        batch = batch.join(stored.where(F.col("load_id") == load_id).select("row_id"), "row_id", "left_anti")
    if rawio.append_load(spark, batch, raw_path) == 0 and not resumed:
        return spark.createDataFrame([], rawio.as_raw(batch).schema)
    stored = up.conform(spark, up.read_table(spark, raw_path, RAW_COLUMNS, target, target), rawio.as_raw(batch).schema)
    return stored.where(F.col("load_id") == F.lit(load_id))


def ingest_all(
    spark: SparkSession,
    responses: DataFrame,
    raw_path: str,
    quarantine_path: str | None = None,
    months_per_chunk: int = 12,
    base_load_id: int = 0,
) -> DataFrame:
    """Catch-up load of every landed response, one load per report date.

    Accepted responses become raw rows with ``load_id = base_load_id +
    days since 1970`` of their report date and ``loaded_at = requested_at``;
    rejects are quarantined. Work proceeds a chunk of months at a time, and a
    response whose request is stored already is left out, so a stopped run can
    simply be started again and responses that land later are added. Returns
    the raw rows with ``request_id``.
    """
    quarantine_path = quarantine_path or f"{raw_path.rstrip('/')}_quarantine"
    months = sorted(r[0] for r in responses.select(F.trunc("report_date", "month")).distinct().collect())
    for i in range(0, len(months), months_per_chunk):
        chunk = months[i : i + months_per_chunk]
        first, last = chunk[0], (chunk[-1] + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
        part = responses.where(F.col("report_date").between(date_lit(first), date_lit(last)))
        for path in (raw_path, quarantine_path):
            kept = up.read_table(spark, path, start=first, end=last)
            if kept is not None:
                part = part.join(kept.select("request_id"), "request_id", "left_anti")
        part = resp.with_outcome(part).checkpoint()
        load_id = F.lit(base_load_id).cast("bigint") + F.unix_date("report_date").cast("bigint")
        accepted = rawio.stamp_lineage(
            resp.flatten_parsed(part.where(F.col("outcome") == resp.ACCEPTED), ["request_id", "requested_at"]),
            load_id,
            F.col("requested_at"),
        ).select("request_id", *RAW_COLUMNS)
        rejects = part.where(F.col("outcome") != resp.ACCEPTED).select(
            "request_id", "coin", "report_date", "status", F.col("outcome").alias("reason"), "body"
        )
        up.append(accepted, raw_path)
        up.append(rejects, quarantine_path)
    return up.read_table(spark, raw_path, ["request_id", *RAW_COLUMNS])


def recorded_answers(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Answer requests from responses recorded earlier: the first one for the
    coin and date, or NULL status and body when there is none."""
    first = F.min(F.struct("requested_at", "request_id", "status", "body")).alias("_first")
    recorded = responses.join(requests, ["coin", "report_date"], "left_semi").groupBy("coin", "report_date").agg(first)
    return requests.join(recorded, ["coin", "report_date"], "left").select("coin", "report_date", "_first.status", "_first.body")


# Jobs over a data folder -------------------------------------------------------------------------


def request_grid_job(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return request_grid(tables.coin_registry(spark, data_dir), start, end)


LANDED_SCHEMA = T.StructType(
    [T.StructField("coin", T.StringType()), T.StructField("report_date", T.DateType()), T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType())]
)


def land_snapshots_job(
    spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END, path: str | None = None
) -> DataFrame:
    """Store one answer for every requested coin and date in the table at ``path``
    (a fresh one by default), from the recorded responses in place of the service."""
    responses = tables.api_responses(spark, data_dir)
    landed = http.land_missing(
        request_grid_job(spark, data_dir, start, end),
        path or new_work_dir(spark, "snapshots"),
        lambda requests: recorded_answers(requests, responses),
    )
    return up.conform(spark, landed, LANDED_SCHEMA)


def fetch_with_retries_job(
    spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END, path: str | None = None, pause: float = 0.0
) -> DataFrame:
    """Ask for every requested coin and date in rounds until it is settled. The recorded
    responses stand in for the service: each attempt gets the next one of its coin and date."""
    requests = request_grid_job(spark, data_dir, start, end)
    attempt = F.row_number().over(Window.partitionBy("coin", "report_date").orderBy("requested_at", "request_id"))
    recorded = tables.api_responses(spark, data_dir).join(requests.hint("merge"), ["coin", "report_date"], "left_semi").withColumn("attempt", attempt).checkpoint()
    return http.settle_requests(
        requests, path or new_work_dir(spark, "settled"), lambda asked: asked.join(recorded.hint("merge"), ["coin", "report_date", "attempt"]), pause=pause
    )


def refetch_list_job(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return refetch_list(tables.coin_registry(spark, data_dir), tables.api_responses(spark, data_dir), start, end)


def drop_failed_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resp.accepted_responses(tables.api_responses(spark, data_dir))


def flatten_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resp.flatten_snapshots(tables.api_responses(spark, data_dir))


def response_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resp.quarantined(tables.api_responses(spark, data_dir))


def fetch_status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_status_summary(tables.api_responses(spark, data_dir))


def renamed_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return renamed_responses(tables.api_responses(spark, data_dir))


def load_lineage_job(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Stamp the day's flattened rows as one new load (ids unused in the raw table)."""
    load_id = rawio.next_load_id(tables.price_loads(spark, data_dir))
    return day_load(tables.api_responses(spark, data_dir), day, load_id).select("request_id", "load_id", "row_id")


def raw_append_job(
    spark: SparkSession, data_dir: str, day=DEFAULT_DAY, load_time=DEFAULT_LOAD_TIME, raw_path: str | None = None
) -> DataFrame:
    """Append the day's load to the table at ``raw_path`` and read the table back.

    A table that does not exist yet starts as a copy of the given raw table.
    """
    raw_path = raw_path or new_work_dir(spark, "price_loads")
    raw = rawio.read_raw(spark, raw_path)
    if raw is None:
        raw = tables.price_loads(spark, data_dir)
        rawio.copy_raw(raw, raw_path)
    load = day_load(tables.api_responses(spark, data_dir), day, rawio.next_load_id(raw), timestamp_lit(load_time))
    rawio.append_load(spark, load, raw_path)
    return rawio.read_raw(spark, raw_path)


def daily_ingest_job(
    spark: SparkSession, data_dir: str, logical_date=DEFAULT_LOGICAL_DATE, run_time=None, raw_path: str | None = None
) -> DataFrame:
    """The daily load for one run, appended to the table at ``raw_path`` (a fresh one by default); returns the batch."""
    return daily_ingest(
        spark,
        tables.coin_registry(spark, data_dir),
        tables.api_responses(spark, data_dir),
        raw_path or new_work_dir(spark, "price_loads"),
        logical_date,
        run_time,
        existing_raw=tables.price_loads(spark, data_dir),
    )


def ingest_all_responses_job(spark: SparkSession, data_dir: str, raw_path: str | None = None) -> DataFrame:
    """Catch-up load of every landed response into the raw table at ``raw_path`` (a fresh one by default)."""
    return ingest_all(spark, tables.api_responses(spark, data_dir), raw_path or new_work_dir(spark, "price_loads"))
