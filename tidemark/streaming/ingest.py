"""Landed responses to the raw table as a stream, exactly once.

Responses enter in the order of their requests (see ``request_order``).
Each micro-batch is one load: ``load_id = base_load_id + batch id``. Its
accepted rows are written to the raw table's ``load_id=<id>`` folder and its
rejects to the quarantine table's folder of the same name, both with
overwrite. A batch taken again after a stop keeps its number and therefore
replaces its own output instead of adding to it, so every response lands
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import upsert as up
from tidemark.schema import RAW_COLUMNS, RAW_SCHEMA
from tidemark.session import new_work_dir, read_parquet_or_none
from tidemark.sources import raw as rawio
from tidemark.sources import responses as resp
from tidemark.sources import tables
from tidemark.streaming.request_order import take_in_order


def ingest_batch(batch: DataFrame, batch_id: int, raw_path: str, quarantine_path: str, base_load_id: int = 0) -> None:
    load_id = base_load_id + batch_id
    parsed = resp.with_outcome(batch).checkpoint()
    accepted = rawio.stamp_lineage(
        resp.flatten_parsed(parsed.where(F.col("outcome") == resp.ACCEPTED), ["request_id", "requested_at"]),
        load_id,
        F.col("requested_at"),
    ).select("request_id", *[c for c in RAW_COLUMNS if c != "load_id"])
    rejects = parsed.where(F.col("outcome") != resp.ACCEPTED).select(
        "request_id", "coin", "report_date", "status", F.col("outcome").alias("reason"), "body"
    )
    accepted.write.mode("overwrite").parquet(f"{raw_path.rstrip('/')}/load_id={load_id}")
    rejects.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/load_id={load_id}")


def run_stream_ingest(
    spark: SparkSession,
    source: str,
    raw_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    files_per_batch: int = tables.FILES_PER_BATCH,
    base_load_id: int = 0,
) -> None:
    """Load everything landed so far, in request order, and stop; progress is
    kept in ``checkpoint_path`` so the next start continues where this one ended."""
    take_in_order(
        spark,
        source,
        checkpoint_path,
        lambda rows, batch: ingest_batch(rows, batch, raw_path, quarantine_path, base_load_id),
        files_per_batch,
    )


INGESTED_SCHEMA = T.StructType([T.StructField("request_id", T.LongType())] + RAW_SCHEMA.fields)


def read_ingested(spark: SparkSession, raw_path: str) -> DataFrame:
    """The streamed raw rows (request_id and the raw columns); empty before any load."""
    df = read_parquet_or_none(spark, raw_path, merge_schema=False)
    return up.conform(spark, df, INGESTED_SCHEMA).select("request_id", *RAW_COLUMNS)


def stream_ingest_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream landed responses into the raw table below ``work_dir``, from where its last run ended; return the raw rows."""
    work = work_dir or new_work_dir(spark, "stream-ingest")
    run_stream_ingest(
        spark, tables.stream_path(data_dir, "api_responses"), f"{work}/raw", f"{work}/quarantine", f"{work}/progress"
    )
    return read_ingested(spark, f"{work}/raw")
