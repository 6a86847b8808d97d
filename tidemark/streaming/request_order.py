"""Landed responses in the order of their requests, however the files are cut.

A landed file may hold any mix of request days, so the file stream alone can't
give this order. It lands its rows in a received table first. What is received
and not yet taken is then taken one calendar year (UTC) of requests after the
other, by time and then by request id. Responses that land after their year was
taken come behind everything taken before.

A batch is recorded once it is processed. After a stop the batch that was under
way is taken again under its old number, so its processing must replace what it
wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import utc_date
from tidemark.operators import upsert as up
from tidemark.operators.ranking import positions
from tidemark.schema import RESPONSE_SCHEMA
from tidemark.session import new_work_dir, read_parquet_or_none
from tidemark.sources import tables

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("position", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


def read_order(spark: SparkSession, progress: str) -> DataFrame:
    """The responses taken so far, with their position and batch."""
    return up.conform(spark, read_parquet_or_none(spark, f"{progress}/order", merge_schema=False), ORDER_SCHEMA).withColumn(
        "batch", F.col("batch").cast("bigint")
    )


def receive(spark: SparkSession, source: str, progress: str, files_per_batch: int) -> None:
    """Stream everything landed since the last call into the received table."""
    query = (
        tables.landing_stream(spark, source, RESPONSE_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(lambda rows, arrival: rows.write.mode("overwrite").parquet(f"{progress}/received/arrival={arrival}"))
        .option("checkpointLocation", f"{progress}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def take_in_order(
    spark: SparkSession,
    source: str,
    progress: str,
    process: Callable[[DataFrame, int], None] | None = None,
    files_per_batch: int = tables.FILES_PER_BATCH,
) -> None:
    """Take all landed responses in request order; ``process`` gets the rows and number of every batch."""
    receive(spark, source, progress, files_per_batch)
    received = read_parquet_or_none(spark, f"{progress}/received", merge_schema=False)
    if received is None:
        return
    taken = read_order(spark, progress)
    batch, position = taken.agg(F.coalesce(F.max("batch") + 1, F.lit(0)), F.coalesce(F.max("position"), F.lit(0))).first()
    year = F.year(utc_date("requested_at"))
    todo = received.drop("arrival").join(taken.select("request_id"), "request_id", "left_anti").withColumn("_year", year).checkpoint()
    for (part,) in todo.select("_year").distinct().orderBy("_year").collect():
        rows = todo.where(F.col("_year") == part).drop("_year")
        if process:
            process(rows, batch)
        hours = rows.select("request_id", "report_date", "requested_at", F.floor(F.unix_seconds("requested_at") / 3600).alias("_hour"))
        ranked = positions(hours, "_hour", ["requested_at", "request_id"]).withColumn("position", F.col("position") + F.lit(position)).drop("_hour")
        ranked.write.mode("overwrite").parquet(f"{progress}/order/batch={batch}")
        batch, position = batch + 1, position + rows.count()


def stream_ingest_order_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The order in which the streaming ingest takes the landed responses, from where its last run ended."""
    progress = f"{work_dir or new_work_dir(spark, 'stream-order')}/progress"
    take_in_order(spark, tables.stream_path(data_dir, "api_responses"), progress)
    return read_order(spark, progress)
