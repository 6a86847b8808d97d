"""The daily fact schedule as a stream over raw rows.

Each micro-batch first lands its rows in a "received" table, partitioned by
month and batch id (a replayed batch overwrites only its own partitions).
The fact of a date D is what its last load saw: only rows loaded at or before
T_D count, the latest load time of any received row dated D.

A row can therefore change its own date and, if it arrives out of order, any of
the seven dates after it whose T_D already covers it. Just these dates are
recomputed and upserted, from the months around them. So neither the order in
which rows land nor where micro-batches end changes the final fact, and
replaying a batch after a restart rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import upsert as up
from tidemark.operators.asof import fact_as_of, landed_day_targets
from tidemark.operators.windows import LOOKBACK_DAYS
from tidemark.schema import FACT_KEY, RAW_SCHEMA
from tidemark.session import new_work_dir
from tidemark.sources import tables


def update_batch(spark: SparkSession, batch: DataFrame, batch_id: int, received_path: str, fact_path: str) -> None:
    """Land one micro-batch, then recompute and upsert the dates that its rows change."""
    landed = up.with_partition(batch).withColumn("batch", F.lit(batch_id))
    (
        landed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(up.PARTITION_COL, "batch")
        .parquet(received_path)
    )
    reach = F.explode(F.sequence("report_date", F.date_add("report_date", LOOKBACK_DAYS)))
    reached = batch.select(reach.alias("target_date"), "loaded_at").groupBy("target_date").agg(F.min("loaded_at").alias("first_new")).cache()
    seen = F.explode(F.sequence(F.date_sub("target_date", LOOKBACK_DAYS), F.col("target_date")))
    near = reached.select(seen.alias("report_date")).distinct()
    months = [r[0] for r in near.select(F.trunc("report_date", "month")).distinct().collect()]  # a few
    if months:
        received = (
            spark.read.parquet(received_path)
            .where(F.col(up.PARTITION_COL).isin(months))
            .drop(up.PARTITION_COL, "batch")
            .join(near, "report_date", "left_semi")
        )
        targets = landed_day_targets(received).join(reached, "target_date").where("cutoff >= first_new").drop("first_new")
        up.upsert(spark, fact_as_of(received, targets), fact_path, FACT_KEY)
    reached.unpersist()


def run_stream_fact_updates(
    spark: SparkSession,
    source: str,
    fact_path: str,
    received_path: str,
    checkpoint_path: str,
    files_per_batch: int = tables.FILES_PER_BATCH,
) -> None:
    landed = tables.landing_stream(spark, source, RAW_SCHEMA, files_per_batch)
    query = (
        landed.writeStream.foreachBatch(lambda df, bid: update_batch(spark, df, bid, received_path, fact_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_fact_updates_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the raw table into the fact below ``work_dir``, from where its last run ended; return the fact."""
    work = work_dir or new_work_dir(spark, "stream-fact")
    run_stream_fact_updates(
        spark, tables.stream_path(data_dir, "price_loads"), f"{work}/fact", f"{work}/received", f"{work}/progress"
    )
    from tidemark.plans.fact import read_fact_or_empty

    return read_fact_or_empty(spark, f"{work}/fact")
