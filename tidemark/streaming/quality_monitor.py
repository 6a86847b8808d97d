"""Running failure counts of the raw table's row rules, per report date.

A stateful streaming aggregation keeps, per report date, the rows seen and
one failure count per rule; the state lives in the checkpoint, so a restart
resumes the counts. Each micro-batch's updated dates are upserted into a
keyed table, so a replayed batch writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import upsert as up
from tidemark.plans.quality import RAW_TABLE, ROW_KINDS, Rule, failing, load_rules
from tidemark.schema import RAW_SCHEMA
from tidemark.session import new_work_dir
from tidemark.sources import tables


def run_stream_quality_monitor(
    spark: SparkSession,
    source: str,
    rules: list[Rule],
    counts_path: str,
    checkpoint_path: str,
    files_per_batch: int = tables.FILES_PER_BATCH,
) -> None:
    row_rules = [r for r in rules if r.table == RAW_TABLE and r.kind in ROW_KINDS]
    landed = tables.landing_stream(spark, source, RAW_SCHEMA, files_per_batch)
    counts = landed.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("rows_seen"),
        *[F.count_if(failing(r)).alias(f"f_{i}") for i, r in enumerate(row_rules)],
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: up.upsert(spark, df, counts_path, ["report_date"]))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_counts(spark: SparkSession, counts_path: str, rules: list[Rule]) -> DataFrame:
    """The stored counts as one row per (report_date, rule)."""
    row_rules = [r for r in rules if r.table == RAW_TABLE and r.kind in ROW_KINDS]
    args = []
    for i, r in enumerate(row_rules):
        args += [F.lit(r.name), F.col(f"f_{i}")]
    counts_schema = T.StructType(
        [T.StructField("report_date", T.DateType()), T.StructField("rows_seen", T.LongType())]
        + [T.StructField(f"f_{i}", T.LongType()) for i in range(len(row_rules))]
    )
    stored = up.conform(spark, up.read_table(spark, counts_path), counts_schema)
    return stored.select(
        "report_date", F.stack(F.lit(len(row_rules)), *args).alias("rule_name", "failures"), "rows_seen"
    ).select("report_date", "rule_name", "rows_seen", "failures")


def stream_quality_monitor_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the raw table through the raw row rules, adding to the counts below ``work_dir``; return the per-day counts."""
    work = work_dir or new_work_dir(spark, "stream-quality")
    rules = load_rules(tables.quality_rules(spark, data_dir))
    run_stream_quality_monitor(spark, tables.stream_path(data_dir, "price_loads"), rules, f"{work}/counts", f"{work}/progress")
    return read_counts(spark, f"{work}/counts", rules)
