"""Token totals per source, kept up to date from batches of document changes.

Two tables are kept below one folder. ``documents`` logs what every batch left
of each document it changed. ``totals`` holds the documents and tokens of every
source after every batch. A batch adds the difference between what it left and
what stood there before; texts of earlier batches are never read again.

A call applies the batches that are newer than all logged ones, so a batch that
is delivered again changes nothing. Totals are written last, for every logged
batch that has none yet; a call after a stop therefore goes on where it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import new_work_dir, read_parquet_or_none
from tidemark.sources import tables

TOKEN = r"[^ \t\n\r]+"
TOTALS_SCHEMA = "committed_at timestamp, source string, documents bigint, tokens bigint"


def log_changes(changes: DataFrame, folder: str) -> None:
    """Log the last change of every document in every batch that is newer than the log."""
    logged = read_parquet_or_none(changes.sparkSession, f"{folder}/documents")
    last = None if logged is None else logged.agg(F.max("committed_at")).first()[0]
    if last is not None:
        changes = changes.where(F.col("committed_at") > F.lit(last))
    tokens = F.coalesce(F.regexp_count("text", F.lit(TOKEN)), F.lit(0)).cast("long")
    state = F.struct("change_id", (~F.col("deleted")).alias("stored"), "source", tokens.alias("tokens"))
    newest = changes.groupBy("committed_at", "doc_id").agg(F.max(state).alias("now")).select("committed_at", "doc_id", "now.stored", "now.source", "now.tokens")
    newest.write.mode("append").parquet(f"{folder}/documents")


def add_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Store the totals of every logged batch that has none yet; returns all totals."""
    log = spark.read.parquet(f"{folder}/documents")
    done = read_parquet_or_none(spark, f"{folder}/totals")
    last = None if done is None else done.agg(F.max("committed_at")).first()[0]
    new = F.lit(True) if last is None else F.col("committed_at") > F.lit(last)

    history = Window.partitionBy("doc_id").orderBy("committed_at")
    steps = log.join(log.where(new).select("doc_id").distinct(), "doc_id", "left_semi").withColumn(
        "was", F.lag(F.struct("stored", "source", "tokens")).over(history)
    ).where(new)
    signed = steps.where("stored").select("committed_at", "source", F.lit(1).alias("documents"), "tokens").unionByName(
        steps.where("was.stored").select("committed_at", "was.source", F.lit(-1).alias("documents"), (-F.col("was.tokens")).alias("tokens"))
    )
    if last is not None:  # the totals so far open the sums of the new batches
        signed = signed.unionByName(done.where(F.col("committed_at") == F.lit(last)))
    changed = signed.groupBy("committed_at", "source").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))

    # Batches are few: one row each. A source keeps its totals until the next batch that changes it.
    batches = log.where(new).select("committed_at").distinct()
    if last is not None:
        batches = batches.unionByName(spark.range(1).select(F.lit(last).alias("committed_at")))
    batches = batches.withColumn("batch", F.row_number().over(Window.orderBy("committed_at"))).checkpoint()
    count = batches.count()
    by_source = Window.partitionBy("source").orderBy("batch")
    so_far = by_source.rowsBetween(Window.unboundedPreceding, 0)
    totals = (
        changed.join(batches, "committed_at")
        .select("source", "batch", *[F.sum(c).over(so_far).alias(c) for c in ("documents", "tokens")], F.lead("batch", 1, count + 1).over(by_source).alias("until"))
        .where("documents > 0")
        .select("source", "documents", "tokens", F.explode(F.sequence("batch", F.col("until") - 1)).alias("batch"))
        .join(batches, "batch").where(new)
    )
    totals.select("committed_at", "source", "documents", "tokens").write.mode("append").parquet(f"{folder}/totals")
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{folder}/totals")


def token_changes_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply the stored document changes to the totals below ``folder`` (fresh by default) and return all totals."""
    folder = folder or new_work_dir(spark, "token-totals")
    log_changes(tables.document_changes(spark, data_dir), folder)
    return add_totals(spark, folder)
