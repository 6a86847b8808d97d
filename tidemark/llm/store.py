"""Intermediate tables below the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared table and read it back.

    This cuts the lineage, so a lost executor costs one stage, and it gives
    Spark the table's true size: a join with it is broadcast only below the
    session's threshold and is shuffled beyond it.
    """
    path = new_work_dir(df.sparkSession, f"llm-{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with a ``row`` number of its own that stays the same on every read."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(docs[c] for c in docs.columns)).alias("doc")), "rows")
