"""Relational tables through JDBC: write rows, read a filtered query back.

Reads can be split over ``num_partitions`` range slices of a numeric or
date column so the database is scanned in parallel rather than through
one connection; writes use batched inserts from every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "append",
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    if num_partitions:
        df = df.repartition(num_partitions)
    opts = {**properties, "batchsize": str(batch_size)}
    df.write.mode(mode).jdbc(url, table, properties=opts)


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read the result of ``query``, in parallel slices of ``partition_column`` when given."""
    table = f"({query}) AS q"
    opts = {**properties, "fetchsize": str(fetch_size)}
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
            properties=opts,
        )
    return spark.read.jdbc(url, table, properties=opts)


def roundtrip(
    spark: SparkSession, rows: DataFrame, url: str, table: str, properties: dict[str, str], where: str
) -> DataFrame:
    """Write ``rows`` to ``table`` and read back the rows matching ``where``."""
    write_table(rows, url, table, properties, mode="overwrite")
    return read_query(spark, url, f"SELECT * FROM {table} WHERE {where}", properties)
