"""Keyed writes on date-keyed Parquet tables, partitioned by month.

Tables are partitioned by ``report_month`` (the first day of the row's
month), derived from ``report_date``: a day-by-day layout would turn seven
years into thousands of tiny folders, while a month keeps partition pruning
for daily jobs and a sane file count.

Parquet has no ``MERGE``; a keyed upsert here is:

1. read only the stored months the batch touches (static partition pruning
   from the batch's distinct months, which are calendar-bounded and few);
2. anti-join them with the batch keys (a NULL key never matches);
3. union the batch in by name, allowing new and missing columns;
4. cut the lineage with a reliable ``checkpoint()`` so the result no longer
   reads the files it is about to replace;
5. overwrite just those months (dynamic partition overwrite), range-clustered
   by (month, keys) so a big month is split over many tasks while each task
   writes few files.

A small record of the table's columns lies beside the months, in ``_columns``.
Upserts and appends renew it when they bring new columns, and reads take it
instead of the schemas of all files; files without a column read NULL in it.

Untouched months are never read or rewritten. The write is not atomic across
partitions, so one writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import functools
import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import date_lit
from tidemark.session import read_parquet_or_none

PARTITION_COL = "report_month"
DATE_COL = "report_date"
RECORD = "_columns"


def all_not_null(columns: Sequence[str]) -> Column:
    return functools.reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def order_columns(df: DataFrame, column_order: Sequence[str] | None) -> DataFrame:
    """Put known columns in ``column_order`` first, any others after them."""
    if not column_order:
        return df
    first = [c for c in column_order if c in df.columns]
    rest = [c for c in df.columns if c not in first]
    return df.select(*first, *rest)


def conform(spark: SparkSession, df: DataFrame | None, schema: T.StructType) -> DataFrame:
    """``df`` with every column of ``schema`` it lacks added as a typed NULL
    (an absent table reads as empty), known columns first in schema order."""
    if df is None:
        return spark.createDataFrame([], schema)
    for f in schema.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return order_columns(df, [f.name for f in schema.fields])


def with_partition(df: DataFrame, date_col: str = DATE_COL) -> DataFrame:
    return df.withColumn(PARTITION_COL, F.trunc(F.col(date_col), "month"))


def read_table(
    spark: SparkSession,
    path: str,
    column_order: Sequence[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    date_col: str = DATE_COL,
) -> DataFrame | None:
    """Read a stored table, optionally only days start..end.

    Day bounds are applied to the month partition column too, so only the
    needed folders are listed and scanned.
    """
    df = _stored(spark, path)
    if df is None:
        return None
    if start is not None:
        s = date_lit(start)
        df = df.where((F.col(PARTITION_COL) >= F.trunc(s, "month")) & (F.col(date_col) >= s))
    if end is not None:
        e = date_lit(end)
        df = df.where((F.col(PARTITION_COL) <= F.trunc(e, "month")) & (F.col(date_col) <= e))
    return order_columns(df.drop(PARTITION_COL), column_order)


def stored_columns(spark: SparkSession, path: str) -> T.StructType | None:
    """The newest record of a table's columns, None if it has none."""
    try:
        newest = spark.read.schema("version int, columns string").json(f"{path}/{RECORD}").orderBy(F.desc("version")).first()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None
    return newest and T.StructType.fromJson(json.loads(newest.columns))


def record_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Add columns that the record lacks. Versions are only ever added, so a stop leaves the last one readable."""
    known = stored_columns(spark, path)
    fields = list(known.fields) if known else []
    new = [T.StructField(f.name, f.dataType) for f in schema.fields if f.name not in {k.name for k in fields}]
    if new:
        row = (len(fields) + len(new), T.StructType(fields + new).json())
        spark.createDataFrame([row], "version int, columns string").coalesce(1).write.mode("append").json(f"{path}/{RECORD}")


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The whole table by its recorded columns, or by the schemas of all files if it has no record."""
    schema = stored_columns(spark, path)
    return read_parquet_or_none(spark, path, merge_schema=True) if schema is None else spark.read.schema(schema).parquet(path)


def _clustered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(F.col(PARTITION_COL), *[F.col(k) for k in keys if k != PARTITION_COL])


def overwrite(df: DataFrame, path: str, keys: Sequence[str] = ("id",), date_col: str = DATE_COL) -> None:
    """Replace the whole table.

    The rows are checkpointed first: range clustering samples its input
    before the write reads it, and without the cut both would recompute the
    rows from their sources.
    """
    rows = with_partition(df, date_col).checkpoint()
    writer = _clustered(rows, keys).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(PARTITION_COL).parquet(path)
    record_columns(df.sparkSession, path, rows.schema)


def append(df: DataFrame, path: str, date_col: str | None = DATE_COL) -> None:
    """Append rows; earlier files are never touched.

    Rows of a month are gathered first, so a load adds few files per month.
    """
    if date_col:
        rows = with_partition(df, date_col)
        if stored_columns(df.sparkSession, path):
            record_columns(df.sparkSession, path, rows.schema)
        rows.hint("rebalance", PARTITION_COL).write.mode("append").partitionBy(PARTITION_COL).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    date_col: str = DATE_COL,
) -> int:
    """Merge ``batch`` into the table at ``path`` on ``keys``.

    Stored rows whose key the batch holds are replaced; every other stored
    row, including rows of other coins on the same days, is kept. Columns the
    batch adds are added to the table (older rows read NULL); columns it lacks
    read NULL in its rows. Returns the number of month partitions rewritten.
    """
    batch = with_partition(batch, date_col).checkpoint()
    stored = _stored(spark, path)
    if stored is None:
        _clustered(batch, keys).write.mode("overwrite").partitionBy(PARTITION_COL).parquet(path)
        record_columns(spark, path, batch.schema)
        return batch.select(PARTITION_COL).distinct().count()
    months = [r[0] for r in batch.select(PARTITION_COL).distinct().collect()]
    if not months:
        return 0
    touched = stored.where(F.col(PARTITION_COL).isin(months))
    batch_keys = batch.select(*keys).where(all_not_null(keys)).distinct()
    kept = touched.join(batch_keys, list(keys), "left_anti")
    merged = kept.unionByName(batch, allowMissingColumns=True).checkpoint()
    record_columns(spark, path, merged.schema)
    (
        _clustered(merged, keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COL)
        .parquet(path)
    )
    return len(months)

