"""Merging the many small files of the raw table into few large ones.

Daily loads leave a file for every month and load. ``merge_files`` writes the
rows of files that are too small, or too large, anew into a folder of its own
beside the table, and then records in one file which files took the place of
which. Readers go by these records, so they see a month either as it was or as it
is after merging. A stop before the record leaves everything as it was, and the
next call does the work again.

Replaced files are never removed here. ``replaced_files`` lists them for whoever
owns the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.schema import RAW_SCHEMA

TARGET_BYTES = 128 << 20
RECORD = "month date, path string, bytes long, added boolean"


def _listed(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet files below a month-partitioned folder: month, path and bytes."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    month = F.regexp_extract("path", r"report_month=(\d{4}-\d{2}-\d{2})", 1)
    return files.select(F.when(month != "", month).cast("date").alias("month"), "path", F.col("length").alias("bytes"))


def _records(spark: SparkSession, merged_path: str) -> DataFrame:
    """All records of finished merges; the folder is made if there is none yet."""
    path = f"{merged_path}/records"
    spark.createDataFrame([], RECORD).write.mode("ignore").parquet(path)
    return spark.read.schema(RECORD).parquet(path)


def replaced_files(spark: SparkSession, merged_path: str) -> DataFrame:
    """Files that no reader needs any more: month, path and bytes."""
    return _records(spark, merged_path).where(~F.col("added")).drop("added")


def table_files(spark: SparkSession, raw_path: str, merged_path: str) -> DataFrame:
    """The files that hold the table now: month, path and bytes."""
    records = _records(spark, merged_path)
    written = _listed(spark, raw_path).unionByName(records.where("added").drop("added"))
    return written.join(records.where(~F.col("added")).select("path"), "path", "left_anti").select("month", "path", "bytes")


def _rows(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The rows of the listed files. Only their names pass through the driver."""
    paths = [r.path for r in files.select("path").toLocalIterator()]
    return spark.read.schema(RAW_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], RAW_SCHEMA)


def read_merged(spark: SparkSession, raw_path: str, merged_path: str) -> DataFrame:
    """The raw table with every row once, whether its file was merged or not."""
    return _rows(spark, table_files(spark, raw_path, merged_path))


def files_by_month(spark: SparkSession, raw_path: str, merged_path: str) -> DataFrame:
    """How many files hold each month now."""
    return table_files(spark, raw_path, merged_path).groupBy("month").agg(F.count("*").alias("files"))


def merge_files(spark: SparkSession, raw_path: str, merged_path: str, target_bytes: int = TARGET_BYTES) -> None:
    """Bring every month's files to about ``target_bytes``.

    Afterwards at most one file of a month is smaller than half of that, and none
    is larger than twice that. Months that are so already are left alone. As
    merged rows compress better, the new files are measured and merged again
    where they came out too small.
    """
    small, large = F.col("bytes") < target_bytes / 2, F.col("bytes") > 2 * target_bytes
    before = None
    while True:
        off = table_files(spark, raw_path, merged_path).where(small | large).checkpoint()
        months = (
            off.groupBy("month").agg(
                F.count_if(small).alias("small"), F.coalesce(F.max(F.when(large, F.col("bytes"))), F.lit(0)).alias("largest"),
                F.greatest(F.lit(1), F.round(F.sum("bytes") / target_bytes)).cast("int").alias("parts"),
            )
            .where("small > 1 OR largest > 0").checkpoint()
        )
        left = tuple(months.agg(F.sum("small"), F.max("largest")).first())
        if left == (None, None) or (before and left >= before):  # done, or single rows are larger than a file should be
            return
        before = left
        months = months.select(F.col("month").alias("of_month"), "parts")
        _replace(spark, off.join(months, F.col("month").eqNullSafe(F.col("of_month")), "left_semi"), months, merged_path)


def _replace(spark: SparkSession, files: DataFrame, months: DataFrame, merged_path: str) -> None:
    """Write the rows of ``files`` anew, in the given number of parts a month, and record the change.

    Each part is written by a task of its own.
    """
    run = f"{merged_path}/files/{uuid.uuid4().hex[:12]}"
    rows, total = _rows(spark, files), months.agg(F.sum("parts")).first()[0]
    earlier = Window.orderBy("of_month").rowsBetween(Window.unboundedPreceding, -1)  # one row a month
    months = months.withColumn("_first", F.coalesce(F.sum("parts").over(earlier), F.lit(0)))
    row = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    rows = rows.select("*", row.alias("_row")).join(months, F.trunc("report_date", "month").eqNullSafe(F.col("of_month")))
    rows = rows.withColumn("part", F.pmod("_row", "parts")).withColumnRenamed("of_month", "report_month").drop("_row", "parts")
    task = (F.col("_first") + F.col("part")).cast("int")
    (
        rows.repartitionById(total, task).drop("_first").sortWithinPartitions("report_month", "part", "id", "report_date")
        .write.partitionBy("report_month", "part").parquet(run)
    )
    change = _listed(spark, run).withColumn("added", F.lit(True)).unionByName(files.withColumn("added", F.lit(False)))
    change.coalesce(1).write.mode("append").parquet(f"{merged_path}/records")  # one file, so readers see all of it or nothing


def merge_report(spark: SparkSession, raw_path: str, merged_path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge, and tell per month: the rows read back, and its files before and after."""
    before = files_by_month(spark, raw_path, merged_path).withColumnRenamed("files", "files_before").checkpoint()
    merge_files(spark, raw_path, merged_path, target_bytes)
    after = files_by_month(spark, raw_path, merged_path).withColumnRenamed("files", "files_after")
    rows = read_merged(spark, raw_path, merged_path).groupBy(F.trunc("report_date", "month").alias("month")).agg(F.count("*").alias("row_count"))
    return rows.join(before, "month").join(after, "month").select("month", "row_count", "files_before", "files_after")
