"""Readers for the stored tables, always with an explicit schema.

A table ``name`` lives at ``<data_dir>/<name>.parquet`` (a file or a folder
of files). Reading with a declared schema skips inference and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.schema import TABLE_SCHEMAS

#: Files that a stream reads between two saves of its progress.
FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def price_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_loads")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def coin_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coin_registry")


def daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_runs")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quality_rules")


def search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_grid")


def document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "document_changes")


def stream_path(data_dir: str, name: str) -> str:
    """The table path written as a glob that matches exactly that table.

    The file stream source only accepts folders or patterns; a pattern lets
    it read a table stored as one file as well as one stored as a folder.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def landing_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The Parquet files below ``source`` as a stream; progress is saved after every ``files_per_batch`` files."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
