"""Market history: the revisions of every coin-day and a daily index over all coins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.dedupe import LOAD_ORDER, latest_per_key
from tidemark.operators.windows import lags
from tidemark.plans.fact import staged_prices
from tidemark.schema import FACT_KEY, MEASURES
from tidemark.sources import tables

VALUES = list(MEASURES.values())
BASE_INDEX = 100.0


def price_versions(raw: DataFrame) -> DataFrame:
    """Which price, cap and volume of a coin-day were current from when to when.

    A version is an unbroken stretch of loads with the same three values. Of
    rows loaded at the same moment only the one that staging would choose
    counts, and copies are combined before the shuffle.
    """
    moments = latest_per_key(
        raw.where(F.col("id").isNotNull()), [*FACT_KEY, "loaded_at"], LOAD_ORDER[1:], [*FACT_KEY, *VALUES, *LOAD_ORDER]
    )
    series = Window.partitionBy(*FACT_KEY).orderBy("loaded_at")
    values = F.struct(*VALUES)
    begins = moments.withColumn("_same", F.lag(values).over(series).eqNullSafe(values)).where(~F.col("_same"))
    return begins.select(
        *FACT_KEY,
        F.row_number().over(series).alias("version"),
        *VALUES,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(series).alias("valid_to"),
        "load_id",
    )


def market_index(staged: DataFrame) -> DataFrame:
    """Cap-weighted daily growth of all coins, and the index it adds up to.

    A coin counts on a day when it has a positive price on that day and the one
    before and a positive cap on the day before. Only the table of days, one
    row each, is put in order as a whole.
    """
    price, cap = MEASURES["price"], MEASURES["cap"]
    before = lags(staged, {"_date": ("report_date", 1), "_price": (price, 1), "_cap": (cap, 1)}, "id")
    members = before.where(
        (F.col("_date") == F.date_sub("report_date", 1)) & (F.col(price) > 0) & (F.col("_price") > 0) & (F.col("_cap") > 0)
    )
    ratio = F.col(price) / F.col("_price")
    days = members.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col(price) > F.col("_price")).alias("advancers"),
        F.count_if(F.col(price) < F.col("_price")).alias("decliners"),
        (F.sum(ratio * F.col("_cap")) / F.sum("_cap")).alias("growth"),
    )
    so_far = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("index_value", F.lit(BASE_INDEX) * F.exp(F.sum(F.log("growth")).over(so_far)))


# Jobs over a data folder -------------------------------------------------------------------------


def price_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_versions(tables.price_loads(spark, data_dir))


def market_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_index(staged_prices(spark, data_dir, [*FACT_KEY, MEASURES["price"], MEASURES["cap"]]))
