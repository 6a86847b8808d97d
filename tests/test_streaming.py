"""Streaming jobs: exactly-once ingest, fact updates and quality counts survive stops."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keys import KEYS
from oracle import assert_same, duck
from tidemark.operators.asof import fact_as_of, landed_day_targets
from tidemark.plans import fact as fact_plan
from tidemark.plans.quality import load_rules
from tidemark.session import new_work_dir
from tidemark.sources import tables
from tidemark.streaming import check_sql, fact_updates, ingest, quality_monitor, request_order


def land_in_parts(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order; returns the file folders in order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, *df.columns[:1])))
    out = []
    for p in range(1, parts + 1):
        path = f"{folder}/part{p}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def copy_files(spark, src_folders, landing):
    for i, src in enumerate(src_folders):
        spark.read.parquet(src).coalesce(1).write.mode("overwrite").parquet(f"{landing}/p{i}")


@pytest.fixture(scope="module")
def responses(spark, sf0001):
    return tables.api_responses(spark, sf0001).cache()


def test_stream_fact_updates_match_batch_and_survive_restart(spark, sf0001):
    raw = tables.price_loads(spark, sf0001).cache()
    work = new_work_dir(spark, "test-stream-fact")
    parts = land_in_parts(raw, "loaded_at", 3, f"{work}/parts")
    copy_files(spark, parts[:1], f"{work}/land")
    fact_updates.run_stream_fact_updates(spark, f"{work}/land/*", f"{work}/fact", f"{work}/recv", f"{work}/ck", 1)
    for i, src in enumerate(parts[1:]):
        spark.read.parquet(src).coalesce(1).write.parquet(f"{work}/land/p{i + 1}")
    fact_updates.run_stream_fact_updates(spark, f"{work}/land/*", f"{work}/fact", f"{work}/recv", f"{work}/ck", 1)
    streamed = fact_plan.read_fact(spark, f"{work}/fact")
    batch = fact_as_of(raw, landed_day_targets(raw))
    assert_same(streamed, batch.toPandas(), ["id", "report_date"], rel=1e-12)


def test_stream_quality_counts_survive_restart(spark, sf0001):
    raw = tables.price_loads(spark, sf0001).cache()
    rules = load_rules(tables.quality_rules(spark, sf0001))
    work = new_work_dir(spark, "test-stream-quality")
    parts = land_in_parts(raw, "loaded_at", 3, f"{work}/parts")
    copy_files(spark, parts[:2], f"{work}/land")
    quality_monitor.run_stream_quality_monitor(spark, f"{work}/land/*", rules, f"{work}/counts", f"{work}/ck", 1)
    spark.read.parquet(parts[2]).coalesce(1).write.parquet(f"{work}/land/p2")
    quality_monitor.run_stream_quality_monitor(spark, f"{work}/land/*", rules, f"{work}/counts", f"{work}/ck", 1)
    got = quality_monitor.read_counts(spark, f"{work}/counts", rules)
    per_day = raw.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("rows_seen"),
        F.count_if(F.col("id").isNull()).alias("raw_id_not_null"),
        F.count_if(F.col("market_data__current_price__usd").isNull()).alias("raw_price_not_null"),
    )
    expected = per_day.select(
        "report_date",
        F.stack(F.lit(2), F.lit("raw_id_not_null"), "raw_id_not_null", F.lit("raw_price_not_null"), "raw_price_not_null").alias("rule_name", "failures"),
        "rows_seen",
    ).select("report_date", "rule_name", "rows_seen", "failures")
    assert_same(got, expected.toPandas(), ["report_date", "rule_name"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_request_order_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(request_order.stream_ingest_order_job(spark, data_dir), duck(data_dir, check_sql("stream_ingest_order")), KEYS["stream_ingest_order"])


def test_request_order_survives_a_stop(spark, responses):
    """The third batch fails on the first run; the second run takes it again, under the same number."""
    work, seen = new_work_dir(spark, "test-order"), []
    responses.repartition(3).write.parquet(f"{work}/land")

    def process(rows, batch):
        seen.append(batch)
        if len(seen) == 3:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        request_order.take_in_order(spark, f"{work}/land", f"{work}/progress", process)
    request_order.take_in_order(spark, f"{work}/land", f"{work}/progress", process)
    assert seen[:4] == [0, 1, 2, 2] and seen[3:] == list(range(2, len(seen) - 1))
    order = [(r.requested_at, r.request_id) for r in request_order.read_order(spark, f"{work}/progress").orderBy("position").collect()]
    assert order == sorted((r.requested_at, r.request_id) for r in responses.collect())


def test_order_of_landing_does_not_change_the_streamed_fact(spark, sf0001):
    """Rows land in five shuffled files, each a micro-batch, far from the order of their loads."""
    raw = tables.price_loads(spark, sf0001).where("report_date >= '2024-07-01'")
    work = new_work_dir(spark, "test-stream-order")
    land_in_parts(raw.withColumn("_shuffled", F.xxhash64("row_id", "loaded_at")), "_shuffled", 5, f"{work}/land")
    fact_updates.run_stream_fact_updates(spark, f"{work}/land/*", f"{work}/fact", f"{work}/recv", f"{work}/ck", 1)
    streamed = fact_plan.read_fact(spark, f"{work}/fact")
    whole = fact_as_of(raw, landed_day_targets(raw))
    assert streamed.count() == whole.count() > 50
    assert_same(streamed, whole.toPandas(), ["id", "report_date"])
