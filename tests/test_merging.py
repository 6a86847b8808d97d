"""Merging the raw table's files changes no row, whenever it stops."""

import pytest
from pyspark.sql import functions as F

from tidemark.session import new_work_dir
from tidemark.sources import merging, tables

TARGET = 60_000


@pytest.fixture
def loads(spark, odd_dir, sf0001):
    """Raw rows, some of them repeated, in a file for every month and day of loading."""
    raw = tables.price_loads(spark, sf0001).unionByName(tables.price_loads(spark, odd_dir)).where("report_date >= '2025-10-01'")
    path = new_work_dir(spark, "test-loads")
    cut = raw.withColumn("report_month", F.trunc("report_date", "month")).withColumn("day", F.to_date("loaded_at"))
    cut.repartition("report_month", "day").write.partitionBy("report_month", "day").parquet(path)
    return raw, path, new_work_dir(spark, "test-merged")


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_files_are_merged_by_size_and_keep_every_row(spark, loads):
    raw, path, merged = loads
    report = merging.merge_report(spark, path, merged, TARGET).collect()
    assert sum(r.row_count for r in report) == raw.count()
    assert sum(r.files_after for r in report) < sum(r.files_before for r in report) / 3
    assert same_rows(merging.read_merged(spark, path, merged), raw)
    files = merging.table_files(spark, path, merged)
    sizes = files.groupBy("month").agg(F.count_if(F.col("bytes") < TARGET / 2).alias("small"), F.max("bytes").alias("largest")).collect()
    assert all(r.small <= 1 and r.largest <= 2 * TARGET for r in sizes)

    names = {r.path for r in files.collect()}
    merging.merge_files(spark, path, merged, TARGET)
    assert {r.path for r in merging.table_files(spark, path, merged).collect()} == names
    assert merging.replaced_files(spark, merged).count() > 0

    raw.limit(40).withColumn("report_month", F.lit("2025-12-01")).withColumn("report_date", F.lit("2025-12-05").cast("date")).write.mode(
        "append"
    ).partitionBy("report_month").parquet(path)
    assert merging.read_merged(spark, path, merged).count() == raw.count() + 40  # a later load is seen before it is merged


def test_every_merged_file_has_a_task_of_its_own(spark, loads):
    _, path, merged = loads
    merging.merge_files(spark, path, merged, TARGET)
    written = [r.path for r in merging.table_files(spark, path, merged).where(F.col("path").contains(merged)).collect()]
    tasks = {(p.split("/report_month=")[0], p.rsplit("/part-", 1)[1].split("-")[0]) for p in written}
    assert len(tasks) == len(written) > 2


def test_large_files_are_split(spark, loads):
    raw, _, merged = loads
    path = new_work_dir(spark, "test-large")
    one = raw.withColumn("report_date", F.lit("2025-12-05").cast("date"))
    one = one.unionByName(one.withColumn("name", F.concat("name", F.lit("x")))).withColumn("row_id", F.uuid())
    one = one.checkpoint()
    one.coalesce(1).withColumn("report_month", F.lit("2025-12-01")).write.partitionBy("report_month").parquet(path)
    size = merging.table_files(spark, path, merged).first().bytes
    merging.merge_files(spark, path, merged, size // 4)
    files = merging.table_files(spark, path, merged).collect()
    assert len(files) > 1 and max(f.bytes for f in files) <= size // 2
    assert same_rows(merging.read_merged(spark, path, merged), one)


def test_a_stop_before_the_record_changes_nothing(spark, loads, monkeypatch):
    raw, path, merged = loads
    listed = merging._listed

    def stop(spark, folder):
        if folder.startswith(merged):
            raise InterruptedError("stopped after the new files were written")
        return listed(spark, folder)

    monkeypatch.setattr(merging, "_listed", stop)
    with pytest.raises(InterruptedError):
        merging.merge_files(spark, path, merged, TARGET)
    monkeypatch.undo()
    assert merging.replaced_files(spark, merged).isEmpty()
    assert same_rows(merging.read_merged(spark, path, merged), raw)
    merging.merge_files(spark, path, merged, TARGET)
    assert same_rows(merging.read_merged(spark, path, merged), raw)


def test_an_empty_table(spark, loads):
    raw, _, merged = loads
    path = new_work_dir(spark, "test-empty")
    raw.limit(0).write.parquet(path)
    merging.merge_files(spark, path, merged)
    assert merging.read_merged(spark, path, merged).count() == 0
