"""Run the day-by-day backfill upsert while the first attempt of every input task fails.

Used by test_resilience.py in its own process, because task retries need a
session started with a retry count (``local[N,M]``).
"""

import os
import sys
import tempfile
import uuid

from pyspark import TaskContext

from tidemark.plans import fact
from tidemark.session import build_session
from tidemark.sources import tables


def make_flaky(marker_dir: str):
    def flaky(batches):
        """Fails the first attempt of each task after it has read rows (a made-up failure for the test)."""
        for pdf in batches:
            if TaskContext.get().attemptNumber() == 0:
                open(os.path.join(marker_dir, uuid.uuid4().hex), "w").close()
                raise RuntimeError("executor lost (simulated)")
            yield pdf

    return flaky


def main(data_dir: str, out_flaky: str, out_clean: str) -> None:
    spark = build_session("local[2,3]", "retry-test", {"spark.sql.shuffle.partitions": "4"})
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retry-ckpt-"))
    raw = tables.price_loads(spark, data_dir)
    markers = tempfile.mkdtemp(prefix="retry-markers-")
    shaky = raw.mapInPandas(make_flaky(markers), raw.schema)
    fact.write_backfill(spark, fact.dedupe_latest(shaky, fact.FACT_INPUT), out_flaky)
    fact.write_backfill(spark, fact.dedupe_latest(raw, fact.FACT_INPUT), out_clean)
    a = fact.read_fact(spark, out_flaky)
    b = fact.read_fact(spark, out_clean)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    failed = len(os.listdir(markers))
    assert failed > 0
    print("RETRY-OK", a.count(), "failed attempts:", failed)


if __name__ == "__main__":
    main(*sys.argv[1:4])
