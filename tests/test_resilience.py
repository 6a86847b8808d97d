"""Jobs survive failed task attempts: a retried upsert writes each row once."""

import os
import subprocess
import sys

from tidemark.session import new_work_dir


def test_backfill_upsert_survives_failed_attempts(spark, sf0001):
    here = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(here)
    out = new_work_dir(spark, "test-retry")
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run(
        [sys.executable, os.path.join(here, "retry_job.py"), sf0001, f"{out}/flaky", f"{out}/clean"],
        capture_output=True, text=True, timeout=900, env=env, cwd=root,
    )
    assert "RETRY-OK" in done.stdout, done.stdout[-2000:] + done.stderr[-4000:]
