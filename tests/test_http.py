"""The HTTP snapshot fetch, with a transport made up for the test (no network, no server)."""

import datetime as dt
import uuid

from oracle import plan_text
from tidemark.plans.ingest import fetch_with_retries_job


def test_retried_requests_are_not_sent_to_every_task(spark, sf0001):
    """They come from a few coins and two dates, but may be many."""
    plan = plan_text(fetch_with_retries_job(spark, sf0001))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
