import hashlib
import os
import random
from collections import defaultdict

from tidemark.llm import warc

PAGES = "page_id long, url string, html string, digest string, bytes long"


def expected(rows):
    holder = defaultdict(lambda: None)
    for page_id, html in rows:
        data = (html or "").encode()
        if len(data) >= 1000:
            holder[data] = max(page_id, holder[data] if holder[data] is not None else page_id)
    out = {}
    for page_id, html in rows:
        data = (html or "").encode()
        held = holder[data]
        other = held if held is not None and held != page_id else None
        out[page_id] = (len(data), hashlib.sha1(data).hexdigest(), "response" if other is None else "revisit", other)
    return out


def found(df):
    rows = df.collect()
    assert all(r.intact for r in rows)
    return {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}, len(rows)


def test_round_trip_of_pages(spark, sf001):
    rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    got, count = found(warc.web_archive_job(spark, sf001))
    assert got == expected(rows) and count == len(rows)


def test_magic_inside_payloads_is_not_a_record(spark, tmp_path):
    # Made-up pages that quote whole archive records, cut at many places by small splits.
    fake = warc.MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rng = random.Random(2)
    rows = [(i, rng.choice(["", "x", fake]) + "é" * rng.randrange(900) + rng.choice([fake * 3, warc.MAGIC, "", "\r\n\r\n"])) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "long " * 60_000), (503, "long " * 60_000), (504, "long " * 60_000)]
    pages = spark.createDataFrame([(i, "http://a/b c\r\nd", h, "x", 1) for i, h in rows], PAGES)
    path = str(tmp_path / "archives")
    warc.write_archives(pages.coalesce(3), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        got, count = found(warc.read_archives(spark, path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == expected(rows) and count == len(rows)
    assert any(os.path.getsize(os.path.join(path, f)) > 10_000 for f in os.listdir(path))


def test_repeated_rows_and_an_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(7, None, "y" * 2000, "", 0)] * 2 + [(3, "u", "y" * 2000, "", 0)], PAGES)
    warc.write_archives(pages, str(tmp_path / "a"))
    rows = sorted((r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, str(tmp_path / "a")).collect())
    assert rows == [(3, "revisit", 7), (7, "response", None), (7, "response", None)]
    warc.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0
