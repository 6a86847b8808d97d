r"""Web archives: writing pages as WARC records, and reading archives back.

Records are written uncompressed by Spark's text writer, whose line separator
is the blank line that ends a record. Equal payloads are stored once; the
other pages refer to the record that holds them.

An archive is read in splits of any size. Wherever the magic ``WARC/1.1``
stands, a record may begin, but a page can hold that text too. Each such place
is therefore a candidate: its header says where the next record would begin.
Candidates of a split that lead straight to the next one form a run. Pointer
jumping over the runs, from the start of every file, doubles the distance
covered in each round and keeps only the candidates on the chain, so magic
inside a payload is never taken for a record.

Defined results for odd input: a null page is an empty payload; payloads below
``LEAST_SHARED`` bytes are never shared; rows repeated with one page_id are
archived one by one; white space in a url is written as ``%20``; an empty table gives empty archives; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored, table
from tidemark.session import new_work_dir

MAGIC = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
LEAST_SHARED = 1000


def _record(kind: Column, payload: Column) -> Column:
    """One record without the blank line that ends it."""
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    head = F.concat(
        F.lit(MAGIC), F.lit("WARC-Type: "), kind,
        F.lit("\r\nWARC-Record-ID: <urn:page:"), page,
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.regexp_replace("url", r"\s", "%20"), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nWARC-Payload-Length: "), F.col("bytes").cast("string"),
        F.when(F.col("refers_to").isNull(), "").otherwise(F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(payload).cast("string"),
    )
    return F.concat(head, F.lit("\r\n\r\n"), payload)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``path``.

    Of equal payloads of at least ``LEAST_SHARED`` bytes the page with the
    largest page_id holds the payload.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digest = F.sha1(payload.cast("binary"))
    known = pages.select("page_id", digest.alias("digest"), F.octet_length(payload).alias("bytes"))
    groups = known.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("pages"))
    shared = stored(groups.where("pages > 1").select(F.col("digest").alias("shared_digest"), "holder"), "shared-payloads")
    rows = (
        pages.select("page_id", "url", payload.alias("payload"), digest.alias("digest"), F.octet_length(payload).alias("bytes"))
        .join(shared, F.col("digest") == F.col("shared_digest"), "left")
        .withColumn("refers_to", F.when(F.col("holder") != F.col("page_id"), F.col("holder")))
    )
    revisit = F.col("refers_to").isNotNull()
    record = _record(F.when(revisit, "revisit").otherwise("response"), F.when(revisit, "").otherwise(F.col("payload")))
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every magic: file, split, i (the order in a split) and value."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("i"), "value"
    )


def _parsed(value: Column) -> list[Column]:
    """Header, declared length, and the payload's digest if the whole record is in ``value``."""
    header = F.substring_index(value, "\r\n\r\n", 1)
    declared = F.regexp_extract(header, r"(?i)(?:^|\n)Content-Length: *([0-9]{1,18})", 1).try_cast("long")
    start = F.octet_length(header) + 4
    payload = F.substr(value, F.length(header) + 5, F.length(value) - F.length(header) - 4 - len(RECORD_END))
    whole = F.octet_length(value) == start + declared + len(RECORD_END)
    return [header.alias("header"), (start + declared).alias("content_end"), F.when(whole, F.sha1(payload.cast("binary"))).alias("found_digest")]


def candidates(pieces: DataFrame) -> DataFrame:
    """Every place where a record may begin: file, at, next, run, and what its header says.

    Splits cover a file without gaps and keep its order, so places are running
    sums of lengths, first over the splits of a file and then inside a split.
    """
    read = stored(pieces.select("file", "split", "i", F.octet_length("value").alias("bytes"), *_parsed(F.col("value"))), "archive-pieces")
    length = F.col("bytes") + len(MAGIC)
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = read.groupBy("file", "split").agg(F.sum(length).alias("all"))
    splits = splits.select("file", "split", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("file", "split").orderBy("i")
    at = F.col("start") + F.sum(length).over(inside) - length - len(MAGIC)
    placed = read.join(splits, ["file", "split"]).withColumn("at", at).where("at >= 0")
    following = F.col("at") + len(MAGIC) + F.col("content_end") + len(RECORD_END)
    placed = placed.withColumn("next", following).drop("start", "bytes", "content_end")
    in_order = Window.partitionBy("file", "split").orderBy("at")
    placed = placed.withColumn("led_to", F.lag("next").over(in_order).eqNullSafe(F.col("at")))
    run = F.last(F.when(~F.col("led_to"), F.col("at")), ignorenulls=True).over(in_order)
    return stored(placed.withColumn("run", run).drop("led_to"), "archive-candidates")


def entries(places: DataFrame) -> DataFrame:
    """Where runs may be entered: file, run, at, and ``next``, where the run leads to."""
    runs = places.groupBy("file", "run").agg(F.max_by("next", "at").alias("next"))
    landings = runs.select("file", F.col("next").alias("at")).unionByName(places.where("at = 0").select("file", "at")).distinct()
    return stored(places.select("file", "at", "run").join(landings, ["file", "at"]).join(runs, ["file", "run"]), "archive-entries")


def on_the_chain(links: DataFrame) -> DataFrame:
    """The places (file, at) that are reached from the start of their file.

    ``links`` has file, at and next. Every round joins what is reached with
    jumps that are twice as long as those of the round before.
    """
    jumps = stored(links.where("next IS NOT NULL").select("file", "at", "next"), "archive-jumps")
    reached = stored(links.where("at = 0").select("file", "at").distinct(), "archive-reached")
    count = reached.count()
    while True:
        landed = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        landed = landed.join(links.select("file", "at"), ["file", "at"], "left_semi")
        reached = stored(reached.unionByName(landed).distinct(), "archive-reached")
        if (now := reached.count()) == count:
            return reached
        count = now
        second = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("end"))
        jumps = stored(jumps.join(second, ["file", "next"]).select("file", "at", F.col("end").alias("next")), "archive-jumps")


def _joined_digests(pieces: DataFrame, places: DataFrame, chain: DataFrame) -> DataFrame:
    """Digests of the records whose payload holds magic, from all their pieces: file, at and joined_digest."""
    marked = places.join(chain.withColumn("begins", F.col("at")), ["file", "at"], "left")
    so_far = Window.partitionBy("file").orderBy("at")
    owned = marked.select("file", "split", "i", "at", "found_digest", F.last("begins", ignorenulls=True).over(so_far).alias("record"))
    cut = owned.where("at = record AND found_digest IS NULL").select("file", "record")
    parts = stored(owned.join(cut, ["file", "record"]).select("file", "split", "i", "at", "record"), "archive-parts")
    whole = (
        pieces.join(parts, ["file", "split", "i"]).groupBy("file", "record")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda p: p["value"]), MAGIC).alias("value"))
    )
    return whole.select("file", F.col("record").alias("at"), _parsed(F.col("value"))[2].alias("joined_digest"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The verified records of the archives below ``path``.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to,
    file, at, and ``intact``: whether a stored payload has the declared digest.
    """
    pieces = _pieces(spark, path)
    places = candidates(pieces)
    links = entries(places)
    entered = links.join(on_the_chain(links), ["file", "at"]).select("file", "run", F.col("at").alias("entry"))
    chain = stored(places.join(entered, ["file", "run"]).where("at >= entry").select("file", "at"), "archive-chain")
    records = places.join(chain, ["file", "at"]).join(_joined_digests(pieces, places, chain), ["file", "at"], "left")

    def field(name: str, pattern: str) -> Column:
        return F.regexp_extract("header", rf"(?:^|\n){name}: {pattern}", 1)

    digest = field("WARC-Payload-Digest", "sha1:([0-9a-f]*)")
    return records.select(
        field("WARC-Record-ID", "<urn:page:(-?[0-9]*)>").try_cast("long").alias("page_id"),
        field("WARC-Payload-Length", "([0-9]+)").cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"),
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").try_cast("long").alias("refers_to"),
        "file", "at",
        (F.coalesce("found_digest", "joined_digest") == F.when(field("WARC-Type", "([a-z]+)") == "revisit", F.sha1(F.lit(b""))).otherwise(digest)).alias("intact"),
    )


def web_archive_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Archive the whole ``pages`` table and list the records read back."""
    path = path or new_work_dir(spark, "llm-archives")
    write_archives(table(spark, data_dir, "pages"), path)
    return read_archives(spark, path)
