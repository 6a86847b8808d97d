"""Exact deduplication by merging digest runs up a tree.

Every input partition makes one run: the distinct text digests it holds, each
with its best identifier and its number of rows. Rounds then merge
neighbouring runs, ``fan_in`` at a time, until one run is left. The verdict of
that run travels back down the same tree to the rows. A text that fills a
third of the corpus is therefore never gathered in one task: on every level a
merged key has at most ``fan_in`` rows.

Defined results for odd input: a null text counts as an empty one; a null
identifier loses to any other and stays only where its whole group has none;
rows repeated with the same identifier count as rows of the group and share
one verdict, though only one of them stays when copies are removed; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.store import numbered, stored, table

#: A text is known by its SHA-256 digest, checked by its length in bytes.
KEY = ["digest", "text_bytes"]

GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _merged(runs: DataFrame) -> DataFrame:
    """One sorted run per run number: distinct texts, best identifier, rows."""
    merged = runs.groupBy("run", *KEY).agg(F.max("best").alias("best"), F.sum("rows").alias("rows"))
    return merged.sortWithinPartitions("run", *KEY)


def exact_groups(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Per row of ``docs``: the identifier that stays for its text, and the group's size.

    Of equal texts the row with the largest ``doc_id`` stays. Returns doc_id,
    keep_id, group_size, kept and text_sha256.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            F.spark_partition_id().alias("run"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
            F.octet_length(text).alias("text_bytes"),
        ),
        "digests",
    )
    levels = [stored(_merged(rows.select("run", *KEY, F.col("doc_id").alias("best"), F.lit(1).cast("long").alias("rows"))), "run-0")]
    last_run = rows.agg(F.max("run")).first()[0] or 0
    while last_run > 0:
        last_run //= fan_in
        above = levels[-1].withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        levels.append(stored(_merged(above), f"run-{len(levels)}"))

    verdict = levels.pop()
    while levels:
        verdict = (
            levels.pop().select("run", *KEY).withColumn("parent", F.floor(F.col("run") / fan_in).cast("int"))
            .join(verdict.withColumnRenamed("run", "parent"), ["parent", *KEY])
            .drop("parent")
        )
    return rows.join(verdict, ["run", *KEY]).select(
        "doc_id",
        F.col("best").alias("keep_id"),
        F.col("rows").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("best")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, that with the largest ``doc_id``, columns unchanged."""
    rows = numbered(docs)
    groups = exact_groups(rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text"))
    dropped = stored(groups.where("not kept").select("doc_id.row"), "copies")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table."""
    return exact_groups(table(spark, data_dir, "documents"))
