"""Token totals that are kept up to date by signed changes.

A ledger holds what every committed batch added to the totals by source,
language and tokenizer version: new documents add their tokens, deleted ones
take theirs away, and revised ones do both. Totals are sums over batches, so
they are never counted again from the texts.

A batch is committed once. Each attempt writes rows that carry the number of
rows of the attempt; only an attempt with all its rows counts, and of several
for one batch only the first by name. An attempt that dies half way, or one
that runs twice, therefore changes nothing.

Defined results for odd input: a null text has no tokens; null sources and
languages are groups of their own; a change without an identifier is an
insert; rows repeated within one batch for one identifier count once, the
largest by text, source and language; an empty batch commits nothing; totals of an empty
ledger are an empty table; other
columns are ignored.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import PATTERN, RANKS_FILE, read_ranks
from tidemark.llm.store import stored, table
from tidemark.session import new_work_dir, read_parquet_or_none

GROUP = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
_CODECS: dict[str, tiktoken.Encoding] = {}


def _codec(ranks_path: str) -> tiktoken.Encoding:
    if ranks_path not in _CODECS:
        _CODECS[ranks_path] = tiktoken.Encoding("totals", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
    return _CODECS[ranks_path]


def with_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, source, lang and ``tokens``, the length of the encoded text."""

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks_path)
        for texts in batches:
            yield pd.Series([len(codec.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
        tokens(F.col("text").cast("string")).alias("tokens"),
    )


def _committed(rows: DataFrame) -> DataFrame:
    """Rows of the one attempt that counts for each batch."""
    attempts = rows.groupBy("batch", "attempt").agg(F.count("*").alias("n"), F.max("rows").alias("rows")).where("n = rows")
    return rows.join(attempts.groupBy("batch").agg(F.min("attempt").alias("attempt")), ["batch", "attempt"])


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version; empty before the first batch."""
    rows = read_parquet_or_none(spark, f"{ledger}/totals")
    if rows is None:
        return spark.createDataFrame([], TOTALS)
    sums = _committed(rows).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 OR tokens <> 0")


def commit_batch(ledger: str, batch: int, changes: DataFrame, ranks_path: str, tokenizer: str) -> None:
    """Apply one numbered batch of changes to the ledger; a batch that is committed already is left alone.

    ``changes`` has the columns of documents and ``deleted``: true for a
    document that is gone. Any other row inserts the document or revises what
    an earlier batch said of it. Batches are committed in the order of their
    numbers.
    """
    spark = changes.sparkSession
    done = read_parquet_or_none(spark, f"{ledger}/totals")
    if done is not None and not _committed(done.where(F.col("batch") == batch)).isEmpty():
        return
    attempt = uuid.uuid4().hex
    live = F.coalesce(~F.col("deleted"), F.lit(True))
    text = F.when(live, F.col("text").cast("string"))
    named = changes.select("doc_id", "source", "lang", text.alias("text"), live.alias("live"))
    counted = with_tokens(named.withColumn("doc_id", F.struct("doc_id", "live")), ranks_path)
    now = counted.select("doc_id.doc_id", "doc_id.live", "source", "lang", "tokens", F.lit(tokenizer).alias("tokenizer"))
    known = now.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.struct("live", "tokens", *GROUP)).alias("s")).select("doc_id", "s.*")
    now = stored(known.unionByName(now.where("doc_id IS NULL").select(known.columns)), "token-changes")

    signed = now.where("live").select(*GROUP, F.lit(1).alias("documents"), "tokens")
    earlier = read_parquet_or_none(spark, f"{ledger}/documents")
    if earlier is not None and done is not None:
        valid = _committed(done).select("batch", "attempt").distinct()
        last = (
            earlier.where(F.col("tokenizer") == tokenizer).join(valid, ["batch", "attempt"]).join(now.select("doc_id"), "doc_id", "left_semi")
            .groupBy("doc_id").agg(F.max(F.struct("batch", "live", "tokens", *GROUP)).alias("s")).select("s.*").where("live")
        )
        signed = signed.unionByName(last.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens")))
    sums = signed.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    label = [F.lit(batch).cast("long").alias("batch"), F.lit(attempt).alias("attempt")]
    now.select("*", *label).write.mode("append").parquet(f"{ledger}/documents")
    sums.select("*", *label, F.count("*").over(Window.partitionBy()).alias("rows")).write.mode("append").parquet(f"{ledger}/totals")


def token_totals_job(
    spark: SparkSession, data_dir: str, ledger: str | None = None, batch: int = 1, tokenizer_dir: str | None = None
) -> DataFrame:
    """Commit the whole ``documents`` table as one batch and return the totals."""
    docs = table(spark, data_dir, "documents").withColumn("deleted", F.lit(False))
    return totals_after({batch: docs}, ledger or new_work_dir(spark, "llm-token-ledger"), tokenizer_dir)


def totals_after(batches: dict[int, DataFrame], ledger: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The totals once the numbered batches of changes are committed, in the order given."""
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    for batch, changes in batches.items():
        commit_batch(ledger, batch, changes, ranks_path, RANKS_FILE.removesuffix(".tiktoken"))
    return totals(next(iter(batches.values())).sparkSession, ledger)
