"""Text quality by a vote of the most similar labelled texts.

A text becomes counts of byte trigrams, once as written and once reduced to
the shape of its characters, so that layout junk looks alike in every
language, and the share of words that repeat the word before them. A truncated singular value decomposition of a bounded sample of
labelled texts gives a latent space of ``DIMENSIONS``. Every document is
projected into it, compared with all sampled texts by exact cosine products,
block by block, and scored by its nearest ones, weighted by similarity.

Only the text enters a score. The sample is bounded by ``sample_rows``, taken
over all labelled rows in the order of a hash, so the broadcast vectors have a
fixed size however large the corpus is.

Defined results for odd input: null and empty texts get the share of good
texts in the sample, as does everything when no usable label exists (0.5
without any label); rows with a null label are not learned from; repeated rows
are scored alike; an empty table gives an empty result; other columns pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.store import table

BUCKETS = 1024
FEATURES = 2 * BUCKETS + 1
DIMENSIONS = 48
NEIGHBOURS = 15
ACCEPTED = 0.3
#: Documents compared with the sample in one matrix product.
BLOCK = 512

#: Bytes reduced to their shape: a lower-case letter, a capital, a digit, or themselves.
SHAPE = bytes(
    ord("0") if 48 <= b < 58 else ord("A") if 65 <= b < 91 else ord("a") if 97 <= b < 123 or b >= 128 else b for b in range(256)
)


def features(text: str | None) -> np.ndarray:
    """Damped trigram counts of the text and of its shape, each of unit length, then repetition."""
    raw = (text or "").encode("utf-8", "replace")
    out = np.zeros(FEATURES, dtype=np.float32)
    if not raw:
        return out
    for half, data in enumerate((raw, raw.translate(SHAPE))):
        b = np.frombuffer(b" " + data + b" ", dtype=np.uint8).astype(np.uint32)
        code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(22)
        part = np.sqrt(np.bincount(code, minlength=BUCKETS).astype(np.float32))
        out[half * BUCKETS : (half + 1) * BUCKETS] = part / np.linalg.norm(part)
    words = raw.split()
    out[-1] = 2 * sum(map(eq, words, words[1:])) / max(len(words), 1)
    return out


@dataclass
class Voters:
    """Labelled texts in the latent space."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    good: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, good: np.ndarray) -> Voters:
        if not len(counts):
            return cls(np.zeros(FEATURES, np.float32), np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1), np.float32), good)
        mean = counts.mean(axis=0)
        centred = counts - mean
        axes = np.random.default_rng(7).standard_normal((counts.shape[1], min(DIMENSIONS, *counts.shape))).astype(np.float32)
        for _ in range(8):  # subspace iteration towards the leading right singular vectors
            axes, _ = np.linalg.qr(centred.T @ (centred @ axes))
        return cls(mean, axes, _unit(centred @ axes), good)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of good labels among the nearest sampled texts, by similarity."""
        prior = float(self.good.mean()) if len(self.good) else 0.5
        out = np.full(len(counts), prior)
        known = np.flatnonzero(counts.any(axis=1))
        if not len(self.good) or not len(known):
            return out
        cosine = _unit((counts[known] - self.mean) @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.good))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6).astype(np.float64) ** 4
        out[known] = (weight * self.good[near]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(out, 0.0, 1.0)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def held_out(doc_id: Column) -> Column:
    """Whether a row's label is kept for checking and never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_voters(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> Voters:
    """Learn from at most ``sample_rows`` labelled texts that are not held out."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("quality").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [np.float16(features(t)).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "good": batch["good"], "counts": packed})

    rows = (
        docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
        .where("text <> ''")
        .mapInPandas(counts, "doc_id long, good double, counts binary")
        .toPandas().drop_duplicates("doc_id").sort_values("doc_id")
    )
    matrix = np.frombuffer(b"".join(rows["counts"]), dtype=np.float16).astype(np.float32).reshape(-1, FEATURES)
    return Voters.fit(matrix, rows["good"].to_numpy(dtype=np.float64))


def with_score(docs: DataFrame, voters: Voters) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [
                shared.value.score(np.stack([features(t) for t in texts.iloc[at : at + BLOCK]]))
                for at in range(0, len(texts), BLOCK)
            ]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("score", score(F.col("text").cast("string")))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from a score of 0.3)."""
    scored = with_score(docs.select("doc_id", "text"), fit_voters(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the vote rejects, columns unchanged."""
    marked = docs.select(F.struct("*").alias("row"), "text")
    return with_score(marked, fit_voters(docs, labels)).where(F.col("score") >= ACCEPTED).select("row.*")


def quality_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table."""
    return quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
