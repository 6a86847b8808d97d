"""Near-duplicate documents: an n-gram Jaccard join over a MinHash LSH forest.

A text is the set of its runs of five words. Every tree of the forest orders
the documents by a sequence of MinHash values, so documents that share a
prefix lie under one node. Neighbours in that order show how similar the near
pairs of the corpus are. Prefixes start at ``max_depth`` values and are shortened
until the least similar of these pairs meet in at least one tree with the target
probability. Documents under one node are then compared exactly.

Texts with equal sets are joined once, by one representative. Nodes with the
same members in several trees are compared once. Large nodes are cut into
blocks, and a task compares one pair of blocks, so a family that holds a third
of the corpus is spread over many tasks. A task returns sums and one link a
document, never all its pairs.

Defined results for odd input: words are runs of letters, digits and ``_``
without regard to case; a text of fewer than five words is one run; a text
without any word, such as a null or empty one, is similar to nothing; a null
identifier is a document of its own class; rows repeated with one identifier
count as copies; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.store import numbered, stored, table

WORDS = 5
THRESHOLD = 0.8
TREES = 10
MAX_DEPTH = 6
#: Trees whose neighbours are looked at to see how similar near pairs are.
SEEN_TREES = 3
#: Documents and shingles of a block; a task compares two blocks.
BLOCK_DOCS = 400
BLOCK_SHINGLES = 2_000_000

#: ASCII bytes that end a word become spaces; letters beyond ASCII are kept.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() or b == 95 else 32 for b in range(256))
_ODD = np.random.default_rng(11).integers(1, 1 << 63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words of a text."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES), dtype=np.uint8)
    inside = data != 32
    first = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(first):
        return np.zeros(0, dtype=np.uint64)
    letters = data[inside].astype(np.uint64)
    starts = (np.cumsum(inside) - 1)[first]
    lengths = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _ODD[0], dtype=np.uint64))
    words = _mixed(np.add.reduceat((letters + np.uint64(1)) * powers[place], starts))
    runs = max(len(words) - WORDS + 1, 1)
    total = np.zeros(runs, dtype=np.uint64)
    for i in range(min(WORDS, len(words))):
        total = _mixed(total + words[i : i + runs] * _ODD[i + 1])
    return np.unique(total)


def prefix_depth(trees: int, max_depth: int, threshold: float, recall: float) -> int:
    """The longest prefix at which a pair of similarity ``threshold`` shares a node with probability ``recall``."""
    depth = max_depth
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def signature(sets: np.ndarray, trees: int, depth: int) -> bytes:
    """The labels of a document in all trees, each ``depth`` MinHash values of two bytes."""
    least = np.full(trees * depth, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(sets), 4096):
        scrambled = sets[at : at + 4096, None] * _ODD[None, 16 : 16 + trees * depth]
        least = np.minimum(least, (scrambled ^ (scrambled >> np.uint64(32))).min(axis=0))
    return (_mixed(least) >> np.uint64(48)).astype(">u2").tobytes()


def _label(tree: int | Column, levels: int, max_depth: int) -> Column:
    """The first ``levels`` values of a document's label in one tree."""
    return F.substring("signature", F.lit(tree) * 2 * max_depth + 1, F.lit(2 * levels))


def least_similar(distinct: DataFrame, trees: int, max_depth: int, threshold: float) -> float:
    """The estimated similarity of the least similar near pair among neighbours in the sorted tries.

    The threshold itself if there is no such pair.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(min(trees, SEEN_TREES) - 1)))
    labels = distinct.select("doc_id", "signature", tree.alias("tree"))
    order = ["tree", "label", "doc_id"]
    tries = labels.withColumn("label", _label(F.col("tree"), max_depth, max_depth)).repartitionByRange(*order).sortWithinPartitions(*order)

    def agreeing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_ids, last = np.zeros(0, dtype=np.int64), np.zeros((0, trees * max_depth), dtype=np.uint16)
        for batch in batches:
            ids = np.concatenate([last_ids, batch["doc_id"].to_numpy()])
            values = np.frombuffer(b"".join(batch["signature"]), dtype=np.uint16).reshape(-1, trees * max_depth)
            values = np.concatenate([last, values])
            similar = (values[1:] == values[:-1]).mean(axis=1)
            near = similar[(similar >= threshold) & (ids[1:] != ids[:-1])]  # where two tries meet, a document can follow itself
            if len(near):
                yield pd.DataFrame({"similar": [near.min()]})
            last_ids, last = ids[-1:], values[-1:]

    found = tries.select("doc_id", "signature").mapInPandas(agreeing, "similar double").agg(F.min("similar")).first()[0]
    return threshold if found is None else found


def signatures(docs: DataFrame, trees: int, depth: int) -> DataFrame:
    """Per text with words: doc_id, the digest of its set, the set's size and its signature."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if len(sets := shingles(text)):
                    rows.append((doc_id, hashlib.md5(sets.tobytes()).digest(), len(sets), signature(sets, trees, depth)))
            yield pd.DataFrame(rows, columns=["doc_id", "set_key", "shingles", "signature"])

    return docs.where("doc_id IS NOT NULL").selectExpr("doc_id", "cast(text AS string) AS text").mapInPandas(
        sign, "doc_id long, set_key binary, shingles long, signature binary"
    )


def similar_counts(
    sets: list[np.ndarray], nodes: np.ndarray, tree: int, side: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each document of a unit and the largest position it is connected to.

    ``side`` is 0 or 1 for the two blocks of a unit, which are compared with
    each other, or 2 for a block compared with itself. A pair counts in the
    first tree that joins it.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[code] > 1
    owner, code = owner[shared], (np.cumsum(times > 1) - 1)[code[shared]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    width = 4096
    for at in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        low, high = np.searchsorted(code, [at, at + width])
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[owner[low:high], code[low:high] - at] = 1
        common += present @ present.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    linked &= (side[:, None] != side[None, :]) | (side[:, None] == 2)
    np.fill_diagonal(linked, False)
    for earlier in range(tree):
        linked &= nodes[:, earlier][:, None] != nodes[:, earlier][None, :]
    top = np.arange(len(sets))
    while True:
        reach = np.maximum(top, np.where(linked, top[None, :], -1).max(axis=1))
        if (reach == top).all():
            return linked.sum(axis=1), top
        top = reach


def _shared_nodes(distinct: DataFrame) -> DataFrame:
    """Nodes with two texts or more, each set of members once, and the blocks they are cut into."""
    members = distinct.select("doc_id", "shingles", F.posexplode("nodes").alias("tree", "node"))
    nodes = (
        members.groupBy("tree", "node")
        .agg(
            F.count("*").alias("docs"), F.sum("shingles").alias("all_shingles"), F.max("doc_id").alias("top"),
            F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("mark"),
        )
        .where("docs > 1")
        .groupBy("docs", "all_shingles", "top", "mark").agg(F.min(F.struct("tree", "node")).alias("at"))
    )
    blocks = F.greatest(F.ceil(F.col("docs") / BLOCK_DOCS), F.ceil(F.col("all_shingles") / BLOCK_SHINGLES))
    return members.join(nodes.select("at.*", blocks.cast("int").alias("blocks")), ["tree", "node"]).select(
        "doc_id", F.struct("tree", "node", "blocks").alias("under")
    )


def similar_texts(docs: DataFrame, distinct: DataFrame, threshold: float) -> DataFrame:
    """Compare the texts under each shared node: doc_id, links and top, sums by unit of work."""
    under = stored(_shared_nodes(distinct).groupBy("doc_id").agg(F.collect_list("under").alias("under")), "near-nodes")
    under = under.join(distinct.select("doc_id", "nodes"), "doc_id")
    texts = docs.selectExpr("doc_id", "cast(text AS string) AS text").join(stored(under, "near-members"), "doc_id")
    columns = ["doc_id", "under", "nodes"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[columns].assign(shingles=[shingles(t).tobytes() for t in batch["text"]])

    sets = texts.mapInPandas(
        cut, "doc_id long, under array<struct<tree:int,node:long,blocks:int>>, nodes array<long>, shingles binary"
    )
    own = F.pmod(F.xxhash64("doc_id", "under.node"), F.col("under.blocks")).cast("int")
    units = (
        sets.withColumn("under", F.explode("under"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("under.blocks") - 1)))
        .select(
            F.col("under.tree").alias("tree"), F.col("under.node").alias("node"),
            F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side"),
            "doc_id", "nodes", "shingles",
        )
    )
    key = ["tree", "node", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (tree, *_), unit in _runs(batches, key):
            ids = np.array([row.doc_id for row in unit])
            if (ids == ids[0]).all():
                continue
            found, top = similar_counts(
                [np.frombuffer(row.shingles, dtype=np.uint64) for row in unit],
                np.stack([row.nodes for row in unit]), tree, np.array([row.side for row in unit]), threshold,
            )
            some = found > 0
            yield pd.DataFrame({"doc_id": ids[some], "links": found[some], "top": ids[top[some]]})

    return units.repartition(*key).sortWithinPartitions(*key, "doc_id").mapInPandas(compare, "doc_id long, links long, top long")


def _runs(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[tuple[tuple, list]]:
    """Rows with one key, from batches sorted by it."""
    current, rows = None, []
    for batch in batches:
        for row in batch.itertuples(index=False):
            at = tuple(getattr(row, k) for k in key)
            if at != current:
                if rows:
                    yield current, rows
                current, rows = at, []
            rows.append(row)
    if rows:
        yield current, rows


def near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, trees: int = TREES, max_depth: int = MAX_DEPTH, recall: float = 0.99
) -> DataFrame:
    """Classes of similar texts, one row per row of ``docs`` with an identifier.

    Returns doc_id, class_id (the largest doc_id that is reached over links),
    copies (rows with the same set of shingles), links (other sets similar to
    this one) and kept (whether this row stands for its class).
    """
    signed = stored(signatures(docs, trees, max_depth), "near-signed")
    sets = stored(
        signed.groupBy("set_key").agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.max("shingles").alias("shingles")),
        "near-sets",
    )
    distinct = stored(signed.drop("shingles", "set_key").join(sets, "doc_id").dropDuplicates(["doc_id"]), "near-distinct")
    depth = prefix_depth(trees, max_depth, least_similar(distinct, trees, max_depth, threshold), recall)
    distinct = distinct.withColumn("nodes", F.array(*(F.xxhash64(_label(tree, depth, max_depth)) for tree in range(trees)))).drop("signature")
    found = stored(similar_texts(docs, distinct, threshold), "near-links")
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    tops = components(found.select(F.col("doc_id").alias("a"), F.col("top").alias("b")))
    classes = sets.join(links, "doc_id", "left").join(tops.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_key", F.coalesce("top", "doc_id").alias("class_id"), "copies", F.coalesce("links", F.lit(0)).alias("links")
    )
    named = signed.select("doc_id", "set_key").join(classes, "set_key").drop("set_key")
    alone = docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(signed.select("doc_id").distinct(), "doc_id", "left_anti")
    return named.unionByName(
        alone.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("copies"), F.lit(0).cast("long").alias("links"))
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class, that with the largest ``doc_id``, columns unchanged.

    Rows are compared one by one, whatever their identifiers.
    """
    rows = numbered(docs)
    classes = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "class_id")
    best = classes.join(rows.select("row", "doc.doc_id"), "row").groupBy("class_id").agg(F.max(F.struct("doc_id", "row")).alias("best"))
    dropped = stored(rows.select("row").join(best.select("best.row"), "row", "left_anti"), "near-dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicates(table(spark, data_dir, "documents"))
