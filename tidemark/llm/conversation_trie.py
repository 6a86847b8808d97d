"""The prefix trie of conversations: what many conversations share from their first turn on.

A node is a sequence of turns with which at least one conversation begins;
the root is the empty sequence. A trainer or a cache that handles every node
once, instead of once for each conversation, saves the words of all others.

1. Every turn gets a running signature of the conversation up to it. It is a
   sum of hashes that know the turn's position, so it never grows, and a long
   conversation is summed up in blocks by many tasks.
2. Identical conversations collapse into one weighted sequence, named by its
   smallest conversation, with the list of conversations that end there.
3. Only the turns of these sequences go on. Grouped by signature they give the
   nodes with their weights.
4. Sequences that another one continues are dropped by an anti-join. The rest
   are the leaves.

A subtree is never walked. Every node is owned by its smallest conversation,
and the nodes that one conversation owns lie at the end of its path. A sum over
a subtree is therefore a sum over the sequences that pass through its top, less
what the top's owner owns above it.

Defined results for odd input: turns are ordered by ``turn``, null first, and
equal ones by role and text digest; a null role or text counts as empty; a
conversation without turns ends at the root; rows without a conversation
identifier are ignored; repeated rows are turns of their own; without any
conversation the result is empty; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored, table
from tidemark.operators.ranking import positions

WORD = r"[^\x20\x09-\x0D]+"
#: Turns of one conversation, and identifiers of one end list, that a task handles at a time.
BLOCK = 4096
#: What names a node: its depth and the two halves of its signature.
NODE = ["depth", "sign_a", "sign_b"]


def with_signatures(turns: DataFrame) -> DataFrame:
    """Per turn: conv_id, words of its text, depth from 1, and the signature of the turns up to it and before it."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))).alias("block"),
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    rows = positions(rows, "block", [F.col("turn").asc_nulls_first(), "digest"], "depth", ["conv_id"])
    halves = {x: F.xxhash64(F.lit(x), "depth", "digest").cast("decimal(38,0)") for x in "ab"}
    rows = stored(rows.select("conv_id", "block", "words", F.col("depth").cast("long").alias("depth"), *[h.alias(f"own_{x}") for x, h in halves.items()]), "trie-turns")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.sum(f"own_{x}").alias(f"sum_{x}") for x in "ab"])
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.sum(f"sum_{x}").over(earlier), F.lit(0)).alias(f"start_{x}") for x in "ab"])
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    signs = {x: F.col(f"start_{x}") + F.sum(f"own_{x}").over(so_far) for x in "ab"}
    return rows.join(blocks, ["conv_id", "block"]).select(
        "conv_id", "words", "depth", *[s.cast("decimal(38,0)").alias(f"sign_{x}") for x, s in signs.items()],
        *[(s - F.col(f"own_{x}")).cast("decimal(38,0)").alias(f"before_{x}") for x, s in signs.items()],
    )


def collapsed(signed: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Identical conversations as one sequence each, with weights, and the end list of every sequence.

    A sequence is named by its smallest conversation and has the node that it
    ends at. End lists have the columns sequence and conv_id.
    """
    last = signed.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node"))
    zero = F.lit(0).cast("decimal(38,0)")
    root = F.struct(F.lit(0).cast("long").alias("depth"), zero.alias("sign_a"), zero.alias("sign_b"))
    named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    whole = stored(named.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", root).alias("node")), "trie-whole")
    sequences = stored(whole.groupBy("node").agg(F.min("conv_id").alias("sequence"), F.count("*").alias("weight")), "trie-sequences")
    return sequences, whole.join(sequences, "node").select("sequence", "conv_id")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes and end lists of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) names all conversations where some have no
    turns. A node has conv_id (its smallest conversation), depth,
    parent_conv_id, n_convs (conversations that begin with it), n_children,
    n_leaves (nodes of its subtree that nothing continues), saved_tokens (words
    saved in its subtree when every node is handled once), n_ends
    (conversations that end there) and sequence, which names their end list.
    """
    signed = stored(with_signatures(turns), "trie-signed")
    sequences, ends = collapsed(signed, turns if conversations is None else conversations)
    own = sequences.select("sequence", "weight", F.col("node.depth").alias("length"))
    zero = F.lit(0).cast("decimal(38,0)")
    starts = own.select(
        "sequence", "weight", "length", F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("depth"), zero.alias("sign_a"), zero.alias("sign_b")
    )
    paths = stored(signed.withColumnRenamed("conv_id", "sequence").join(own, "sequence").unionByName(starts, allowMissingColumns=True), "trie-paths")

    nodes = paths.groupBy(*NODE).agg(
        F.min("sequence").alias("conv_id"), F.sum("weight").alias("n_convs"), F.max("words").alias("words"),
        F.max("before_a").alias("before_a"), F.max("before_b").alias("before_b"),
    )
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = stored(nodes.withColumn("saving", (F.col("n_convs") - 1) * F.col("words")), "trie-nodes")

    continued = paths.where("depth < length").select(F.struct(*NODE).alias("node")).distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("sequence", F.lit(1).alias("leaf"))
    owned = nodes.groupBy(F.col("conv_id").alias("sequence")).agg(F.sum("saving").alias("owned"))
    sums = (
        paths.select("sequence", *NODE).join(owned.join(leaves, "sequence", "full"), "sequence", "left")
        .groupBy(*NODE).agg(F.coalesce(F.sum("owned"), F.lit(0)).alias("through"), F.coalesce(F.sum("leaf"), F.lit(0)).cast("long").alias("n_leaves"))
    )
    before = {"depth": F.col("depth") - 1, "sign_a": F.col("before_a"), "sign_b": F.col("before_b")}
    parent = [column.alias(name) for name, column in before.items()]
    children = nodes.where("depth > 0").select(*parent).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    parents = nodes.select(*[F.col(c).alias(f"up_{c}") for c in NODE], F.col("conv_id").alias("parent_conv_id"))
    above_it = [column == F.col(f"up_{name}") for name, column in before.items()]
    return (
        nodes.withColumn("above", F.coalesce(F.sum("saving").over(above), F.lit(0)))
        .join(parents, above_it, "left")
        .join(sums, NODE).join(children, NODE, "left").join(sequences.select("node.*", "sequence", "weight"), NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
            (F.col("through") - F.col("above")).alias("saved_tokens"), F.coalesce("weight", F.lit(0)).alias("n_ends"), "sequence",
        ),
        ends,
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """Per sequence, the SHA-256 of its end list: decimal identifiers, ascending, comma-joined.

    Lists are joined in blocks of identifiers and then read block by block, so
    no list is ever held whole.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for sequence, ids in zip(batch["sequence"], batch["ids"]):
                if sequence == current:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    done.append((current, running.hexdigest()))
                current, running = sequence, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["sequence", "ends_sha256"])
        if running:
            yield pd.DataFrame([(current, running.hexdigest())], columns=["sequence", "ends_sha256"])

    joined = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = ends.groupBy("sequence", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(joined.alias("ids"))
    return blocks.repartition("sequence").sortWithinPartitions("sequence", "block").mapInPandas(digest, "sequence long, ends_sha256 string")


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie`` with ``ends_sha256``, the digest of each node's end list."""
    nodes, ends = prefix_trie(turns, conversations)
    digests = nodes.join(end_digests(ends), "sequence", "left")
    return digests.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("sequence")


def conversation_trie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of the whole ``conversations`` table as it is stored."""
    return trie_nodes(table(spark, data_dir, "conversations"))
