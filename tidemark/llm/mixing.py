"""Mixing sources to target weights, with exact quotas for every output shard.

Each source gets a target in words. Its documents are dealt into permuted
blocks; whole passes over the source and then blocks in order fill the target,
and the last block is cut where the target is reached. The drawn blocks are
shared out by a splitting tree: every node sends a random half of its blocks
to each side, so each source's quota on either side is a draw from the
multivariate hypergeometric distribution, and sizes stay exact down to the
shards. Rows are finally shuffled inside their shard.

What decides over a document is where it stands in its source's permuted
order, so texts are never joined by identifier: the table of blocks is all
that the documents meet. It has a few rows for each output shard, and shards
hold about four million words each, however large the corpus is.

Defined results for odd input: a null text has no words; rows without a source
form the last source; a source without words has a target of 0 and gives
nothing; repeated rows are taken alike; an empty table gives an empty result;
other columns pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored, table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most passes over a source.
SHARE = 1.5
MOST_PASSES = 2
#: Words of the mix in one output shard, on average, and the least number of blocks in all and for each shard.
SHARD_WORDS = 4_000_000
FEWEST_SHARDS = 32
BLOCKS = 4096
SHARD_BLOCKS = 8


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Per source: its size, weight and target in words.

    Targets follow the weights until one reaches ``most`` times its source's
    size; what is over is shared again among the rest. Ordered by how soon they
    fill up, the first sources stay full and the rest share one level.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    number = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), number.cast("int")))
    full = F.lit(float(most)) * F.col("source_size")
    order = Window.orderBy(full / F.col("weight"), F.col("source").isNull(), "source")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * F.lit(share) - F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, 0)) + full) / F.sum(
        "weight"
    ).over(order.rowsBetween(0, Window.unboundedFollowing))
    open_level = F.when(level <= full / F.col("weight"), F.struct(F.row_number().over(order).alias("at"), level.alias("level")))
    return (
        sources.withColumn("open", open_level)
        .withColumn("level", F.min("open").over(everything)["level"])
        .select("source", "source_size", "weight", F.least(full, F.coalesce(F.col("level") * F.col("weight"), full)).alias("target"))
    )


def _place(blocks: Column) -> list[Column]:
    """A document's block in its source, and its place in the block, by hash."""
    return [F.pmod(F.xxhash64("doc_id", F.lit("block")), blocks).cast("int").alias("block"), F.xxhash64("doc_id", F.lit("place")).alias("place")]


def plan(sizes: DataFrame, weights: Sequence[int], share: float, most: int, blocks: int) -> DataFrame:
    """Per source: target, blocks, whole passes, and where the last pass ends."""
    total = Window.partitionBy()
    wanted = targets(sizes, weights, share, most).withColumn(
        "blocks", F.greatest(F.lit(1), F.ceil(F.lit(blocks) * F.col("target") / F.greatest(F.sum("target").over(total), F.lit(1.0)))).cast("int")
    )
    wanted = stored(
        wanted.withColumn("passes", F.least(F.lit(most), F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).cast("int"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")),
        "mix-targets",
    )
    placed = sizes.join(wanted, sizes["source"].eqNullSafe(wanted["source"])).select(
        wanted["source"], "size", "rest", *_place(F.col("blocks"))
    )
    blocks_before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("source", "block").agg(F.sum("size").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(blocks_before), F.lit(0))
    )
    last = offsets.join(wanted.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s"))).where(
        "before < rest AND before + words >= rest"
    ).select("s", F.col("block").alias("b"), "before")
    inside = Window.partitionBy("source", "block").orderBy("place")
    cut = (
        placed.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
        .withColumn("middle", F.col("before") + F.sum("size").over(inside) - F.col("size") / 2)
        .groupBy("source", "block").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("cut_place"))
        .select(F.col("source").alias("s"), F.col("block").alias("cut_block"), "cut_place")
    )
    return stored(wanted.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "rest", "weight"), "mix-plan")


def splitting_tree(plan_rows: DataFrame, shards: int) -> DataFrame:
    """Share the drawn blocks among ``shards`` (a power of two).

    Returns source, block and ``dealt``, the shard of each pass over the block.
    On every level a node's blocks are put in random order and cut in half.
    """
    drawn = (
        plan_rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("draws", F.col("passes") + F.coalesce((F.col("block") <= F.col("cut_block")).cast("int"), F.lit(0)))
        .where("draws > 0")
        .select("source", "block", F.explode(F.sequence(F.lit(1), F.col("draws"))).alias("pass"), F.lit(0).alias("shard"))
    )
    for level in range(shards.bit_length() - 1):
        node = Window.partitionBy("shard")
        rank = F.row_number().over(node.orderBy(F.xxhash64("source", "block", "pass", F.lit(level)), "source", "block", "pass"))
        right = (rank * 2 > F.count("*").over(node) + F.pmod(F.col("shard"), F.lit(2))).cast("int")
        drawn = drawn.select("source", "block", "pass", (F.col("shard") * 2 + right).alias("shard"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("pass", "shard"))), lambda x: x["shard"])
    return drawn.groupBy("source", "block").agg(in_order.alias("dealt"))


def mixed(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST_PASSES, blocks: int = BLOCKS, shards: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """``docs`` with what the mix takes of each row.

    Adds to the row: size and source_size in words, target of its source,
    shards (one for each time that the row is taken) and taken (words, repeats
    counted). ``sizes`` (doc_id, source, size) saves counting words again. The
    number of shards, a power of two, follows from the words unless it is given.
    """
    if sizes is None:
        sizes = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), words(F.col("text")).alias("size")), "mix-sizes")
    if shards is None:
        wanted = int(share * (sizes.agg(F.sum("size")).first()[0] or 0) / SHARD_WORDS)
        shards = max(FEWEST_SHARDS, 1 << wanted.bit_length())
    rows = plan(sizes, weights, share, most, max(blocks, SHARD_BLOCKS * shards))
    dealt = stored(splitting_tree(rows, shards), "mix-blocks")
    dealt = dealt.select(F.col("source").alias("dealt_source"), F.col("block").alias("dealt_block"), "dealt")
    in_cut = (F.col("block") < F.col("cut_block")) | ((F.col("block") == F.col("cut_block")) & (F.col("place") <= F.col("cut_place")))
    times = F.col("passes") + F.coalesce(in_cut.cast("int"), F.lit(0))
    source = F.col("row.source").cast("string")
    return (
        docs.select(F.struct("*").alias("row"), "doc_id", *([F.col("size")] if docs is sizes else [words(F.col("text")).alias("size")]))
        .join(rows, source.eqNullSafe(rows["source"]))
        .select("row", "doc_id", "size", "source", "source_size", "target", "passes", "cut_block", "cut_place", *_place(F.col("blocks")))
        .join(dealt, F.col("source").eqNullSafe(F.col("dealt_source")) & (F.col("block") == F.col("dealt_block")), "left")
        .withColumn("shards", F.coalesce(F.slice("dealt", 1, times), F.array().cast("array<int>")))
        .select("row", "size", "source_size", "target", "shards", (F.size("shards") * F.col("size")).alias("taken"))
    )


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as taken, shuffled inside their shards."""
    rows = mixed(docs).select("row", F.explode("shards").alias("shard"))
    order = F.xxhash64("row.doc_id", "shard", F.lit("shuffle"))
    return rows.repartition("shard").sortWithinPartitions("shard", order).select("row.*")


def source_mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every row of ``documents``."""
    docs = table(spark, data_dir, "documents")
    sizes = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), words(F.col("text")).alias("size")), "mix-sizes")
    return mixed(sizes, sizes=sizes).select("row.doc_id", "size", "source_size", "target", "taken", "shards")
