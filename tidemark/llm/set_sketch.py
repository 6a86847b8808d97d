"""Classes of near copies found through SetSketch registers.

A text is the set of its runs of five words. Every set is summed up in 64
registers: for each register the elements draw exponential values, and the
register holds the smallest one on a logarithmic scale, cut off at both ends.
Registers of a union are the larger ones of both sets, so sketches of parts
can be merged, and two sets agree in a register about as often as they share
elements.

1. Texts with equal sets become one set.
2. Four registers form a band. Sets that agree in a band share a bucket.
3. Every set of a bucket is compared with the bucket's leader only. In a large
   family that already joins nearly all members, at a cost that grows with
   their number.
4. What a bucket still holds apart is compared in blocks, between classes only.

A comparison first asks how likely the observed registers are at the wanted
similarity. Pairs for which a lower similarity is far likelier are dropped;
all others are confirmed on the full sets.

Defined results for odd input: words are what lies between ASCII white space,
with A-Z in lower case; a text of fewer than five words is one run; a text
without words, such as a null or empty one, has no runs and is linked with
nothing; rows repeated with one identifier get equal results; rows without an
identifier are classed by their text, and a class of such rows only has a null
name; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidemark.llm.components import components
from tidemark.llm.store import stored, table

WORDS = 5
#: Least size of the intersection as a percentage of the union.
LEAST_PERCENT = 85
#: 64 registers of 16 bits, four to a band: at the least similarity two sets
#: miss each other in all 16 bands once in 100,000 pairs.
REGISTERS = 64
BASE = 1.001
RATE = 20.0
#: A pair is dropped when a lower similarity is exp(12) times as likely.
DOUBT = 12.0
#: Sets and runs of a block; a task compares two blocks at a time.
BLOCK_SETS = 400
BLOCK_RUNS = 2_000_000

_ODD = np.random.default_rng(23).integers(1, 1 << 63, REGISTERS + WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_runs(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words of a text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    runs = np.zeros(max(len(words) - WORDS + 1, min(len(words), 1)), dtype=np.uint64)
    for i in range(min(WORDS, len(words))):
        runs = (runs ^ (runs >> np.uint64(29))) * _ODD[i] + hashes[i : i + len(runs)]
    return np.unique(runs ^ (runs >> np.uint64(32)))


def registers(runs: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of hashes."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(runs), 4096):
        drawn = runs[at : at + 4096, None] * _ODD[None, WORDS:]
        least = np.minimum(least, (drawn ^ (drawn >> np.uint64(32))).min(axis=0))
    smallest = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype(np.uint16)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def plausible(own: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which of ``others`` may be as similar to ``own``, judged by their registers and set sizes."""
    more, less = (own > others).sum(axis=1), (own < others).sum(axis=1)
    share = size / (size + sizes)

    def likelihood(j: float) -> np.ndarray:
        chances = [-np.log1p(-np.maximum(x, 1e-4) * (BASE - 1) / BASE) / np.log(BASE) for x in (share - (1 - share) * j, 1 - share - share * j)]
        same = np.maximum(1 - chances[0] - chances[1], 1e-4)
        return more * np.log(chances[0]) + less * np.log(chances[1]) + (REGISTERS - more - less) * np.log(same)

    lower = np.max([likelihood(similarity * part) for part in (0.05, 0.3, 0.5, 0.7, 0.85)], axis=0)
    fits = np.minimum(size, sizes) >= similarity * np.maximum(size, sizes) - 1e-6
    return fits & (lower - likelihood(similarity) < DOUBT)


def common_runs(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of a sorted set with each of some others."""
    everything = np.concatenate(others)
    found = own[np.minimum(np.searchsorted(own, everything), len(own) - 1)] == everything
    starts = np.cumsum([0, *map(len, others[:-1])])
    return np.add.reduceat(found.astype(np.int64), starts)


def confirmed(unit: list, percent: int) -> list[tuple[bytes, bytes]]:
    """Links between the sets of a unit of work that join different classes.

    Sets on side 0 are compared with those on side 1, sets on side 2 with each
    other. One link for each two classes is enough.
    """
    side = np.array([row.side for row in unit])
    sketch = np.stack([np.asarray(row.bands, dtype=np.int64).view(np.uint16) for row in unit])
    sets = [np.frombuffer(row.runs, dtype=np.uint64) for row in unit]
    sizes = np.array([len(s) for s in sets])
    group = np.unique([row.part for row in unit], return_inverse=True)[1]
    links = []
    for i in np.flatnonzero(side != 1):
        across = side == 1 if side[i] == 0 else np.arange(len(unit)) > i
        others = np.flatnonzero(across & (group != group[i]))
        others = others[plausible(sketch[i], sketch[others], sizes[i], sizes[others], percent / 100)]
        if not len(others):
            continue
        common = common_runs(sets[i], [sets[j] for j in others])
        others = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
        for j in others[np.unique(group[others], return_index=True)[1]]:
            links.append((unit[i].set_key, unit[j].set_key))
            group[group == group[j]] = group[i]
    return links


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, text_key, the digest of its set (null without words), its size and its bands."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                runs = word_runs(text)
                rows.append((hashlib.md5(runs.tobytes()).digest(), len(runs), registers(runs).view(np.int64)) if len(runs) else (None, 0, None))
            found = pd.DataFrame(rows, columns=["set_key", "size", "bands"])
            yield pd.concat([batch[["doc_id", "text_key"]].reset_index(drop=True), found], axis=1)

    return docs.mapInPandas(sketch, "doc_id long, text_key long, set_key binary, size long, bands array<long>")


def _buckets(sets: DataFrame) -> DataFrame:
    """Sets by bucket, for buckets with two sets or more; buckets with the same sets count once."""
    members = sets.select("set_key", "size", F.posexplode("bands").alias("band", "value"))
    buckets = (
        members.groupBy("band", "value")
        .agg(F.count("*").alias("n"), F.sum("size").alias("runs"), F.min("set_key").alias("leader"), F.sum(F.xxhash64("set_key").cast("decimal(38,0)")).alias("mark"))
        .where("n > 1")
        .groupBy("n", "runs", "leader", "mark").agg(F.min(F.struct("band", "value")).alias("at"))
    )
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("runs") / BLOCK_RUNS)).cast("int")
    return members.join(buckets.select("at.*", "leader", blocks.alias("blocks")), ["band", "value"]).select(
        F.struct("band", "value").alias("bucket"), "set_key", "leader", "blocks"
    )


def _with_leaders(buckets: DataFrame) -> DataFrame:
    """Units that compare every set with the leaders of its buckets."""
    spokes = buckets.where("set_key <> leader").groupBy("set_key", "leader").agg(F.max("blocks").alias("blocks"))
    salt = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    spokes = spokes.select(F.struct("leader", "blocks", salt.alias("salt")).alias("unit"), "set_key", F.lit(1).alias("side"))
    hubs = spokes.select("unit").distinct().select("unit", F.col("unit.leader").alias("set_key"), F.lit(0).alias("side"))
    return spokes.unionByName(hubs).withColumn("part", F.col("set_key"))


def _between_classes(buckets: DataFrame, tops: DataFrame) -> DataFrame:
    """Units that compare, within each bucket, sets of different classes in blocks.

    The largest class of a bucket is never compared with itself. Leaders have
    been compared with all others already.
    """
    rest = buckets.where("set_key <> leader").join(tops.withColumnRenamed("node", "set_key"), "set_key", "left")
    rest = stored(rest.select("bucket", "set_key", F.coalesce("top", "set_key").alias("part")), "sketch-rest")
    classes = rest.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    apart = classes.groupBy("bucket").agg(F.max(F.struct("n", "part")).alias("major"), F.sum("n").alias("n"), F.count("*").alias("parts")).where("parts > 1")
    size = F.lit(BLOCK_SETS)
    rows = rest.join(apart, "bucket").select(
        "bucket", "set_key", "part", (F.col("part") == F.col("major.part")).alias("in_major"),
        F.ceil((F.col("n") - F.col("major.n")) / size).cast("int").alias("minors"), F.ceil(F.col("major.n") / size).cast("int").alias("majors"),
    )
    rows = rows.withColumn("own", F.pmod(F.xxhash64("set_key"), F.when(F.col("in_major"), F.col("majors")).otherwise(F.col("minors"))).cast("int"))

    def units(chosen: DataFrame, others: str, against_major: bool, low, high, side) -> DataFrame:
        each = chosen.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
        unit = F.struct("bucket", F.lit(against_major).alias("major"), low.alias("low"), high.alias("high"))
        return each.select(unit.alias("unit"), "set_key", side.alias("side"), "part")

    own, other = F.col("own"), F.col("other")
    return (
        units(rows.where("in_major"), "minors", True, other, own, F.lit(1))
        .unionByName(units(rows.where("NOT in_major"), "majors", True, own, other, F.lit(0)))
        .unionByName(
            units(rows.where("NOT in_major"), "minors", False, F.least(own, other), F.greatest(own, other), F.when(own == other, 2).when(own < other, 0).otherwise(1))
        )
    )


def _links(units: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``a``, ``b`` of all units."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, unit in groupby(rows, key=lambda row: row.unit):
            yield pd.DataFrame(confirmed(list(unit), percent), columns=["a", "b"])

    named = units.withColumn("unit", F.to_json("unit"))
    return named.join(sets, "set_key").repartition("unit").sortWithinPartitions("unit", "side").mapInPandas(compare, "a binary, b binary")


def near_copy_classes(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Classes of texts that are connected by near copies, one row per row of ``docs``.

    Returns doc_id, n_shingles (size of the set), component_id (the smallest
    doc_id of the class) and kept (whether this row names its class).
    """
    text = F.col("text").cast("string")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    signed = stored(_sketches(docs), "sketch-signed")
    sets = stored(
        signed.where("set_key IS NOT NULL").groupBy("set_key").agg(
            F.max("size").alias("size"), F.any_value("bands").alias("bands"), F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("at")
        ),
        "sketch-sets",
    )
    buckets = stored(_buckets(sets), "sketch-buckets")
    wanted = sets.join(buckets.select("set_key").distinct(), "set_key", "left_semi").select("set_key", "bands", F.col("at.doc_id").alias("id"), F.col("at.text_key").alias("key"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["set_key", "bands"]].assign(runs=[word_runs(t).tobytes() for t in batch["text"]])

    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(F.col("id")) & (docs["text_key"] == F.col("key"))).select("set_key", "bands", "text")
    full = stored(texts.mapInPandas(cut, "set_key binary, bands array<long>, runs binary"), "sketch-full")

    links = stored(_links(_with_leaders(buckets), full, percent), "sketch-links")
    tops = components(links)
    more = stored(_links(_between_classes(buckets, tops), full, percent), "sketch-links")
    if not more.isEmpty():
        tops = components(links.unionByName(more))
    classed = sets.join(tops.withColumnRenamed("node", "set_key"), "set_key", "left").select("set_key", "first_id", F.coalesce("top", "set_key").alias("part"))
    named = classed.join(classed.groupBy("part").agg(F.min("first_id").alias("component_id")), "part").select("set_key", "component_id")
    linked = signed.where("set_key IS NOT NULL").join(named, "set_key").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    alone = signed.where("set_key IS NULL").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy classes of the whole ``documents`` table."""
    return near_copy_classes(table(spark, data_dir, "documents"))
