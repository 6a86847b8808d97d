"""Phrases whose words stand together far more often than apart.

Phrases of two and three words are counted in counting quotient filters:

1. Texts are read in shards of about two million words. A shard numbers its own
   words, and keeps the numbers in place of the text.
2. Words that occur often enough in the whole corpus get a corpus-wide number.
   No phrase can be more frequent than its rarest word, so the others only
   separate what stands around them.
3. A shard packs the word numbers of each phrase into one integer and permutes
   it by an invertible function. The leading bits, the quotient, say where the
   entry belongs; the rest, the remainder, is kept whole, so counts are exact
   and a phrase can be read back from its entry. Counters take one byte; a
   larger count takes several entries.
4. Filters with one quotient are merged over all shards in sorted order. The
   permutation spreads frequent phrases evenly over the quotients.

A phrase is scored at its weakest cut: how often it occurs, squared, against
how often both parts do. Only phrases above the least count leave a filter.

Defined results for odd input: A-Z count as lower case; a null text is empty; a
null language is ``und``; texts without words give nothing; repeated rows
count as often as they stand there; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored, table

LEAST = 10
MOST = 2000
#: A phrase is dropped for a longer one that has at least this percentage of its count.
ABSORBED_PERCENT = 50
UNKNOWN = "und"
#: Words of a shard, and phrases of one quotient at most, on average.
SHARD_WORDS = 2_000_000
QUOTIENT_PHRASES = 2_000_000
FEWEST_QUOTIENT_BITS = 6
#: Tasks that a language's phrases are ranked by before the best are ranked together.
PARTS = 64

#: All characters that end a phrase become line feeds.
_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
_TOKENS = re.compile(rb"[^ \t\n]+|\n").findall
_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


class _Numbers(dict):
    """Numbers for words, given out when a word is first asked for; 0 ends a phrase."""

    def __init__(self, numbers: Iterator[int]):
        super().__init__({b"\n": 0})
        self.numbers = numbers

    def __missing__(self, word: bytes) -> int:
        self[word] = number = next(self.numbers)
        return number


def shards(docs: DataFrame) -> DataFrame:
    """Texts as numbers, shard by shard.

    A shard has one row for each of its words (lang, word, number, times) and
    one with ``text``, the numbers of all its texts in order.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, shard = TaskContext.get().partitionId(), count()
        numbers, known, texts, size = count(1), {}, [], 0

        def shard_rows() -> pd.DataFrame:
            text = np.concatenate(texts)
            times = np.bincount(text)
            words = [(lang, word.decode("utf-8", "replace"), n, times[n]) for lang, found in known.items() for word, n in found.items() if n]
            rows = pd.DataFrame([*words, (None, None, 0, 0)], columns=["lang", "word", "number", "times"])
            return rows.assign(shard=f"{part}-{next(shard)}", text=[None] * len(words) + [text.tobytes()])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in known:
                    known[lang] = _Numbers(numbers)
                tokens = _TOKENS(text.encode("utf-8", "replace").lower().translate(_ENDS) + b"\n")
                texts.append(np.fromiter(map(known[lang].__getitem__, tokens), dtype=np.uint32, count=len(tokens)))
                size += len(tokens)
                if size >= SHARD_WORDS:
                    yield shard_rows()
                    numbers, known, texts, size = count(1), {}, [], 0
        if texts:
            yield shard_rows()

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInPandas(read, "shard string, lang string, word string, number long, times long, text binary")


def frequent_words(words: DataFrame, least: int) -> DataFrame:
    """Words that occur ``least`` times in their language, numbered from 1 without gaps."""
    often = words.groupBy("lang", "word").agg(F.sum("times").alias("f")).where(F.col("f") >= least)
    often = stored(often.withColumn("at", F.monotonically_increasing_id()), "phrases-words").withColumn("part", F.shiftright("at", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = often.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.col("at").bitwiseAND((1 << 33) - 1)
    return stored(often.join(parts, "part").select("lang", "word", "f", (F.col("start") + inside + 1).alias("id")), "phrases-vocabulary")


def width_of(bits: int) -> int:
    """Bits of the permuted low part of an entry, for words of so many bits."""
    return min(max(3 * bits, 32), 64)


def packed(words: np.ndarray, bits: int) -> list[np.ndarray]:
    """Entries of phrases (three columns of word numbers, 0 for none): a permuted low part and, for large vocabularies, a high part."""
    first, second, third = words.T.astype(np.uint64)
    low = third | second << np.uint64(bits) | first << np.uint64(2 * bits)
    half, mask = np.uint64((width_of(bits) + 1) // 2), np.uint64((1 << width_of(bits)) - 1)
    for factor in _FACTORS:
        low = (low ^ (low >> half)) * np.uint64(factor) & mask
    low ^= low >> half
    return [low] if 3 * bits <= 64 else [low, first >> np.uint64(64 - 2 * bits)]


def unpacked(entries: list[np.ndarray], bits: int) -> np.ndarray:
    """The word numbers of entries: the inverse of ``packed``."""
    half, mask = np.uint64((width_of(bits) + 1) // 2), np.uint64((1 << width_of(bits)) - 1)
    low = entries[0] ^ (entries[0] >> half)
    for factor in reversed(_FACTORS):
        low = low * np.uint64(pow(factor, -1, 1 << 64)) & mask
        low ^= low >> half
    word = np.uint64((1 << bits) - 1)
    first = low >> np.uint64(2 * bits)
    if len(entries) > 1:
        first |= entries[1] << np.uint64(64 - 2 * bits)
    return np.column_stack([first & word, low >> np.uint64(bits) & word, low & word])


def as_bytes(remainders: np.ndarray, width: int) -> bytes:
    """Integers of ``width`` bits in as few whole bytes as hold them."""
    return remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-width // 8)].tobytes()


def from_bytes(data: bytes, width: int) -> np.ndarray:
    """The inverse of ``as_bytes``."""
    size = -(-width // 8)
    whole = np.zeros((len(data) // size, 8), dtype=np.uint8)
    whole[:, :size] = np.frombuffer(data, dtype=np.uint8).reshape(-1, size)
    return whole.view("<u8").ravel()


def summed(entries: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted distinct entries and their total counts."""
    order = np.lexsort(entries[::-1])
    entries = [e[order] for e in entries]
    new = np.concatenate([[True], np.any([e[1:] != e[:-1] for e in entries], axis=0)]) if len(order) else np.zeros(0, dtype=bool)
    starts = np.flatnonzero(new)
    return [e[starts] for e in entries], np.add.reduceat(counts[order], starts) if len(starts) else counts


def phrases_of(text: np.ndarray) -> np.ndarray:
    """All phrases of two and three words in a row of word numbers; 0 separates phrases."""
    pairs = np.flatnonzero((text[:-1] > 0) & (text[1:] > 0))
    triples = pairs[:-1][np.diff(pairs) == 1]
    return np.concatenate([
        np.column_stack([text[pairs], text[pairs + 1], np.zeros(len(pairs), dtype=text.dtype)]),
        np.column_stack([text[triples], text[triples + 1], text[triples + 2]]),
    ])


def filters(coded: DataFrame, bits: int, quotient_bits: int) -> DataFrame:
    """One filter for each quotient of each shard: quotient, and the remainders, high parts and counters of its entries."""
    rest = width_of(bits) - quotient_bits

    def count_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, numbers in zip(batch["text"], batch["numbers"]):
                text, numbers = np.frombuffer(text, dtype=np.uint32), np.asarray(numbers, dtype=np.int64)
                ids = np.zeros(int(text.max()) + 1, dtype=np.int64)
                ids[numbers >> 32] = numbers & 0xFFFFFFFF
                found = packed(phrases_of(ids[text]), bits)
                entries, counts = summed(found, np.ones(len(found[0]), dtype=np.int64))
                copies = -(-counts // 255)
                entries = [np.repeat(e, copies) for e in entries]
                left = np.full(len(entries[0]), 255, dtype=np.uint8)
                left[np.cumsum(copies) - 1] = counts - 255 * (copies - 1)
                quotients, starts = np.unique(entries[0] >> np.uint64(rest), return_index=True)
                cut = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(left)])]
                yield pd.DataFrame({
                    "quotient": quotients.astype(np.int64), "remainders": [as_bytes(entries[0][c] & np.uint64((1 << rest) - 1), rest) for c in cut],
                    "highs": [as_bytes(entries[1][c], 64) if len(entries) > 1 else b"" for c in cut], "counts": [left[c].tobytes() for c in cut],
                })

    return coded.mapInPandas(count_phrases, "quotient long, remainders binary, highs binary, counts binary")


def merged(found: DataFrame, bits: int, quotient_bits: int, least: int) -> DataFrame:
    """Phrases with at least ``least`` occurrences over all filters: first, second, third (0 for none) and a."""
    rest = width_of(bits) - quotient_bits

    def total(waiting: list) -> tuple[list[np.ndarray], np.ndarray]:
        return summed([np.concatenate(e) for e in zip(*(entries for entries, _ in waiting))], np.concatenate([counts for _, counts in waiting]))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for quotient, group in groupby(rows, key=lambda row: row.quotient):
            waiting, held = [], 0
            for row in group:
                entries = [from_bytes(part, size) for part, size in ((row.remainders, rest), (row.highs, 64)) if part]
                waiting.append((entries, np.frombuffer(row.counts, dtype=np.uint8).astype(np.int64)))
                held += len(row.counts)
                if held > 2 * QUOTIENT_PHRASES:
                    waiting = [total(waiting)]
                    held = len(waiting[0][1]) // 2
            entries, counts = total(waiting)
            often = counts >= least
            entries = [e[often] for e in entries]
            entries[0] = entries[0] | np.uint64(quotient << rest)
            yield pd.DataFrame(unpacked(entries, bits).astype(np.int64), columns=["first", "second", "third"]).assign(a=counts[often])

    return found.repartition("quotient").sortWithinPartitions("quotient").mapInPandas(merge, "first long, second long, third long, a long")


def phrase_counts(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts of frequent phrases, the words they are made of, and the words of each language (lang, n)."""
    coded = stored(shards(docs), "phrases-shards")
    words = coded.where("word IS NOT NULL")
    sizes = stored(words.groupBy("lang").agg(F.sum("times").alias("n")), "phrases-sizes")
    vocabulary = frequent_words(words, least)
    bits = max(int(vocabulary.agg(F.max("id")).first()[0] or 0).bit_length(), 1)
    phrases = 2 * int(sizes.agg(F.sum("n")).first()[0] or 0)
    quotient_bits = max(FEWEST_QUOTIENT_BITS, (phrases // QUOTIENT_PHRASES).bit_length())
    pair = F.shiftleft("number", 32).bitwiseOR(F.col("id"))
    numbers = words.join(vocabulary, ["lang", "word"]).groupBy("shard").agg(F.collect_list(pair).alias("numbers"))
    texts = coded.where("text IS NOT NULL").select("shard", "text").join(numbers, "shard")
    return stored(merged(filters(texts, bits, quotient_bits), bits, quotient_bits, least), "phrases-counts"), vocabulary, sizes


def _cut(k: int, a: Column, left: Column, right: Column) -> Column:
    """The score of a phrase cut after its first ``k`` words, exact to the last digit."""
    whole, left_part, right_part = (c.cast("decimal(18,0)") for c in (a, left, right))
    product = whole * whole * F.lit(1_000_000).cast("decimal(7,0)")
    score = F.call_function("div", product.cast("decimal(38,0)"), (left_part * right_part).cast("decimal(38,0)"))
    return F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))


def collocations(docs: DataFrame, least: int = LEAST, most: int = MOST) -> DataFrame:
    """The ``most`` strongest phrases of each language.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of the two
    parts at its weakest cut), n (words of the language) and score.
    """
    counts, vocabulary, sizes = phrase_counts(docs, least)
    pairs = counts.where("third = 0").select("first", "second", "a")
    triples = counts.where("third > 0")

    def words(place: str) -> DataFrame:
        columns = [F.col("id").alias(place), F.col("word").alias(f"{place}_word"), F.col("f").alias(f"{place}_f")]
        return vocabulary.select(*columns, *(["lang"] if place == "first" else []))

    longer = triples.select("first", "second", "a").unionByName(triples.select(F.col("second").alias("first"), F.col("third").alias("second"), "a"))
    longer = longer.groupBy("first", "second").agg(F.max("a").alias("longest"))
    two = (
        pairs.join(longer, ["first", "second"], "left").where(F.coalesce(100 * F.col("longest") < ABSORBED_PERCENT * F.col("a"), F.lit(True)))
        .join(words("first"), "first").join(words("second"), "second")
        .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", _cut(1, F.col("a"), F.col("first_f"), F.col("second_f")).alias("cut"))
    )
    heads = pairs.withColumnRenamed("a", "head_f")
    tails = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("tail_f"))
    three = (
        triples.join(heads, ["first", "second"]).join(tails, ["second", "third"])
        .join(words("first"), "first").join(words("second"), "second").join(words("third"), "third")
        .select(
            "lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a",
            F.least(_cut(1, F.col("a"), F.col("first_f"), F.col("tail_f")), _cut(2, F.col("a"), F.col("head_f"), F.col("third_f"))).alias("cut"),
        )
    )
    ranked = two.unionByName(three).select("lang", "phrase", "a", "cut.*", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).alias("part"))
    for group in (["lang", "part"], ["lang"]):  # the best of a language are among the best of its parts
        best = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the whole ``documents`` table."""
    return collocations(table(spark, data_dir, "documents"))
