"""Personal data, and the terms that give it away.

Four kinds of personal data are found by pattern. The corpus then tells which
ordinary words reveal a person: for a word in documents with a protected value,
the pointwise mutual information of the two is compared with all the information
that the value carries. A word that gives away more than ``disclosure`` of it is as
telling as the value itself; it is marked wherever it stands, and sanitising
removes it or leaves only what kind of value it belonged to.

Everything is column expressions. Words and values are counted together over
whole documents, wherever they stand. Words that are too common to pass, or stand
too often in documents without any repeated value, are left out before pairing.

Defined results for odd input: a null text counts as empty; repeated rows are
searched one by one, and count as documents; rows with a null identifier are
searched like others; an empty table gives an empty result; other columns are
ignored, or kept unchanged by ``sanitised``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored, table

_DIGITS = r"(?<![0-9])[0-9]++"
#: Kinds and their patterns. Possessive repeats and bounds on the left keep the
#: search linear; they match what the plain greedy patterns match.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _DIGITS + r"\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
BYTE_PART = r"0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5]|(?<=0))"
WORD = r"\p{L}[\p{L}\p{M}]{2,}+"
LEAST_DOCUMENTS = 3
DISCLOSURE = 0.95


def _holds(kind: Column, match: Column) -> Column:
    """The checks that a pattern match must pass."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    return (
        F.when(kind == "ip", match.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$"))
        .when(kind == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(F.lit(True))
    )


def _matches(text: Column, kind: str, pattern: Column) -> Column:
    """Matches of one kind in order, each with the length of what stands before it; null if none.

    Splitting at a pattern gives the gaps between its matches, so places follow
    from lengths.
    """
    zipped = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("gap"))

    def row(r: Column, i: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), i.alias("i"), r["match"].alias("match"), F.length(r["gap"]).alias("gap"))

    return F.when(F.rlike(text, pattern), F.filter(F.transform(zipped, row), lambda r: r["match"].isNotNull()))


def _found(text: Column, terms: Column | None = None) -> Column:
    """Matches of all kinds, and of the pattern ``terms``, as one array."""
    each = [_matches(text, kind, F.lit(pattern)) for kind, pattern in KINDS.items()]
    if terms is not None:
        each.append(_matches(text, TERM, terms))
    return F.flatten(F.filter(F.array(*each), lambda m: m.isNotNull()))


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def telling_terms(docs: DataFrame, disclosure: float = DISCLOSURE, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Words that reveal a protected value: term, kind of value, and ``share``, the part of its documents that hold the value."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def value(m: Column) -> Column:
        plain = F.when(m["kind"] == "email", F.lower(m["match"])).otherwise(F.regexp_replace(m["match"], "[^0-9.]", ""))
        return F.struct(m["kind"].alias("kind"), plain.alias("value"))

    found = F.filter(_found(text), lambda m: _holds(m["kind"], m["match"]))
    around = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, KINDS["email"], " ")).otherwise(text)
    held = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.array_distinct(F.transform(found, value)).alias("values"), _distinct_words(around).alias("words")
        ),
        "document-words",
    )
    total = held.count()
    each = held.select("row", F.inline("values"))
    repeated = each.groupBy("kind", "value").agg(F.count("*").alias("with_value")).where(F.col("with_value") >= least_documents)
    by_row = each.join(repeated, ["kind", "value"]).groupBy("row").agg(F.collect_list(F.struct("kind", "value", "with_value")).alias("repeated"))
    holding = stored(held.where(F.size("values") > 0).select("row", "words").join(by_row, "row"), "repeated-values")

    # No value can lift a term over the limit if less than this share of the term's documents hold a repeated value.
    least_share = (least_documents / max(total, least_documents)) ** (1 - disclosure) * (1 - 1e-9)
    uses = held.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    inside = holding.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("inside")).where(F.col("inside") >= least_documents)
    possible = stored(uses.join(inside, "term").where(F.col("inside") >= least_share * F.col("with_term")).drop("inside"), "possible-terms")

    most = F.col("with_value") * F.pow(F.lit(total) / F.col("with_value"), F.lit(1 - disclosure)) * (1 + 1e-9)
    pairs = (
        holding.select(F.explode("words").alias("term"), "repeated").join(possible, "term")
        .select("term", "with_term", F.inline("repeated")).where(F.col("with_term") <= most)
        .groupBy("term", "with_term", "kind", "value", "with_value").agg(F.count("*").alias("together"))
        .where(F.col("together") >= least_documents)
    )
    given_away = F.log2(F.col("together") * F.lit(total) / (F.col("with_term") * F.col("with_value")))
    carried = F.log2(F.lit(total) / F.col("with_value"))
    return stored(
        pairs.where((carried > 0) & (given_away >= F.lit(disclosure) * carried))
        .groupBy("term").agg(F.max(F.struct((F.col("together") / F.col("with_term")).alias("share"), "kind")).alias("best"))
        .select("term", "best.kind", "best.share"),
        "telling-terms",
    )


def _term_patterns(docs: DataFrame, telling: DataFrame) -> DataFrame:
    """Per identifier whose text holds telling terms: a pattern of removed ones and one of all."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    held = docs.select("doc_id", F.explode(_distinct_words(text)).alias("term")).join(telling, "term").groupBy("doc_id")

    def pattern(terms: Column) -> Column:
        any_of = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}])(?:"), F.array_join(F.array_sort(terms), "|"), F.lit(r")(?![\p{L}\p{M}])"))
        return F.when(F.size(terms) > 0, any_of)

    return stored(
        held.agg(
            pattern(F.collect_set("term")).alias("terms"), pattern(F.collect_set(F.when(F.col("share") >= 1, F.col("term")))).alias("removed")
        ).withColumnRenamed("doc_id", "held_by"),
        "term-patterns",
    )


def personal_spans(docs: DataFrame, telling: DataFrame | None = None) -> DataFrame:
    """Where every text holds personal data or a telling term.

    Returns doc_id, the number of values by kind, base_sha256 (digest of the
    values' spans) and spans (``kind:start:end`` in code points, end
    exclusive, by kind and start; terms come last).
    """
    telling = telling_terms(docs) if telling is None else telling
    patterns = _term_patterns(docs, telling)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text")).join(
        patterns, F.col("doc_id").eqNullSafe(F.col("held_by")), "left"
    )
    found = rows.select("row", "doc_id", F.explode_outer(_found(F.col("text"), F.col("terms"))).alias("m")).select("row", "doc_id", "m.*")
    length = F.length("match")
    end = F.sum(F.col("gap") + length).over(Window.partitionBy("row", "kind").orderBy("i"))
    number = F.array_position(F.array(*map(F.lit, [*KINDS, TERM])), F.col("kind"))
    span = F.struct(number.alias("number"), (end - length).alias("start"), end.alias("end"), "kind")
    marked = found.withColumn("span", F.when(F.col("kind").isNotNull(), span)).withColumn(
        "span", F.when(_holds(F.col("kind"), F.col("match")), F.col("span"))
    )

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.count(F.when(F.col("span.kind") == kind, 1)).alias(f"n_{kind}") for kind in KINDS]
    return (
        marked.groupBy("row", "doc_id").agg(*counts, F.array_sort(F.collect_list("span")).alias("all"))
        .select(
            "doc_id", *(f"n_{kind}" for kind in KINDS),
            F.sha2(told(F.filter("all", lambda s: s["kind"] != TERM)).cast("binary"), 256).alias("base_sha256"),
            told(F.col("all")).alias("spans"),
        )
    )


def sanitised(docs: DataFrame, telling: DataFrame | None = None) -> DataFrame:
    """``docs`` with personal data replaced by its kind, telling terms removed or generalised."""
    telling = telling_terms(docs) if telling is None else telling

    def replaced(text: Column, kind: str, pattern: Column, label: str) -> Column:
        pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
        shown = F.transform(
            pieces,
            lambda p: F.concat(p["gap"], F.when(p["match"].isNull(), "").when(_holds(F.lit(kind), p["match"]), F.lit(label)).otherwise(p["match"])),
        )
        return F.when(F.rlike(text, pattern), F.array_join(shown, "")).otherwise(text)

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.col("text").cast("string").alias("clean")).join(
        _term_patterns(docs, telling), F.col("doc_id").eqNullSafe(F.col("held_by")), "left"
    )
    for kind, pattern in KINDS.items():
        rows = rows.withColumn("clean", replaced(F.col("clean"), kind, F.lit(pattern), f"[{kind}]"))
    rows = rows.withColumn("clean", replaced(F.col("clean"), TERM, F.col("removed"), ""))
    rows = rows.withColumn("clean", replaced(F.col("clean"), TERM, F.col("terms"), "[word]"))
    return rows.withColumn("row", F.col("row").withField("text", F.col("clean"))).select("row.*")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and telling terms in the whole ``documents`` table."""
    return personal_spans(table(spark, data_dir, "documents"))
