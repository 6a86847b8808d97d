"""Global row positions without a single-partition sort.

A plain ``row_number()`` over the whole table moves every row into one task.
Instead rows are counted per coarse bucket (a day and a coin-id prefix), a
running sum over that small per-bucket table gives each bucket's offset, the
offsets are joined back (adaptive execution broadcasts them when they are
small) and a ``row_number`` inside each bucket finishes the job. Only one
bucket's rows ever meet in one task, so even a day holding a third of all
rows is split over many tasks.

The coarse key must be ordered consistently with the full order: rows of an
earlier bucket come first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(
    df: DataFrame,
    coarse: str | Sequence[str],
    fine: Sequence[str | Column],
    out: str = "position",
    strata: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its stratum when
    ordered by the ``coarse`` columns then ``fine``. With ``total``, also the
    stratum's row count.

    Rows are numbered inside each coarse bucket, so only one bucket's rows
    meet in one task; the per-bucket counts table is what one task sorts.
    """
    strata = list(strata)
    coarse = [coarse] if isinstance(coarse, str) else list(coarse)
    counts = df.groupBy(*strata, *coarse).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*strata).orderBy(*coarse).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)))
    if total:
        offsets = offsets.withColumn(total, F.sum("_bucket_rows").over(Window.partitionBy(*strata)))
    offsets = offsets.drop("_bucket_rows")
    inner = Window.partitionBy(*strata, *coarse).orderBy(*fine)
    return (
        df.join(offsets, [*strata, *coarse])
        .withColumn(out, F.col("_offset") + F.row_number().over(inner))
        .drop("_offset")
    )


def with_prefix(df: DataFrame, column: str, name: str = "_prefix", length: int = 2) -> DataFrame:
    """Adds the first ``length`` characters of ``column``: a bucket that orders
    like the whole string (a prefix of a smaller string is never larger)."""
    return df.withColumn(name, F.substring(F.col(column), 1, length))


def consecutive_block(rank0: Column, n: Column, blocks: int) -> Column:
    """Block number (0-based) of the ``rank0``-th of ``n`` rows cut into ``blocks``
    consecutive blocks, the first ``n % blocks`` of which get one extra row."""
    q = F.floor(n / blocks)
    r = n - q * blocks
    big = r * (q + 1)
    return F.when(rank0 < big, F.floor(rank0 / (q + 1))).otherwise(r + F.floor((rank0 - big) / q)).cast("int")
