"""Newest-row-per-key selection.

Implemented as ``max(struct(order..., payload...))`` per key rather than a
``row_number`` window: the aggregate combines map-side before the shuffle, so
a key refreshed thousands of times (a hot coin) sends one candidate per map
task instead of every copy to a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schema import FACT_KEY, RAW_COLUMNS

# Tie-break order of raw rows: newest append, then larger load, then larger row id.
LOAD_ORDER: list[str] = ["loaded_at", "load_id", "row_id"]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (lexicographic).

    Rows equal on every ``order`` column must be equal rows (exact copies),
    which the caller guarantees; the result then does not depend on row or
    file order.
    """
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + payload]).alias("_newest")
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_newest"))
    out_cols: list[Column] = []
    for c in columns:
        out_cols.append(F.col(c) if c in keys else F.col(f"_newest.{c}").alias(c))
    return picked.select(*out_cols)


def dedupe_latest(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Staged prices: the newest loaded raw row of each (id, report_date).

    Rows with a NULL id are left out; everything else is copied unchanged.
    ``columns`` limits the output (and so the columns read from storage) to
    what the caller needs; the choice of row does not depend on it.
    """
    wanted = list(columns) if columns is not None else RAW_COLUMNS
    wanted = [c for c in FACT_KEY if c not in wanted] + wanted
    return latest_per_key(raw.where(F.col("id").isNotNull()), FACT_KEY, LOAD_ORDER, wanted)
