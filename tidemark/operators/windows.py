"""Trailing-row window operators over a per-coin daily series.

Every window here partitions by the coin and orders by the day number
``_day`` (days since 1970, so date ranges can frame a window). An operator
reuses a ``_day`` column already on its input and only drops one it added
itself, so a chain of operators over one frame orders by one attribute and
Catalyst evaluates all of them after a single exchange and a single sort.
"7d" means seven *rows*, not seven days: a gap stretches the frame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.columns import day_number

FRAME_ROWS = 7
LOOKBACK_DAYS = 7
DAY = "_day"


def series_window(key: str | Sequence[str]) -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(F.col(DAY))


def with_day(df: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Adds the day number, unless the frame already carries it."""
    return df if DAY in df.columns else df.withColumn(DAY, day_number(date_col))


def _finish(out: DataFrame, had_day: bool) -> DataFrame:
    return out if had_day else out.drop(DAY)


def moving_average(
    df: DataFrame,
    measures: Mapping[str, str],
    key: str | Sequence[str] = "id",
    date_col: str = "report_date",
    rows: int = FRAME_ROWS,
) -> DataFrame:
    """Trailing ``rows``-row mean of each measure (NULLs skipped, short frames count).

    ``measures`` maps output column -> input column.
    """
    had = DAY in df.columns
    w = series_window(key).rowsBetween(-(rows - 1), 0)
    out = with_day(df, date_col)
    for name, src in measures.items():
        out = out.withColumn(name, F.avg(F.col(src)).over(w))
    return _finish(out, had)


def capped_moving_average(
    df: DataFrame,
    measures: Mapping[str, str],
    key: str | Sequence[str] = "id",
    date_col: str = "report_date",
    rows: int = FRAME_ROWS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Trailing mean over the last ``rows`` rows that are also dated within
    ``lookback_days`` days before the row.

    This is what a day-by-day incremental build gives when each day only
    sees a ``lookback_days``-day lookback. Both the row frame and the date
    frame are suffixes of the coin's series, so their intersection is the
    shorter one: the row frame when the date frame holds at least ``rows``
    rows, the date frame otherwise. Keys must be unique per (key, date).
    """
    had = DAY in df.columns
    w = series_window(key)
    by_rows = w.rowsBetween(-(rows - 1), 0)
    by_days = w.rangeBetween(-lookback_days, 0)
    out = with_day(df, date_col).withColumn("_n_days", F.count(F.lit(1)).over(by_days))
    for name, src in measures.items():
        x = F.col(src)
        out = out.withColumn(
            name,
            F.when(F.col("_n_days") >= rows, F.avg(x).over(by_rows)).otherwise(F.avg(x).over(by_days)),
        )
    return _finish(out.drop("_n_days"), had)


def lags(df: DataFrame, columns: Mapping[str, tuple[str, int]], key: str | Sequence[str], date_col: str = "report_date") -> DataFrame:
    """``columns`` maps output -> (input, offset); positive offsets look back, negative ones ahead."""
    had = DAY in df.columns
    w = series_window(key)
    out = with_day(df, date_col)
    for name, (src, offset) in columns.items():
        fn = F.lag(F.col(src), offset) if offset > 0 else F.lead(F.col(src), -offset)
        out = out.withColumn(name, fn.over(w))
    return _finish(out, had)


def rolling_stddev(
    df: DataFrame, value: str, out: str, key: str, date_col: str = "report_date", rows: int = FRAME_ROWS
) -> DataFrame:
    """Trailing ``rows``-row sample standard deviation (NULL below two values)."""
    had = DAY in df.columns
    w = series_window(key).rowsBetween(-(rows - 1), 0)
    return _finish(with_day(df, date_col).withColumn(out, F.stddev_samp(F.col(value)).over(w)), had)


def rolling_mean_of(
    df: DataFrame, exprs: Mapping[str, object], key: str | Sequence[str], date_col: str = "report_date", rows: int = FRAME_ROWS
) -> DataFrame:
    """Trailing ``rows``-row mean of arbitrary column expressions."""
    had = DAY in df.columns
    w = series_window(key).rowsBetween(-(rows - 1), 0)
    out = with_day(df, date_col)
    for name, e in exprs.items():
        out = out.withColumn(name, F.avg(e).over(w))
    return _finish(out, had)
