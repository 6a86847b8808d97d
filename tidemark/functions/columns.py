"""Column expressions shared by the jobs. All stay JVM-side (no Python UDFs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relative_change(x: str | Column, base: str | Column) -> Column:
    """``(x - base) / base``; NULL when base is 0 or NULL or x is NULL.

    The guard keeps the division from ever seeing a zero, so it is safe with
    ANSI mode on.
    """
    x, base = col(x), col(base)
    return F.when(base != 0, (x - base) / base)


def gain(delta: str | Column) -> Column:
    """Positive part of a change; 0 for a fall, no change or a NULL change."""
    d = col(delta)
    return F.when(d > 0, d).otherwise(F.lit(0.0))


def loss(delta: str | Column) -> Column:
    """Size of a fall; 0 for a rise, no change or a NULL change."""
    d = col(delta)
    return F.when(d < 0, -d).otherwise(F.lit(0.0))


def rsi(avg_gain: str | Column, avg_loss: str | Column) -> Column:
    """Simple relative strength index: 100 when there is no average loss."""
    g, lo = col(avg_gain), col(avg_loss)
    return F.when(lo == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo))


def direction_label(price: str | Column, next_price: str | Column) -> Column:
    """1 for a rise, 0 for a fall, NULL without a next price, else -1.

    -1 covers an unchanged price and a NULL price followed by a known one.
    """
    p, n = col(price), col(next_price)
    return (
        F.when(n > p, F.lit(1))
        .when(n.isNull(), F.lit(None).cast("int"))
        .when(n < p, F.lit(0))
        .otherwise(F.lit(-1))
        .cast("int")
    )


def day_number(d: str | Column) -> Column:
    """Days since 1970-01-01, so that date ranges can frame a window."""
    return F.unix_date(col(d))


def midnight_utc(d: str | Column) -> Column:
    """The first instant (midnight UTC) of a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(col(d)).cast("bigint") * F.lit(86400))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from ``start`` to ``end`` (timestamps) as DOUBLE, microsecond exact."""
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def date_param(d: str | Column) -> Column:
    """A date written day first, ``dd-MM-yyyy``, as the snapshot endpoint expects."""
    return F.date_format(col(d), "dd-MM-yyyy")


def snapshot_path(coin: str | Column) -> Column:
    """Endpoint path of a coin's daily snapshot."""
    return F.concat(F.lit("/coins/"), col(coin), F.lit("/history"))


def timestamp_lit(value: dt.datetime | str) -> Column:
    """An instant given as a datetime or ISO string; naive values are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = round(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def date_lit(value: dt.date | str) -> Column:
    return F.to_date(F.lit(str(value)))
