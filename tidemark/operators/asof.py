"""Point-in-time fact rows: what a day's job saw when it ran.

Given targets ``(target_date, cutoff)``, the fact row of coin c for day D is
computed from the raw rows loaded at or before the cutoff and dated D-7..D,
keeping the newest load of each coin-day. A raw row can so serve eight target
days. It isn't repeated for them: each report date lists the cutoffs of its
eight targets (a table of one row a calendar day, sent to every task), and a row
notes which of them it meets. Of a coin-day's rows that meet the same ones only
the newest is kept, before the shuffle. Each target day then finds its rows in
its coin's last eight days.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.dedupe import LOAD_ORDER, latest_per_key
from tidemark.operators.windows import DAY, FRAME_ROWS, LOOKBACK_DAYS, series_window, with_day
from tidemark.schema import AVG_SUFFIX, FACT_COLUMNS, FACT_KEY, MEASURES

#: Bit k is set when a row was loaded before the cutoff of the target k days after its date.
MEETS = "_meets"
AVERAGES = {f"{short}{AVG_SUFFIX}": src for short, src in MEASURES.items()}


def fact_as_of(raw: DataFrame, targets: DataFrame, carry: list[str] | None = None, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Fact rows of each target day as of its cutoff.

    ``targets`` has ``target_date``, ``cutoff`` (timestamp) and any ``carry``
    columns, one row per target date. Output: ``columns`` of the fact plus
    ``carry``. Only what these columns need is read and shuffled.
    """
    carry = carry or []
    averages = {name: src for name, src in AVERAGES.items() if name in columns}
    inputs = [c for c in FACT_COLUMNS if c in (*FACT_KEY, *averages.values()) or c in columns and c not in AVERAGES]
    reach, ahead = range(LOOKBACK_DAYS + 1), F.datediff("target_date", "report_date")
    served = F.explode(F.sequence(F.date_sub("target_date", LOOKBACK_DAYS), "target_date")).alias("report_date")
    days = targets.select("*", served).groupBy("report_date").agg(
        *[F.max(F.when(ahead == k, F.col("cutoff"))).alias(f"_cutoff_{k}") for k in reach],
        *[F.max(F.when(ahead == 0, F.col(c))).alias(c) for c in carry],
    )
    meets = functools.reduce(Column.bitwiseOR, [F.when(F.col("loaded_at") <= F.col(f"_cutoff_{k}"), 1 << k).otherwise(0) for k in reach])
    visible = raw.where(F.col("id").isNotNull()).select(*inputs, *LOAD_ORDER).join(F.broadcast(days), "report_date").withColumn(MEETS, meets).where(F.col(MEETS) > 0)
    newest = with_day(latest_per_key(visible, ["id", "report_date", MEETS], LOAD_ORDER, [*inputs, MEETS, "loaded_at", *carry]))

    # A later load of a coin-day meets fewer cutoffs, so loads that meet different ones differ in loaded_at.
    loads = F.collect_list(F.struct(DAY, "loaded_at", MEETS, *averages.values())).over(series_window("id").rangeBetween(-LOOKBACK_DAYS, 0))
    seen = F.array_sort(F.filter("_loads", lambda x: F.getbit(x[MEETS], F.col(DAY) - x[DAY]) == 1))
    last_of_day = F.filter("_seen", lambda x, i: ~F.get("_seen", i + 1)[DAY].eqNullSafe(x[DAY]))
    framed = newest.withColumn("_loads", loads).where(F.getbit(MEETS, F.lit(0)) == 1).withColumn("_seen", seen)
    framed = framed.where(F.element_at("_seen", -1)["loaded_at"] == F.col("loaded_at")).withColumn("_rows", last_of_day)
    framed = framed.withColumn("_rows", F.slice("_rows", F.greatest(F.size("_rows") - (FRAME_ROWS - 1), F.lit(1)), FRAME_ROWS))

    def average(measure: str) -> Column:
        known = F.array_compact(F.transform("_rows", lambda x: x[measure]))
        return F.try_divide(F.aggregate(known, F.lit(0.0), lambda total, x: total + x), F.size(known))

    return framed.select(*inputs, *[average(src).alias(name) for name, src in averages.items()], *carry).select(*columns, *carry)


def series_as_of(raw: DataFrame, targets: DataFrame, columns: Sequence[str], rows: int) -> DataFrame:
    """Each coin's last ``rows`` staged rows (sometimes more) up to each target day, as of its cutoff.

    Only coins with a visible row on the target day itself are returned.
    ``targets`` has ``target_date``, ``cutoff`` and any other columns, one row
    per target date; all but the cutoff are added to the output.

    Gaps make the reach in days unbounded, so dates are matched by count. A
    coin-day is steady when no run from its own day on misses it. One with
    ``rows`` steady days after it is never among the last ``rows``, so
    numbering the steady days gives an equi-join in which a coin-day meets
    about ``rows`` targets, however long the gaps are.
    """
    ahead = Window.orderBy("target_date").rowsBetween(0, Window.unboundedFollowing)
    runs = targets.where(F.col("cutoff").isNotNull()).withColumn("_earliest", F.min("cutoff").over(ahead))
    known = raw.where(F.col("id").isNotNull())
    days = known.groupBy("id", "report_date").agg(F.min("loaded_at").alias("_first"))
    days = days.join(runs.withColumnRenamed("target_date", "report_date"), "report_date", "left")
    so_far = Window.partitionBy("id").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("_steady", F.count_if(F.col("_first") <= F.col("_earliest")).over(so_far)).checkpoint()

    carried = [c for c in targets.columns if c not in ("target_date", "cutoff")]
    reach = F.explode(F.sequence(F.col("_steady") - (rows - 1), F.col("_steady"))).alias("_steady")
    wanted = days.where(F.col("_first") <= F.col("cutoff")).select("id", F.col("report_date").alias("target_date"), "cutoff", *carried, reach)
    served = days.select("id", "report_date", "_steady").join(wanted, ["id", "_steady"]).where(F.col("report_date") <= F.col("target_date"))
    visible = known.select(*columns, *LOAD_ORDER).join(served, ["id", "report_date"]).where(F.col("loaded_at") <= F.col("cutoff"))
    out = [*columns, "target_date", *carried]
    return latest_per_key(visible, ["target_date", "id", "report_date"], LOAD_ORDER, out)


def landed_day_targets(raw: DataFrame) -> DataFrame:
    """One target per report date, cut off at the last load of any row of that date."""
    return raw.groupBy(F.col("report_date").alias("target_date")).agg(F.max("loaded_at").alias("cutoff"))
