"""The replayed gate equals a gate evaluated on the tables as each run saw them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import plan_text
from tidemark.plans import fact, gate_replay, quality
from tidemark.schema import RAW_SCHEMA
from tidemark.sources import tables

RUNS = "run_id long, logical_date date, attempt int, started_at timestamp, ended_at timestamp, state string"


def gate_of(raw, as_written, rules, run):
    """Failures and gate by rule, from the tables cut off at one run; an empty table has no failures."""
    frames = {
        quality.RAW_TABLE: raw.where(F.col("loaded_at") <= F.lit(run.cutoff)),
        quality.FACT_TABLE: as_written.where(F.col("report_date") <= F.lit(run.target_date)),
    }
    report = quality.evaluate(frames, rules, run.cutoff.isoformat(sep=" "))
    empty = {name for name, df in frames.items() if df.isEmpty()}
    failures = {r.rule_name: 0 if r.table_name in empty else r.failures for r in report.collect()}
    passed = not any(failures[r.name] for r in rules if r.severity == "error")
    return {name: (n, passed) for name, n in failures.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_the_gate_at_single_runs(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    raw, runs = tables.price_loads(spark, data_dir).cache(), tables.daily_runs(spark, data_dir)
    rules = quality.load_rules(tables.quality_rules(spark, data_dir))
    rules += [quality.Rule("made_up_raw_key", quality.RAW_TABLE, "id, report_date", "unique", None, "warn")]
    got = {}
    for r in gate_replay.gate_as_loaded(raw, runs, rules).collect():
        got.setdefault(r.run_id, {})[r.rule_name] = (r.failures, r.gate_ok)
    ended = fact.successful_runs(runs).where("cutoff IS NOT NULL").orderBy("cutoff").collect()
    assert set(got) == {r.run_id for r in ended} and all(len(found) == len(rules) for found in got.values())
    as_written = fact.as_loaded(raw, runs).cache()
    for run in ended[:: max(1, len(ended) // 4)] + ended[-1:]:
        assert got[run.run_id] == gate_of(raw, as_written, rules, run)


def test_rows_count_from_the_run_that_sees_them(spark):
    """Made-up loads: a repeated key, a row without price, and rows loaded before the first and after the last run."""
    def at(day, hour=12):
        return dt.datetime(2025, 3, day, hour)

    def row(coin, day, price, loaded):
        return (coin, coin, coin, None, None, price, price, price, None, None, None, dt.date(2025, 3, day), 1, "r", loaded)

    loads = [row("a", 1, 1.0, at(1)), row("a", 1, None, at(5)), row("a", 1, 1.0, at(9, 11)), row("b", 8, None, at(9, 13))]
    raw = spark.createDataFrame(loads, RAW_SCHEMA)
    ends = {1: (2, at(3)), 2: (4, at(9)), 3: (3, at(9)), 4: (6, None), 5: (7, at(4))}
    runs = spark.createDataFrame([(i, dt.date(2025, 3, day), 1, at(1), end, "success") for i, (day, end) in ends.items()], RUNS)
    rules = [
        quality.Rule("key", quality.RAW_TABLE, "id,report_date", "unique", None, "error"),
        quality.Rule("price", quality.RAW_TABLE, "market_data__current_price__usd", "not_null", None, "warn"),
        quality.Rule("fresh", quality.RAW_TABLE, "report_date", "freshness", "72", "warn"),
        quality.Rule("written", quality.FACT_TABLE, "id", "freshness", "72", "warn"),
    ]
    found = {(r.run_id, r.rule_name): (r.failures, r.gate_ok) for r in gate_replay.gate_as_loaded(raw, runs, rules).collect()}
    assert {run for run, _ in found} == {1, 2, 3, 5}
    assert [found[run, "key"] for run in (1, 5, 2, 3)] == [(0, True), (0, True), (1, False), (1, False)]
    assert [found[run, "price"][0] for run in (1, 5, 2, 3)] == [0, 0, 1, 1]
    assert [found[run, "fresh"][0] for run in (1, 5, 2, 3)] == [0, 1, 1, 1]
    none_left = gate_replay.gate_as_loaded(raw, runs.where("run_id = 4"), rules)
    assert none_left.count() == 0


def test_raw_rows_are_not_repeated_for_the_fact(spark, sf0001):
    raw, runs = tables.price_loads(spark, sf0001), tables.daily_runs(spark, sf0001)
    rules = [quality.Rule("price", quality.FACT_TABLE, "market_data__current_price__usd", "not_null", None, "warn")]
    plan = plan_text(gate_replay.gate_as_loaded(raw, runs, rules))
    assert "explode(sequence(report_date" not in plan and "explode(sequence(date_sub(target_date" in plan


def test_only_columns_named_by_rules_are_read_for_the_fact(spark, sf0001):
    raw, runs = tables.price_loads(spark, sf0001), tables.daily_runs(spark, sf0001)
    rules = [quality.Rule("average", quality.FACT_TABLE, "price_moving_avg_7d", "expression", "<= 2 * Market_data__market_cap__usd", "warn")]
    columns = gate_replay.fact_columns(rules)
    assert columns == ["id", "report_date", "market_data__market_cap__usd", "price_moving_avg_7d"]
    assert gate_replay.gate_as_loaded(raw.drop("symbol", "name", "image__small"), runs, rules).count() > 0
    few, whole = fact.as_loaded(raw, runs, columns), fact.as_loaded(raw, runs).select(*columns, "run_id")
    assert few.count() == whole.count() > 0 and few.exceptAll(whole).isEmpty()
