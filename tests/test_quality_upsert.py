"""Quality rules and the gate, keyed upserts and schema evolution."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import upsert as up
from tidemark.plans import quality
from tidemark.plans.quality import Rule
from tidemark.session import new_work_dir

DAY = dt.date(2025, 2, 1)

FACT_RULES = [
    Rule("fact_id_not_null", "price_fact", "id", "not_null", None, "error"),
    Rule("fact_date_not_null", "price_fact", "report_date", "not_null", None, "error"),
    Rule("fact_price_not_null", "price_fact", "market_data__current_price__usd", "not_null", None, "error"),
    Rule("fact_price_min", "price_fact", "market_data__current_price__usd", "min_value", "0", "error"),
    Rule("fact_avg_not_null", "price_fact", "price_moving_avg_7d", "not_null", None, "warn"),
    Rule("fact_avg_expression", "price_fact", "price_moving_avg_7d", "expression", ">= 0", "error"),
    Rule("fact_key_unique", "price_fact", "id,report_date", "unique", None, "error"),
]


def fact_rows(spark):
    rows = [("a", 0.0, 0.0), ("a", 5.0, 5.0), ("b", None, None), ("c", -1.0, -1.0), (None, 2.0, 2.0)]
    return spark.createDataFrame(
        [(i, DAY, p, a) for i, p, a in rows],
        "id string, report_date date, market_data__current_price__usd double, price_moving_avg_7d double",
    )


def test_gate_worked_example(spark):
    report = {r.rule_name: r for r in quality.evaluate({"price_fact": fact_rows(spark)}, FACT_RULES).collect()}
    assert report["fact_date_not_null"].failures == 0
    for name in ("fact_id_not_null", "fact_price_not_null", "fact_price_min", "fact_avg_not_null",
                 "fact_avg_expression", "fact_key_unique"):
        assert report[name].failures == 1, name
    assert report["fact_avg_not_null"].status == "warn"
    assert report["fact_price_min"].status == "error"
    assert not any(r.gate_ok for r in report.values())
    with pytest.raises(quality.QualityGateFailed):
        quality.require_gate(quality.evaluate({"price_fact": fact_rows(spark)}, FACT_RULES))


def test_warn_alone_keeps_gate_open_and_freshness_clock(spark):
    rules = [Rule("fresh", "price_loads", "report_date", "freshness", "24", "warn")]
    raw = spark.createDataFrame([(DAY,)], "report_date date")
    ok = quality.evaluate({"price_loads": raw}, rules, as_of="2025-02-01 23:00:00").first()
    late = quality.evaluate({"price_loads": raw}, rules, as_of="2025-02-02 08:30:00").first()
    assert (ok.failures, ok.status, ok.gate_ok) == (0, "pass", True)
    assert (late.failures, late.status, late.gate_ok) == (1, "warn", True)
    f = quality.check_freshness(raw, "2025-02-02 08:30:00").first()
    assert (f.age_hours, f.status) == (32.5, "warn")


def test_violations_match_counts_and_days_sum_to_totals(spark, sf001):
    tables_ = quality.quality_tables(spark, sf001)
    rules = quality.load_rules(quality.tables.quality_rules(spark, sf001))
    totals = {r.rule_name: r.failures for r in quality.evaluate(tables_, rules).collect()}
    listed = {r.rule_name: r["count"] for r in quality.violations(tables_, rules).groupBy("rule_name").count().collect()}
    per_day = quality.evaluate_by_date(tables_, rules).groupBy("rule_name").agg(F.sum("failures").alias("n"))
    for r in rules:
        if r.kind in quality.ROW_KINDS:
            assert listed.get(r.name, 0) == totals[r.name]
            assert per_day.where(F.col("rule_name") == r.name).first().n == totals[r.name]
    fresh = quality.evaluate_by_date(tables_, rules).where("rule_name = 'raw_freshness'")
    assert fresh.where("status <> 'warn'").count() == 0


def stored(spark, rows, extra=None):
    cols = "id string, report_date date, price double" + (f", {extra}" if extra else "")
    return spark.createDataFrame(rows, cols)


def read_back(spark, path):
    return [tuple(r) for r in up.read_table(spark, path, ["id", "report_date", "price", "extra"]).collect()]


def test_upsert_keeps_other_coins_and_adds_columns(spark):
    d1, d2 = DAY, DAY + dt.timedelta(days=1)
    path = new_work_dir(spark, "test-upsert")
    up.overwrite(stored(spark, [("a", d1, 10.0), ("a", d2, 11.0), ("b", d2, 20.0), (None, d2, 1.0)]), path)
    batch = stored(spark, [("a", d2, 12.0, 7), (None, d2, 2.0, 8)], "extra int")
    up.upsert(spark, batch, path, ["id", "report_date"])
    expected = [
        ("a", d1, 10.0, None), ("a", d2, 12.0, 7), ("b", d2, 20.0, None), (None, d2, 1.0, None), (None, d2, 2.0, 8)
    ]
    key = lambda r: tuple((x is None, str(x)) for x in r)  # NULLs sort apart from values
    got = read_back(spark, path)
    assert sorted(got, key=key) == sorted(expected, key=key)
    up.upsert(spark, stored(spark, [("a", d2, 12.0, 7)], "extra int"), path, ["id", "report_date"])
    assert sorted(read_back(spark, path), key=key) == sorted(expected, key=key)


def test_schema_evolution_job(spark, sf001):
    from tidemark.plans import fact

    out = fact.schema_evolution_job(spark, sf001)
    assert out.columns[-1] == "reddit_posts_48h" and len(out.columns) == 12
    day = out.where(F.col("report_date") == "2025-12-31")
    assert day.where(F.col("image__small").isNotNull()).count() == 0
    assert out.where(F.col("report_date") != "2025-12-31").where(F.col("reddit_posts_48h").isNotNull()).count() == 0


def test_rules_of_unknown_kind_or_table_are_errors(spark):
    schema = "rule_name string, table_name string, column_name string, check_kind string, argument string, severity string, enabled boolean"
    for table, kind in (("price_loads", "not_nul"), ("price_facts", "not_null")):
        rules = spark.createDataFrame([("r", table, "id", kind, None, "error", True)], schema)
        with pytest.raises(ValueError, match="unknown check kind or table"):
            quality.load_rules(rules)


def test_writes_give_few_files_and_replace_old_months(spark):
    import glob

    path = new_work_dir(spark, "test-files")
    rows = spark.range(0, 300, 1, 16).selectExpr("concat('c', id) AS id", "date_add(date'2025-01-01', cast(id % 59 AS int)) AS report_date")
    up.append(rows, path)
    files = glob.glob(path.removeprefix("file:") + "/*/*.parquet")
    assert len(files) == 2
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        up.overwrite(rows.where("report_date < '2025-02-01'"), path)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert up.read_table(spark, path).where("report_date >= '2025-02-01'").count() == 0
