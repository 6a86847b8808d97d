"""Column names and table schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw measures as flattened from the snapshot body, by short name.
MEASURES: dict[str, str] = {
    "price": "market_data__current_price__usd",
    "cap": "market_data__market_cap__usd",
    "volume": "market_data__total_volume__usd",
}

# The eleven body fields a snapshot is flattened into, in raw-table order.
BODY_COLUMNS: list[str] = [
    "id",
    "symbol",
    "name",
    "image__thumb",
    "image__small",
    "market_data__current_price__usd",
    "market_data__market_cap__usd",
    "market_data__total_volume__usd",
    "community_data__reddit_average_posts_48h",
    "community_data__reddit_average_comments_48h",
    "community_data__reddit_accounts_active_48h",
]

LINEAGE_COLUMNS: list[str] = ["load_id", "row_id", "loaded_at"]

RAW_COLUMNS: list[str] = BODY_COLUMNS + ["report_date"] + LINEAGE_COLUMNS

AVG_SUFFIX = "_moving_avg_7d"

FACT_COLUMNS: list[str] = [
    "id",
    "symbol",
    "name",
    "image__small",
    "report_date",
    MEASURES["price"],
    MEASURES["cap"],
    MEASURES["volume"],
    "price" + AVG_SUFFIX,
    "cap" + AVG_SUFFIX,
    "volume" + AVG_SUFFIX,
]

FACT_KEY: list[str] = ["id", "report_date"]

# Numeric model inputs of the feature table, in model order.
NUMERIC_FEATURES: list[str] = [
    "price",
    "lag_price_1d",
    "lag_price_7d",
    "price_moving_avg_7d",
    "cap",
    "lag_cap_1d",
    "lag_cap_7d",
    "cap_moving_avg_7d",
    "volume",
    "lag_volume_1d",
    "lag_volume_7d",
    "volume_moving_avg_7d",
    "price_diff_1d",
    "price_diff_7d",
    "price_diff_avg_7d",
    "cap_diff_1d",
    "cap_diff_7d",
    "cap_diff_avg_7d",
    "volume_diff_1d",
    "volume_diff_7d",
    "volume_diff_avg_7d",
    "rsi_7d",
]

MODEL_INPUTS: list[str] = ["coin_id"] + NUMERIC_FEATURES

FEATURE_COLUMNS: list[str] = ["coin_id", "report_date"] + NUMERIC_FEATURES + ["target_direction"]

LABEL = "target_direction"

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BODY_COLUMNS[:5]]
    + [T.StructField(c, T.DoubleType()) for c in BODY_COLUMNS[5:]]
    + [
        T.StructField("report_date", T.DateType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("row_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("coin", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("tracked", T.BooleanType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("logical_date", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
    ]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_kind", T.StringType()),
        T.StructField("argument", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

GRID_SCHEMA = T.StructType(
    [
        T.StructField("candidate_id", T.IntegerType()),
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
    ]
)

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("source", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "price_loads": RAW_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "coin_registry": REGISTRY_SCHEMA,
    "daily_runs": RUNS_SCHEMA,
    "quality_rules": RULES_SCHEMA,
    "search_grid": GRID_SCHEMA,
    "document_changes": CHANGES_SCHEMA,
}
