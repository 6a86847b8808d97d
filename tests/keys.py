"""Key columns of each job's result, used to line rows up when comparing."""

KEYS = {
    "dedupe_latest": ["id", "report_date"],
    "fact_full_refresh": ["id", "report_date"],
    "fact_backfill": ["id", "report_date"],
    "fact_incremental": ["id", "report_date"],
    "fact_as_loaded": ["id", "report_date"],
    "late_row_repair": ["id", "report_date"],
    "backfill_vs_refresh_diff": ["id", "report_date", "measure"],
    "keyed_upsert": ["id", "report_date"],
    "schema_evolution": ["id", "report_date"],
    "feature_table": ["coin_id", "report_date"],
    "rolling_volatility": ["coin_id", "report_date"],
    "rsi": ["coin_id", "report_date"],
    "latest_features": ["coin_id"],
    "drop_failed_responses": ["request_id"],
    "response_quarantine": ["request_id"],
    "flatten_snapshot": ["request_id"],
    "request_grid": ["coin", "report_date"],
    "refetch_list": ["coin", "report_date"],
    "fetch_status_summary": ["report_date", "status", "outcome"],
    "renamed_responses": ["coin", "body_id"],
    "quality_gate": ["rule_name"],
    "raw_source_checks": ["rule_name"],
    "rule_violations": ["rule_name", "table_name", "id", "report_date", "row_id"],
    "check_unique": ["id", "report_date"],
    "check_freshness": ["latest_date"],
    "coin_freshness": ["coin_id"],
    "coverage_gaps": ["id", "gap_start"],
    "coin_coverage": ["id"],
    "reload_audit": ["id", "report_date"],
    "late_arrivals": ["row_id"],
    "registry_drift": ["kind", "coin_id"],
    "load_summary": ["load_id"],
    "symbol_collisions": ["symbol"],
    "run_targets": ["run_id"],
    "training_set": ["coin_id", "report_date"],
    "chronological_split": ["coin_id", "report_date"],
    "stratified_folds": ["coin_id", "report_date"],
    "encode_category": ["coin_id"],
    "label_balance": ["stage", "target_direction"],
    "classification_metrics": ["rows"],
    "confusion_matrix": ["actual", "predicted"],
    "staging_view": ["row_id", "loaded_at", "load_id", "report_date", "id"],
    "upsert_anti_join": ["id", "report_date"],
    "lag_features": ["coin_id", "report_date"],
    "lead_price": ["coin_id", "report_date"],
    "rolling_gain_loss": ["coin_id", "report_date"],
    "ordered_features": ["coin_id", "report_date"],
    "check_not_null": ["rule_name"],
    "check_range": ["rule_name"],
    "check_expression": ["rule_name"],
    "daily_gate_history": ["report_date", "rule_name"],
    "stream_fact_updates": ["id", "report_date"],
    "stream_quality_monitor": ["report_date", "rule_name"],
    "price_versions": ["id", "report_date", "version"],
    "market_index": ["report_date"],
    "land_snapshots": ["coin", "report_date"],
    "catch_up_runs": ["id", "report_date"],
    "stream_ingest_order": ["request_id"],
}
