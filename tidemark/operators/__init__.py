"""Reusable DataFrame operators: newest-row dedupe, trailing windows, keyed
upserts on partitioned Parquet, distributed ranking, gap runs and
point-in-time fact builds."""
