"""Structured Streaming jobs: exactly-once ingest of landed responses, fact
updates per landed day and running quality counts."""

from importlib import resources


def check_sql(name: str) -> str:
    """The SQL statement (DuckDB, tables as views) that states the final result of stream job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def check_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
