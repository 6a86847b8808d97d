"""Jobs composed from the operators.

Each ``<name>.sql`` file beside these modules states in DuckDB SQL, over the
stored tables registered as views under their own names, what the job of
the same name returns. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str:
    """The SQL statement that states the result of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def check_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
