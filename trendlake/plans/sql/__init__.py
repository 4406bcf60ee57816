"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<report>.sql`` file computes the same rows as the Spark report of that
name, over the landed tables registered as views under their own names.  The
test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
