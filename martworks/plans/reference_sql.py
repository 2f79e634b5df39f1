"""Reference SQL (DuckDB dialect) stating what each query returns, over the raw feeds
registered as views under their own names. Tests compare the Spark jobs with it."""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The reference SQL stored as ``<name>.sql`` beside the plan modules."""
    return resources.files("martworks.plans").joinpath(f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    names = sorted(p.name[:-4] for p in resources.files("martworks.plans").iterdir()
                   if p.name.endswith(".sql"))
    return {name: sql_text(name) for name in names}
