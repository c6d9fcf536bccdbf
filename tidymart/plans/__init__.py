"""The shop jobs. Each ``*_job(spark, data_dir, ...)`` reads the raw tables under
``data_dir`` and returns a DataFrame; the DataFrame-level functions beside them compose
into the cleaning and normalization flows. Reference SQL files beside the modules state,
for DuckDB over the same raw tables, what some of the jobs return; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text stored beside the jobs as ``<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference SQL file."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
