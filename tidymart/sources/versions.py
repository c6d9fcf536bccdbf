"""Tables that change together, kept in versions.

A version is a list of table paths, written after the tables themselves. Readers take the newest list, so
they find the tables of one version, complete, whatever a job is writing or failed to write. Tables that a
version doesn't change are listed with their old paths, and those that it only adds rows to with one path more. Published files never change; old ones are left for
their owner to clear. One job at a time may publish to a folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidymart.session import join_path
from tidymart.sources.sinks import write_table

_LISTS = "_versions"
_SCHEMA = "version long, table_name string, path string"


def _listed(spark: SparkSession, folder: str, version: int | None = None) -> tuple[int, dict[str, list[str]]]:
    """The newest version up to ``version`` and its paths by table; 0 and none if nothing is published."""
    try:
        lists = spark.read.schema(_SCHEMA).parquet(join_path(folder, _LISTS, "*"))
        rows = lists.where(f"version <= {version}").collect() if version else lists.collect()
    except AnalysisException:  # no list yet
        rows = []
    newest = max((r.version for r in rows), default=0)
    paths: dict[str, list[str]] = {}
    for r in rows:
        if r.version == newest:
            paths.setdefault(r.table_name, []).append(r.path)
    return newest, paths


def publish(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame], added: Mapping[str, DataFrame] | None = None) -> int:
    """Write ``tables`` and make them current together, beside the other tables of the newest version; returns the new version.

    The rows of ``added`` join those that their tables have, which aren't written again. A table can't be in both.
    """
    newest, paths = _listed(spark, folder)
    name = f"{newest + 1}-{uuid.uuid4().hex[:12]}"
    kept = {table: paths.get(table, []) for table in added or {}}
    for table, df in [*tables.items(), *(added or {}).items()]:
        write_table(df, join_path(folder, name, table))
        paths[table] = [*kept.get(table, []), join_path(name, table)]
    rows = [(newest + 1, table, path) for table, parts in paths.items() for path in parts]
    write_table(spark.createDataFrame(rows, _SCHEMA).coalesce(1), join_path(folder, _LISTS, name))
    return newest + 1


def published(spark: SparkSession, folder: str, version: int | None = None) -> dict[str, DataFrame]:
    """The tables of the newest version, or of the newest up to ``version``; none before the first one."""
    return {table: spark.read.parquet(*[join_path(folder, p) for p in parts]) for table, parts in _listed(spark, folder, version)[1].items()}
