"""Writers and readers of several tables that belong together.

Every job writes to a new location and never overwrites its inputs. A folder of tables gets a marker when
the last one is written, and readers refuse a folder without it, so nobody sees half of a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidymart.session import join_path


#: The marker of a finished folder: a table of its tables' names.
COMPLETE = "_complete"


class ChecksFailed(RuntimeError):
    """Raised when a gate check fails, so nothing is written."""


class IncompleteTables(RuntimeError):
    """Raised when a folder of tables has no marker: its job failed or still runs."""


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Write one table as Parquet to a path that must not exist yet."""
    writer = df.write.mode("errorifexists")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame],
    out_dir: str,
    checks: Iterable[Callable[[], None]] = (),
) -> dict[str, str]:
    """Run each gate check, write every table under ``out_dir/<name>``, and mark the folder as complete.

    A check is a callable that raises (for example ``ChecksFailed``) to block the write;
    all checks run before the first table is written. Returns the written paths.
    """
    for check in checks:
        check()
    paths = {}
    for name, df in tables.items():
        path = join_path(out_dir, name)
        write_table(df, path)
        paths[name] = path
    mark_complete(next(iter(tables.values())).sparkSession, out_dir, tables)
    return paths


def mark_complete(spark: SparkSession, out_dir: str, names: Iterable[str]) -> None:
    """Let readers use the tables under ``out_dir``."""
    write_table(spark.createDataFrame([(n,) for n in names], "table_name string").coalesce(1), join_path(out_dir, COMPLETE))


def read_tables(spark: SparkSession, out_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read tables of a complete folder back, with the lineage cut at the files; ``IncompleteTables`` if it isn't."""
    try:
        spark.read.parquet(join_path(out_dir, COMPLETE))
    except AnalysisException as missing:
        raise IncompleteTables(f"{out_dir} isn't complete; its job failed or still runs") from missing
    return {n: spark.read.parquet(join_path(out_dir, n)) for n in names}
