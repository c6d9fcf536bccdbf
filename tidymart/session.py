"""Session helpers: where jobs put the tables they write and the lineage they cut."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Outputs and checkpoints must live where every executor can read them, so the folder
    comes from the session: its ``spark.checkpoint.dir`` setting, or the checkpoint folder
    already registered with the SparkContext. Only a local-mode session with neither gets
    a private folder, registered as its checkpoint folder; a cluster session without one is
    an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidymart-"))
        folder = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the shared folder, for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps, and retries after a lost executor, then reuse it instead of computing it
    again, and Spark knows its size when it chooses a join.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def freeze(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where a later step must see exactly the rows an earlier action saw, for example
    when ids are numbered from per-partition counts.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_path(base: str, *parts: str) -> str:
    """Join path parts with ``/`` so URIs such as ``s3a://`` or ``file:`` stay intact."""
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])

