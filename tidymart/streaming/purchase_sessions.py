"""Maintain the start-to-purchase session table while web events stream in.

Per-session partial results (first event, last purchase) are kept in Spark's state store by a
streaming aggregation with no watermark, so late rows are never dropped and repeated rows
cannot change a session (min and max ignore copies). Each micro-batch emits the sessions it
changed; ``foreachBatch`` writes them under the batch id, replacing any earlier attempt of the
same batch, and the table is the newest version of every session. Every ``compact_every``
batches a snapshot of the newest versions is written, so a read takes the newest snapshot
plus the few change folders after it (both found by partition pruning). The checkpoint makes
a restart resume at the first unfinished batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.times import parse_utc_text
from tidymart.operators.sessions import SESSION_KEYS, session_parts, sessions_from_parts
from tidymart.session import join_path, new_location
from tidymart.sources.tables import table_path
from tidymart.streaming.clean_events import event_stream

_CHANGES = "changes"
_SNAPSHOTS = "snapshots"


def _write_changes(out_dir: str, compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = join_path(out_dir, _CHANGES, f"batch={batch_id}")
        batch.withColumn("__batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(path)
        if compact_every and (batch_id + 1) % compact_every == 0:
            snapshot = _latest_parts(batch.sparkSession, out_dir, before=batch_id)
            target = join_path(out_dir, _SNAPSHOTS, f"upto={batch_id}")
            snapshot.write.mode("overwrite").parquet(target)

    return write


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _latest_parts(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Newest (first, last_purchase) per session: the newest snapshot plus later changes.

    With ``before``, snapshots from that batch on are ignored, so a retried batch never
    reads the snapshot it is about to replace.
    """
    changes = spark.read.parquet(join_path(out_dir, _CHANGES))
    snaps = _read_or_none(spark, join_path(out_dir, _SNAPSHOTS))
    if snaps is not None and before is not None:
        snaps = snaps.where(F.col("upto") < before)
    if snaps is not None and not snaps.isEmpty():
        upto = snaps.agg(F.max("upto")).scalar()
        base = snaps.where(F.col("upto") == upto).select(*SESSION_KEYS, "first", "last_purchase", "__batch")
        newer = changes.where(F.col("batch") > upto).select(*SESSION_KEYS, "first", "last_purchase", "__batch")
        changes = base.unionByName(newer)
    latest = changes.groupBy(*SESSION_KEYS).agg(F.max_by(F.struct("first", "last_purchase"), "__batch").alias("__v"), F.max("__batch").alias("__batch"))
    return latest.select(*SESSION_KEYS, "__v.first", "__v.last_purchase", "__batch")


def start_purchase_sessions(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = 20,
):
    """Start the session stream over web-event files under ``source``; returns the query."""
    events = event_stream(spark, source, max_files_per_trigger).withColumn("created_at", parse_utc_text("created_at"))
    parts = session_parts(events)
    writer = (
        parts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_changes(out_dir, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_purchase_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current session table: the newest version of each session that has a purchase."""
    return sessions_from_parts(_latest_parts(spark, out_dir))


def stream_purchase_sessions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the web events under ``data_dir`` into the session table, publish it and return it.

    The stream's change log stays beside the table, in ``_session_log``.
    """
    base = out_dir or new_location(spark, "stream-purchase-sessions")
    table, log = join_path(base, "start_to_end_purchase_events"), join_path(base, "_session_log")
    query = start_purchase_sessions(spark, table_path(data_dir, "web_events"), log, join_path(base, "_checkpoint"))
    query.awaitTermination()
    read_purchase_sessions(spark, log).write.parquet(table)
    return spark.read.parquet(table)
