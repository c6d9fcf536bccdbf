"""Clean web events continuously as files arrive.

The stream reads web-event files in arrival order, applies the same city repair and time
parsing as the batch cleaning job (a stream-static join with the fixed postal lookup), and
appends to a Parquet table through Spark's file sink. The sink's commit log and the query
checkpoint make the output exactly-once: stopping and restarting neither loses nor doubles
a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidymart.plans.cleaning import clean_web_events
from tidymart.session import join_path, new_location
from tidymart.sources.schemas import WEB_EVENTS
from tidymart.sources.tables import load_postal_lookup, table_path


def as_glob(path: str) -> str:
    """The same path written as a glob, so the file source accepts a single file as well as
    a folder (the file source needs a folder unless the path is a pattern)."""
    if any(ch in path for ch in "*?[{"):
        return path
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


# A micro-batch takes files up to this size together, so a backlog neither runs file by file nor all at once.
BATCH_BYTES = 100_000_000_000


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Web-event files at ``source`` (a file, a folder or a glob) as a stream, oldest file first.

    No file is too old to be read, however late it arrives.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.schema(WEB_EVENTS)
        .option(*limit)
        .option("maxFileAge", "36500d")
        .option("latestFirst", False)
        .parquet(as_glob(source))
    )


def start_clean_events(
    spark: SparkSession,
    source: str,
    lookup_path: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the cleaning stream; returns the ``StreamingQuery``.

    With ``available_now`` the query processes what has arrived and stops; otherwise it
    keeps running and picks up new files as they land.
    """
    lookup = load_postal_lookup(spark, lookup_path, named=False)
    cleaned = clean_web_events(event_stream(spark, source, max_files_per_trigger), lookup)
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out_dir)


def stream_clean_web_events_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the web events under ``data_dir`` through the cleaning and return the table."""
    base = out_dir or new_location(spark, "stream-clean-events")
    table = join_path(base, "web_events")
    query = start_clean_events(
        spark,
        table_path(data_dir, "web_events"),
        table_path(data_dir, "postal_lookup"),
        table,
        join_path(base, "_checkpoint"),
    )
    query.awaitTermination()
    return spark.read.schema(cleaned_schema(spark)).parquet(table)


def cleaned_schema(spark: SparkSession):
    """Schema of the cleaned web events: the raw schema with created_at as timestamp_ntz."""
    from pyspark.sql.types import StructField, StructType, TimestampNTZType

    return StructType(
        [StructField(f.name, TimestampNTZType() if f.name == "created_at" else f.dataType, True) for f in WEB_EVENTS.fields]
    )
