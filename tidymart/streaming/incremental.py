"""Load a later batch of web events into an existing final model.

The event dimensions are extended, never renumbered: batch values whose member key is
absent are appended with the next ids in key order. The batch is cleaned and encoded like
the full load and appended to the final web events; events whose id the table already
holds are skipped, so loading the same batch twice adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.times import parse_utc_text
from tidymart.operators import dimensions as dims
from tidymart.plans.cleaning import clean_web_events
from tidymart.plans.normalization import encode_web_events, traffic_source_dimension
from tidymart.session import new_location, stored
from tidymart.sources.tables import load_postal_lookup, load_table, table_path
from tidymart.sources.versions import publish, published

EVENT_DIMENSIONS = {"browsers": "browser", "traffic_sources": "traffic_source", "event_types": "event_type"}


def load_event_batch(spark: SparkSession, model_dir: str, batch: DataFrame, lookup: DataFrame) -> None:
    """Extend the published event dimensions and append the encoded ``batch`` of raw web events, in one new version.

    Stored events aren't written again, and readers find the new events only together with their dimension members.
    """
    now = published(spark, model_dir)
    extended = {n: stored(dims.extend_dimension(now[n], batch, col=col), f"extended-{n}") for n, col in EVENT_DIMENSIONS.items()}
    cleaned = clean_web_events(batch, lookup)
    # Copies of an event share its time, so only events from the batch's earliest time on can
    # already hold one of its ids; the filter reaches the scan of the stored events.
    since = cleaned.agg(F.min("created_at")).scalar()
    existing_ids = now["web_events"].where(F.col("created_at") >= since).select("id").distinct()
    publish(spark, model_dir, extended, {"web_events": encode_web_events(cleaned, extended).join(existing_ids, "id", "left_anti")})


def build_event_model(spark: SparkSession, users: DataFrame, events: DataFrame, lookup: DataFrame, model_dir: str) -> None:
    """Publish the event part of a final model: the three event dimensions and encoded events."""
    d = {
        "traffic_sources": traffic_source_dimension(users, events),
        "browsers": dims.build_dimension(events, "browser"),
        "event_types": dims.build_dimension(events, "event_type"),
    }
    publish(spark, model_dir, {**d, "web_events": encode_web_events(clean_web_events(events, lookup), d)})


def dimension_members(spark: SparkSession, model_dir: str) -> DataFrame:
    """(dimension, id, name) of the three event dimensions published in ``model_dir``."""
    now = published(spark, model_dir)
    frames = [now[n].select(F.lit(n).alias("dimension"), "id", "name") for n in EVENT_DIMENSIONS]
    return reduce(lambda a, b: a.unionByName(b), frames)


def incremental_event_load_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-01-01 00:00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Build the event model from events before ``cutoff``, load the rest as a batch, and
    return every member of the three event dimensions afterwards."""
    model_dir = out_dir or new_location(spark, "event-model")
    events = load_table(spark, data_dir, "web_events")
    users = load_table(spark, data_dir, "shop_users")
    lookup = load_postal_lookup(spark, table_path(data_dir, "postal_lookup"), named=False)
    when = parse_utc_text("created_at") < F.lit(cutoff).cast("timestamp_ntz")
    build_event_model(spark, users, events.where(when), lookup, model_dir)
    load_event_batch(spark, model_dir, events.where(~when), lookup)
    return dimension_members(spark, model_dir)
