"""As-of join: for each row, the latest row of another table at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidymart.operators.rows import add_columns
from tidymart.session import freeze


def latest_before(events: DataFrame, states: DataFrame, by: str, time: str, tie: str) -> DataFrame:
    """``events`` with ``latest``: the row of ``states`` with the same ``by`` and the latest ``time`` not after the event's.

    Both tables have ``by`` and ``time``; among states of one time, the smallest ``tie`` counts. ``latest`` is a
    struct of the state's columns, and null without such a state or without a ``by`` or ``time``.

    A key's rows may be too many for one task. So both tables are sorted together in ranges of (key, time),
    each range finds its own latest states, and events before the first state of their range take the last
    one of the ranges before it, of which a key has at most one per range.
    """
    keyed = F.col(by).isNotNull() & F.col(time).isNotNull()
    unique = states.where(keyed).groupBy(by, time).agg(F.min(F.struct(F.col(tie).alias("tie"), F.struct(*states.columns).alias("state"))).alias("first"))
    rows = unique.select(F.col(by).alias("key"), F.col(time).alias("at"), "first.state").unionByName(
        events.where(keyed).select(F.col(by).alias("key"), F.col(time).alias("at"), F.struct(*events.columns).alias("event")), allowMissingColumns=True
    )
    is_event = F.col("event").isNotNull()
    ranges = freeze(rows.repartitionByRange("key", "at", is_event).withColumn("part", F.spark_partition_id()))
    here = Window.partitionBy("part", "key").orderBy("at", is_event).rowsBetween(Window.unboundedPreceding, 0)
    found = ranges.withColumn("near", F.last("state", ignorenulls=True).over(here)).where(is_event)
    ends = ranges.groupBy("key", "part").agg(F.max_by("state", F.when(~is_event, F.col("at"))).alias("end"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select("key", "part", F.last("end", ignorenulls=True).over(earlier).alias("far"))
    joined = found.join(before, ["key", "part"]).select("event.*", F.coalesce("near", "far").alias("latest"))
    return joined.unionByName(add_columns(events.where(~keyed), {"latest": joined.schema["latest"].dataType}))
