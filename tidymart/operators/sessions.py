"""Clickstream sessions: the start-to-purchase table and its summaries.

A session is (user_id, session_id), a null user being a value. Everything per session comes
from one hash aggregation of (min, max) over (sequence number, time) pairs, so repeated event
rows, late rows and row order cannot change the result, and rows are combined map-side, without
a sort, before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.numeric import exact_mean, ratio
from tidymart.functions.times import seconds_between

SESSION_KEYS = ("user_id", "session_id")
PURCHASE = "purchase"

SESSION_COLUMNS = (
    "user_id",
    "session_id",
    "start_seq_number",
    "start_time",
    "end_seq_number",
    "purchase_time",
    "time_taken",
)


def is_purchase(event_type: str = "event_type", purchase: str = PURCHASE) -> Column:
    """True for rows whose event type is the purchase type, in any case."""
    return F.lower(F.col(event_type)) == purchase.lower()


def session_parts(
    events: DataFrame,
    seq: str = "sequence_number",
    ts: str = "created_at",
    event_type: str = "event_type",
    source: str | None = None,
) -> DataFrame:
    """Per session: ``first`` = min (seq, time), ``last_purchase`` = max (seq, time) over
    purchase rows (null without one) and, with ``source``, ``first_source`` = the smallest
    non-null text among the rows with the smallest sequence number.

    These are mergeable: the min/max of partial results equals the result over all rows,
    which is what the streaming job relies on.
    """
    kinds = dict(events.dtypes)
    at = _moment(seq, ts, kinds[ts])
    rows = events.where(F.col("session_id").isNotNull()).select(
        *SESSION_KEYS, at.alias("at"), is_purchase(event_type).alias("purchase"), *([F.col(source).alias("v")] if source else [])
    )
    ends = [F.min("at").alias("first"), F.max(F.when(F.col("purchase"), F.col("at"))).alias("last_purchase")]
    parts = rows.groupBy(*SESSION_KEYS, *(["v"] if source else [])).agg(*ends)
    if source:
        number = _pair("first", kinds[seq], kinds[ts])["seq"]
        parts = parts.groupBy(*SESSION_KEYS).agg(
            F.min("first").alias("first"),
            F.max("last_purchase").alias("last_purchase"),
            F.min(F.struct(number.alias("seq"), F.col("v").isNull().alias("missing"), "v")).alias("first_source"),
        )
    pairs = {c: F.when(F.col(c).isNotNull(), _pair(c, kinds[seq], kinds[ts])) for c in ("first", "last_purchase")}
    return parts.withColumns(pairs)


#: Seconds from the earliest time to 1970 and between two numbers; years have four digits.
_BEFORE_1970, _SPAN = Decimal(10**11), Decimal(10**12)
_NO_NUMBER = Decimal(-(2**63) - 1)


def _moment(seq: str, ts: str, ts_type: str) -> Column:
    """A (number, time) pair as one decimal that sorts as the pair does, nulls first.

    Spark keeps the smallest decimal per session in a hash table, but would sort all rows to find the smallest pair.
    """
    if ts_type == "timestamp":
        seconds = F.unix_micros(ts) * F.lit(Decimal("0.000001"))
    else:
        seconds = (F.col(ts) - F.lit("1970-01-01").cast(ts_type)).cast("interval second").cast("decimal(18,6)")
    number = F.coalesce(F.col(seq).cast("decimal(19,0)"), F.lit(_NO_NUMBER))
    return number * F.lit(_SPAN) + F.coalesce((seconds + F.lit(_BEFORE_1970)).cast("decimal(18,6)"), F.lit(0).cast("decimal(18,6)"))


def _pair(moment: str, seq_type: str, ts_type: str) -> Column:
    """The (``seq``, ``ts``) pair of a ``_moment``."""
    number, rest = F.floor(F.col(moment) / F.lit(_SPAN)), F.pmod(F.col(moment), F.lit(_SPAN))
    seconds = (rest - F.lit(_BEFORE_1970)).cast("decimal(18,6)")
    if ts_type == "timestamp":
        time = F.timestamp_micros((seconds * 1_000_000).cast("bigint"))
    else:
        time = F.lit("1970-01-01").cast(ts_type) + seconds.cast("interval second")
    return F.struct(F.when(number != F.lit(_NO_NUMBER), number).cast(seq_type).alias("seq"), F.when(rest > 0, time).alias("ts"))


def sessions_from_parts(parts: DataFrame) -> DataFrame:
    """The start-to-purchase rows of sessions that have a purchase."""
    return parts.where(F.col("last_purchase").isNotNull()).select(
        *SESSION_KEYS,
        F.col("first.seq").alias("start_seq_number"),
        F.col("first.ts").alias("start_time"),
        F.col("last_purchase.seq").alias("end_seq_number"),
        F.col("last_purchase.ts").alias("purchase_time"),
        seconds_between("first.ts", "last_purchase.ts").alias("time_taken"),
    )


def purchase_sessions(events: DataFrame) -> DataFrame:
    """One row per session with a purchase: its first event, its final purchase and the whole
    seconds between them (truncated toward zero).

    ``events`` needs user_id, session_id, sequence_number, created_at (a timestamp) and
    event_type. Rows without a session are dropped. Start is the smallest sequence number
    (ties: earliest time); end is the purchase with the largest (ties: latest time).
    """
    return sessions_from_parts(session_parts(events))


def session_traffic_sources(events: DataFrame, source: str = "traffic_source") -> DataFrame:
    """Per session: its traffic source (from its first event) and whether it has a purchase."""
    parts = session_parts(events, source=source)
    return parts.select(
        *SESSION_KEYS,
        F.when(~F.col("first_source.missing"), F.col("first_source.v")).alias(source),
        F.col("last_purchase").isNotNull().alias("purchased"),
        F.when(
            F.col("last_purchase").isNotNull(),
            seconds_between("first.ts", "last_purchase.ts"),
        ).alias("time_taken"),
    )


def session_starts(events: DataFrame, source: str = "traffic_source") -> DataFrame:
    """Per session, with or without a purchase: its ``start`` time and the traffic source of its first event."""
    first = session_parts(events, source=source)
    return first.select(*SESSION_KEYS, F.col("first.ts").alias("start"), F.when(~F.col("first_source.missing"), F.col("first_source.v")).alias(source))


def avg_time_to_purchase(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sessions, mean and total ``time_taken``, overall or per ``by`` group."""
    g = sessions.groupBy(*by) if by else sessions.groupBy()
    return g.agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        exact_mean("time_taken").alias("avg_time_taken"),
        F.sum("time_taken").cast("bigint").alias("total_time_taken"),
    )


def conversion_by(sessions: DataFrame, by: str) -> DataFrame:
    """Per ``by`` value: sessions, purchase_sessions and their ratio."""
    return sessions.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count_if("purchased").cast("bigint").alias("purchase_sessions"),
    ).withColumn("conversion_rate", ratio(F.col("purchase_sessions"), F.col("sessions")))


def time_quantiles(sessions: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Exact session count and approximate quantiles of ``time_taken`` (values from the data).

    ``percentile_approx`` keeps a bounded sketch per partition; its rank error is at most
    1/``accuracy`` of the row count.
    """
    pct = F.percentile_approx("time_taken", list(qs), accuracy)
    row = sessions.agg(F.count(F.lit(1)).cast("bigint").alias("sessions"), pct.alias("__q"))
    names = [f"p{int(round(q * 100))}" for q in qs]
    return row.select("sessions", *[F.col("__q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])
