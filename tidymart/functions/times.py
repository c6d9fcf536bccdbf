"""Timestamps exported as text: ``2023-01-02 03:04:05[.ffffff] UTC``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export format: date, time, an optional fraction, then " UTC", which may be missing.
utc_text_pattern = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?( UTC)?$"

# The same format without its liberties, for counting texts that hold a time: at most microseconds, and always " UTC".
exported_time_pattern = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})? UTC\z"


def parse_utc_text(c: Column | str, strict: bool = True) -> Column:
    """Parse exported text to a zone-less ``timestamp_ntz`` with the same wall-clock value.

    The trailing `` UTC`` is removed and the rest cast; a fraction is kept to microseconds.
    A null stays null. With ``strict`` a non-null text that does not parse raises an error,
    which fails the whole job before anything is written; otherwise it becomes null.
    The check does not depend on the session's ANSI setting.
    """
    raw = F.col(c) if isinstance(c, str) else c
    parsed = F.when(raw.rlike(utc_text_pattern), F.replace(raw, F.lit(" UTC"), F.lit("")).try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return F.coalesce(parsed, F.when(raw.isNotNull(), F.raise_error(F.concat(F.lit("unparseable timestamp text: "), raw))))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` as a bigint (negative when end is earlier)."""
    return (_elapsed(start, end) * 1_000_000).cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole seconds from ``start`` to ``end``, truncated toward zero."""
    return _elapsed(start, end).cast("bigint")


def _elapsed(start: Column | str, end: Column | str) -> Column:
    """Seconds as a decimal, by subtraction, which does not go through the session's time zone."""
    return (_c(end) - _c(start)).cast("interval second").cast("decimal(18,6)")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
