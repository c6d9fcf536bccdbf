"""Text predicates and keys: sentinel tests and the dimension member key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text that stands for a missing value in the raw exports.
SENTINEL = "null"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_token(c: Column | str, token: str = SENTINEL) -> Column:
    """True when the text contains ``token`` in any case; null for a null value."""
    return F.lower(_col(c)).contains(token.lower())


def is_sentinel(c: Column | str, token: str = SENTINEL, match: str = "substring") -> Column:
    """A non-null text that stands for a missing value.

    ``match='substring'`` (the default) accepts any text containing the token in any case,
    so ``null``, ``NULL`` and a real name holding those letters all count. ``match='exact'``
    accepts only the token itself, ignoring case and trailing spaces. A true null is never
    a sentinel: the result is false, not null, so it can be used in filters and counts.
    """
    c = _col(c)
    if match == "substring":
        test = contains_token(c, token)
    elif match == "exact":
        test = F.rtrim(F.lower(c)) == token.lower()
    else:
        raise ValueError(f"match must be 'substring' or 'exact', not {match!r}")
    return c.isNotNull() & test


def member_key(c: Column | str) -> Column:
    """Dimension member key: lower-cased with trailing spaces removed.

    Leading and inner spaces, accents and punctuation stay significant.
    """
    return F.rtrim(F.lower(_col(c)))
