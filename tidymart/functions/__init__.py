"""Column expressions shared by the operators; all are Spark built-ins, evaluated in codegen."""

from tidymart.functions.numeric import exact_mean, money_sum, ratio
from tidymart.functions.text import contains_token, is_sentinel, member_key
from tidymart.functions.times import micros_between, parse_utc_text, utc_text_pattern

__all__ = [
    "contains_token",
    "exact_mean",
    "is_sentinel",
    "member_key",
    "micros_between",
    "money_sum",
    "parse_utc_text",
    "ratio",
    "utc_text_pattern",
]
