"""Column expressions shared by the operators: all built-in Spark functions,
so they stay inside whole-stage code generation."""

from clicktally.functions.text import (
    day_tag,
    decode_utf8,
    split_dropping_trailing,
    strict_int,
    strict_long,
)
from clicktally.functions.clicks import (
    NO_REFERRER,
    category_segment,
    referrer_host,
)

__all__ = [
    "NO_REFERRER",
    "category_segment",
    "day_tag",
    "decode_utf8",
    "referrer_host",
    "split_dropping_trailing",
    "strict_int",
    "strict_long",
]
