"""Expressions that turn parts of a log line into metric members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktally.functions.text import split_dropping_trailing

# Member of the referrer metric for clicks without a usable referrer.
NO_REFERRER = "NoneRefer"

# Category pages are /www/<id>[/...]; the prefix test is case-sensitive.
CATEGORY_PREFIX = "/www/"


def category_segment(path: Column) -> Column:
    """The text after ``/www/`` up to the next ``/``; NULL when the path is no category page."""
    return F.when(
        path.startswith(CATEGORY_PREFIX),
        F.substring_index(F.substring(path, len(CATEGORY_PREFIX) + 1, 1 << 30), "/", 1),
    )


def referrer_host(referrer: Column) -> Column:
    """The referrer's host as the counters name it.

    ``NoneRefer`` for a referrer of at most 5 characters; otherwise the third
    ``/``-separated piece, verbatim (case, port and user info are kept, and it
    may be empty).  NULL when there is no third piece.
    """
    return F.when(F.length(referrer) <= 5, F.lit(NO_REFERRER)).otherwise(
        F.get(split_dropping_trailing(referrer, "/"), 2)
    )
