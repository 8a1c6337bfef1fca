"""Daily click metrics over click records (the output of ``category_clicks``).

Each metric is one ``groupBy`` with partial aggregation, so a hot member
(most clicks have no referrer) is combined map-side before the shuffle and
never lands whole in one task.  ``daily_counters`` computes all three metrics
from a single scan by turning each click into one row per dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.clicks import referrer_host

DIMENSIONS = ("category", "referrer", "area")


def count_by(clicks: DataFrame, *keys) -> DataFrame:
    """Rows per key as ``clicks``."""
    return clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks"))


def with_referrer_host(clicks: DataFrame) -> DataFrame:
    """Add ``referrer_host``: the member of the referrer metric, NULL when the referrer has no host."""
    return clicks.withColumn("referrer_host", referrer_host(F.col("referrer")))


def daily_category_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per ``(day, category_id)``."""
    return count_by(clicks, "day", "category_id")


def daily_referrer_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per ``(day, referrer_host)``; clicks whose referrer has no host are left out."""
    hosts = with_referrer_host(clicks).where(F.col("referrer_host").isNotNull())
    return count_by(hosts, "day", "referrer_host")


def daily_area_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per ``(day, area)``, the area verbatim."""
    return count_by(clicks, "day", "area")


def daily_category_area_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per ``(day, category_id, area)``."""
    return count_by(clicks, "day", "category_id", "area")


def daily_category_referrer_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per ``(day, category_id, referrer_host)``; hostless clicks left out."""
    hosts = with_referrer_host(clicks).where(F.col("referrer_host").isNotNull())
    return count_by(hosts, "day", "category_id", "referrer_host")


def daily_category_status_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per ``(day, category_id, status)``: how many counted clicks failed or redirected."""
    return count_by(clicks, "day", "category_id", "status")


def hourly_category_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per ``(day, hour, category_id)``, the hour of day in UTC (0 to 23)."""
    hour = F.floor(F.pmod(F.unix_seconds("event_time"), F.lit(86400)) / 3600).cast("int")
    return count_by(clicks.withColumn("hour", hour), "day", "hour", "category_id")


def daily_unique_visitors(clicks: DataFrame) -> DataFrame:
    """Clicks and exact distinct ``ip`` texts per ``(day, category_id)``.

    Spark plans the distinct count as a first aggregation keyed by
    ``(day, category_id, ip)``, so one busy category is spread over many tasks.
    """
    return clicks.groupBy("day", "category_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("ip").alias("visitors"),
    )


def _dimension_rows(clicks: DataFrame, extra_keys: Sequence[str], with_hostless: bool) -> DataFrame:
    rows = clicks.select(
        *extra_keys,
        "day",
        F.col("category_id").cast("string").alias("category_member"),
        referrer_host(F.col("referrer")).alias("referrer_member"),
        F.col("area").alias("area_member"),
    )
    n = 4 if with_hostless else 3
    hostless = (", 'hostless', CASE WHEN referrer_member IS NULL THEN '' END"
                if with_hostless else "")
    stacked = rows.select(
        *extra_keys,
        "day",
        F.expr(
            f"stack({n}, 'category', category_member, 'referrer', referrer_member,"
            f" 'area', area_member{hostless}) AS (dimension, member)"
        ),
    )
    return stacked.where(F.col("member").isNotNull())


def daily_counters(clicks: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """All three daily metrics as one counter table ``(dimension, day, member, clicks)``.

    ``dimension`` is ``category`` (member: the id as decimal text),
    ``referrer`` (member: the referrer host; hostless clicks left out) or
    ``area`` (member: the area verbatim).  ``extra_keys`` are click columns
    kept as leading grouping keys, such as ``topic``.
    """
    rows = _dimension_rows(clicks, extra_keys, with_hostless=False)
    return count_by(rows, *extra_keys, "dimension", "day", "member")


def cross_metric_consistency(clicks: DataFrame) -> DataFrame:
    """Per day, the totals of the three metrics and whether they agree.

    Category and area totals must be equal and the referrer total short only
    by the clicks whose referrer has no host.  Computed from one scan of the
    clicks: the counters plus a fourth row kind for hostless clicks.
    """
    rows = _dimension_rows(clicks, (), with_hostless=True)
    counters = count_by(rows, "dimension", "day", "member")

    def total(dim: str):
        return F.coalesce(
            F.sum(F.when(F.col("dimension") == dim, F.col("clicks"))), F.lit(0)
        ).cast("bigint")

    per_day = counters.groupBy("day").agg(
        total("category").alias("category_total"),
        total("referrer").alias("referrer_total"),
        total("area").alias("area_total"),
        total("hostless").alias("hostless"),
    )
    return per_day.withColumn(
        "consistent",
        (F.col("category_total") == F.col("area_total"))
        & (F.col("area_total") == F.col("referrer_total") + F.col("hostless")),
    )
