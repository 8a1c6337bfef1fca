"""Approximate daily statistics with bounded memory per group.

Both operators aggregate mergeable sketches: each task keeps one small
sketch per group and only sketches cross the shuffle, so neither the number
of distinct visitors nor a hot referrer host ever lands whole in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.clicks import referrer_host


def approx_daily_unique_visitors(clicks: DataFrame, lg_nominal_entries: int = 12) -> DataFrame:
    """Clicks and estimated distinct ``ip`` texts per ``(day, category_id)``.

    A theta sketch with ``2**lg_nominal_entries`` nominal entries is exact
    while a group has fewer distinct values than that, and beyond it has a
    relative standard error of about ``1 / sqrt(2**lg_nominal_entries)``
    (1.6% for the default).
    """
    return clicks.groupBy("day", "category_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.theta_sketch_estimate(F.theta_sketch_agg("ip", lg_nominal_entries)).cast("bigint").alias(
            "visitors_estimate"
        ),
    )


def approx_top_referrer_hosts(clicks: DataFrame, phi: float = 0.01, max_items_tracked: int = 16384) -> DataFrame:
    """Referrer hosts with at least ``phi`` of a day's referrer clicks, found with a frequent-items sketch.

    The sketch's count error is at most ``3.5 / max_items_tracked`` of the
    day's clicks.  Hosts whose estimate reaches ``0.75 * phi`` of the day are
    kept: with the default size that keeps every host at or above ``phi`` and
    none below ``phi / 2``, each with an estimate within ``phi / 4`` of the
    day's clicks.  ``NoneRefer`` competes like any host.
    """
    if not 0 < phi < 1:
        raise ValueError("phi must be between 0 and 1")
    if 3.5 / max_items_tracked > phi / 4:
        raise ValueError("max_items_tracked too small for phi")
    k = math.ceil(2 / phi)
    hosts = clicks.select("day", referrer_host(F.col("referrer")).alias("referrer_host")).where(
        F.col("referrer_host").isNotNull()
    )
    per_day = hosts.groupBy("day").agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(referrer_host, {k}, {max_items_tracked})").alias("_top"),
    )
    items = per_day.select("day", "_total", F.inline("_top"))
    return items.where(F.col("count") >= F.lit(0.75 * phi) * F.col("_total")).select(
        "day", F.col("item").alias("referrer_host"), F.col("count").cast("bigint").alias("clicks_estimate")
    )
