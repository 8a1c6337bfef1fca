"""Hours in which a category draws far more clicks than usual."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days before that an hour is compared with.
DAYS_BEFORE = 7


def category_surges(clicks: DataFrame, first: dt.date | str, last: dt.date | str, factor: float = 3.0,
                    least: int = 5) -> DataFrame:
    """Hours of a category with at least ``least`` clicks and more than usual.

    ``usual`` is the median of the same hour of the seven days before, hours without
    clicks counting as 0; an hour surges above ``usual + factor * sqrt(usual)``.  The
    first seven days of ``first..last`` have no full week before them and are only
    compared with.  Every hourly count is handed to the days that it is compared with, so
    one grouping brings an hour and its week together.
    """
    inside = clicks.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    hour = F.date_trunc("hour", "event_time")
    counts = inside.groupBy("category_id", hour.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    later = F.explode(F.sequence(F.lit(0), F.lit(DAYS_BEFORE)))
    handed = counts.select("category_id", "at", "n", later.alias("days")).select(
        "category_id", "n", "days", F.timestamp_seconds(F.unix_seconds("at") + F.col("days") * 86400).alias("hour"))
    weeks = handed.groupBy("hour", "category_id").agg(
        F.max(F.when(F.col("days") == 0, F.col("n"))).alias("clicks"),
        F.sort_array(F.collect_list(F.when(F.col("days") > 0, F.col("n"))), asc=False).alias("before"))
    # With the missing hours as zeros at its end, the median of seven is the fourth.
    found = weeks.select("hour", "category_id", "clicks", F.coalesce(F.get("before", DAYS_BEFORE // 2), F.lit(0)).alias("usual"))
    start = F.date_add(F.lit(first).cast("date"), DAYS_BEFORE)
    return found.where((F.col("hour") >= start.cast("timestamp")) & (F.col("clicks") >= least)
                       & (F.col("clicks") > F.col("usual") + factor * F.sqrt("usual")))
