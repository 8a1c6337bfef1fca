"""Rankings and day-to-day views over daily metrics.

Top-k per group never sorts a whole group in one task: a group (a day) can
hold millions of members.  Instead each group's *histogram* of values (how
many members have each click count) is ranked; it has at most about
``sqrt(2 * clicks)`` rows per group.  A member's rank is 1 plus the number of
members with a larger value, so ties share a rank and the rows with
``rank <= k`` are exactly the members whose value is at least the group's
k-th largest value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_cols: Sequence[str], value_col: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose rank by ``value_col`` (descending) within their group is at most ``k``.

    ``rank`` is 1 plus the number of rows of the group with a larger value.
    More than ``k`` rows are kept when ties straddle rank ``k``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    group_cols = list(group_cols)
    hist = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_members"))
    larger_first = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        hist.withColumn("_above", F.coalesce(F.sum("_members").over(larger_first), F.lit(0)))
        .where(F.col("_above") < k)
        .select(*group_cols, value_col, (F.col("_above") + 1).cast("int").alias(rank_col))
    )
    # At most k distinct values survive per group, so this side holds at most
    # k rows per group (k per day for the daily rankings) and is broadcast: the
    # large side is filtered in place without a shuffle.
    return df.join(F.broadcast(ranks), [*group_cols, value_col], "inner")


def top_per_day(daily: DataFrame, member_col: str, k: int = 10) -> DataFrame:
    """The members with the most clicks each day, ranked with ties."""
    ranked = top_k_with_ties(daily, ["day"], "clicks", k)
    return ranked.select("day", member_col, "rank", "clicks")


def day_over_day_change(daily: DataFrame, member_col: str) -> DataFrame:
    """Each row's clicks next to the same member's clicks on the calendar day before (0 if none)."""
    prev = daily.select(
        F.date_add("day", 1).alias("day"), member_col, F.col("clicks").alias("prev_clicks")
    )
    joined = daily.join(prev, ["day", member_col], "left")
    prev_clicks = F.coalesce("prev_clicks", F.lit(0)).cast("bigint")
    return joined.select(
        "day", member_col, "clicks", prev_clicks.alias("prev_clicks"),
        (F.col("clicks") - prev_clicks).cast("bigint").alias("change"),
    )


def running_total(daily: DataFrame, member_col: str) -> DataFrame:
    """Each member's cumulative clicks through the days.

    The window is partitioned by member and holds one row per day of that
    member, so its size is bounded by the calendar, not by the traffic.
    """
    w = Window.partitionBy(member_col).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "day", member_col, "clicks", F.sum("clicks").over(w).cast("bigint").alias("cumulative_clicks")
    )


def share_of_day(daily: DataFrame, member_col: str) -> DataFrame:
    """Each member's share of the day's clicks."""
    totals = daily.groupBy("day").agg(F.sum("clicks").alias("_day_total"))
    return daily.join(totals, "day").select(
        "day", member_col, "clicks", (F.col("clicks") / F.col("_day_total")).cast("double").alias("share")
    )
