"""Visitor sessions: runs of clicks from one address with no pause of ``gap`` or more.

Spark's ``session_window`` sorts each group's events in one task, and one
address (a gateway) can send a tenth of all lines.  Sessions are therefore
built in two steps:

1. within each ``(ip, time bucket)`` group, whose size is bounded by the
   bucket length, clicks are merged into partial sessions;
2. partial sessions of an address are merged across bucket edges.  Each is
   treated as an event at its first click whose window reaches ``gap`` past
   its last click, so two parts join exactly when the pause between them is
   shorter than ``gap``, as for the clicks themselves.  An address has at
   most one partial session per bucket it was active in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def visitor_sessions(clicks: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """``(ip, session_start, session_end, clicks, duration_seconds)``, one row per session.

    A session ends when the address pauses ``gap_seconds`` or longer; its
    start and end are its first and last click.
    """
    bucket = F.floor(F.unix_seconds("event_time") / F.lit(bucket_seconds))
    gap = f"{gap_seconds} seconds"
    parts = clicks.select("ip", "event_time", bucket.alias("_bucket")).groupBy(
        "ip", "_bucket", F.session_window("event_time", gap)
    ).agg(
        F.count(F.lit(1)).alias("_clicks"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
    )
    span = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1_000_000) + F.lit(gap_seconds)
    reach = F.make_interval(secs=span.cast("decimal(18,6)"))
    sessions = parts.groupBy("ip", F.session_window("_first", reach)).agg(
        F.sum("_clicks").cast("bigint").alias("clicks"),
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
    )
    return sessions.select(
        "ip", "session_start", "session_end", "clicks",
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000))
        .cast("bigint").alias("duration_seconds"),
    )


def session_summary(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day of session start (UTC): sessions, their clicks, and approximate length quantiles.

    ``median_seconds`` and ``p90_seconds`` come from ``percentile_approx``,
    whose rank error is at most ``1 / accuracy`` of the day's sessions.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("session_start") / 86400).cast("int"))
    lengths = F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy)
    per_day = sessions.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        lengths.alias("_q"),
    )
    return per_day.select(
        "day", "sessions", "clicks",
        (F.col("clicks") / F.col("sessions")).cast("double").alias("clicks_per_session"),
        F.get("_q", 0).cast("bigint").alias("median_seconds"),
        F.get("_q", 1).cast("bigint").alias("p90_seconds"),
    )
