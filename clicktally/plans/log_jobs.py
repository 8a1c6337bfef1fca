"""Batch jobs over the access-log table (``access_log``: file, line_no, value).

Each job takes the session and the folder that holds the service's Parquet
tables, and returns its result as a DataFrame.  Jobs that must leave a table
behind (a quarantine) write it below the session's checkpoint folder first and
return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators import metrics, pseudonyms, ranking, referrers, sessions, visitors
from clicktally.operators.counters import to_hash_entries
from clicktally.operators.parse import category_clicks as keep_clicks
from clicktally.operators.parse import parse_click_log as parse_lines
from clicktally.operators.parse import rejected_lines as rejected_of
from clicktally.session import new_work_dir
from clicktally.sinks.tables import read_written, write_quarantine
from clicktally.sources.tables import ACCESS_LOG, read_table


# The days that the logs cover.
LOG_FIRST = "2025-12-18"
LOG_LAST = "2026-01-14"


def parsed_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every access-log line parsed."""
    return parse_lines(read_table(spark, folder, ACCESS_LOG))


def log_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The click records of the access log."""
    return keep_clicks(parsed_log(spark, folder))


def line_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The click records without their file positions, for jobs that only count.

    Only the line text is read from the table.
    """
    lines = read_table(spark, folder, ACCESS_LOG).select("value")
    return keep_clicks(parse_lines(lines), keys=())


def parse_click_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every access-log line as a typed click record, or with the reason it is malformed."""
    return parsed_log(spark, folder)


def rejected_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the quarantine of malformed lines and return it."""
    out = out or new_work_dir(spark, "quarantine")
    write_quarantine(rejected_of(parsed_log(spark, folder)), out)
    return read_written(spark, out)


def category_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines whose path names a non-zero category."""
    return log_clicks(spark, folder)


def daily_category_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day per content category: the category hash's counts."""
    return metrics.daily_category_clicks(line_clicks(spark, folder))


def daily_referrer_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day per referrer host, ``NoneRefer`` for clicks without a referrer."""
    return metrics.daily_referrer_clicks(line_clicks(spark, folder))


def daily_area_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day per visitor area, the area verbatim."""
    return metrics.daily_area_clicks(line_clicks(spark, folder))


def daily_counters(spark: SparkSession, folder: str) -> DataFrame:
    """All three daily metrics as one counter table."""
    return metrics.daily_counters(line_clicks(spark, folder))


def hash_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The counter table restated as store entries: hash, ``<yyyyMMdd>_<member>`` field, clicks."""
    return to_hash_entries(daily_counters(spark, folder))


def daily_category_area_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day, category and area: where each category's audience comes from."""
    return metrics.daily_category_area_clicks(line_clicks(spark, folder))


def daily_category_referrer_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day, category and referrer host: which sources feed which categories."""
    return metrics.daily_category_referrer_clicks(line_clicks(spark, folder))


def daily_category_status_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day, category and HTTP status: counted clicks that failed or redirected."""
    return metrics.daily_category_status_clicks(line_clicks(spark, folder))


def daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and exact distinct visitor addresses per day and category."""
    return metrics.daily_unique_visitors(line_clicks(spark, folder))


def cross_metric_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, whether the three metrics' totals agree (a false row means a bug)."""
    return metrics.cross_metric_consistency(line_clicks(spark, folder))


def top_categories_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most clicked categories of each day, ties sharing a rank."""
    return ranking.top_per_day(daily_category_clicks(spark, folder), "category_id", k)


def top_referrer_hosts_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` referrer hosts sending the most clicks each day, ties sharing a rank."""
    return ranking.top_per_day(daily_referrer_clicks(spark, folder), "referrer_host", k)


def top_visitors_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The addresses with the most clicks each day, with their share of the day's clicks."""
    per_ip = metrics.count_by(line_clicks(spark, folder), "day", "ip")
    top = ranking.top_per_day(per_ip, "ip", k)
    day_totals = per_ip.groupBy("day").agg(F.sum("clicks").alias("_total"))
    return top.join(day_totals, "day").select(
        "day", "ip", "rank", "clicks", (F.col("clicks") / F.col("_total")).cast("double").alias("share")
    )


def daily_category_change(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change of clicks per category."""
    return ranking.day_over_day_change(daily_category_clicks(spark, folder), "category_id")


def cumulative_category_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of clicks per category through the days."""
    return ranking.running_total(daily_category_clicks(spark, folder), "category_id")


def daily_category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of the day's clicks."""
    return ranking.share_of_day(daily_category_clicks(spark, folder), "category_id")


def hourly_category_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day, UTC hour and category, for intraday views."""
    return metrics.hourly_category_clicks(line_clicks(spark, folder))


def referrer_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day, referrer host and decoded search term."""
    return referrers.referrer_search_terms(line_clicks(spark, folder))


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per visitor address: clicks with no pause of 30 minutes or more."""
    return sessions.visitor_sessions(line_clicks(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: sessions, clicks per session and session length quantiles."""
    return sessions.session_summary(sessions.visitor_sessions(line_clicks(spark, folder)))


def referrer_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day and referrer host, clicks without a host credited to what last brought the visitor."""
    return referrers.referrer_credit(line_clicks(spark, folder))


def category_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of categories with visitor addresses in common, to offer one category's viewers the other."""
    return visitors.category_audience_overlap(line_clicks(spark, folder))


def campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """The categories in which a campaign reaches the most visitor addresses, each judged by those still missed."""
    return visitors.campaign_reach(line_clicks(spark, folder))


def pseudonymous_clicks(spark: SparkSession, folder: str, key: bytes = b"") -> DataFrame:
    """Click records for outside analysts: visitors stay apart but can't be identified, search terms are left out.

    Without a secret ``key`` it refuses to run.
    """
    return pseudonyms.pseudonymous_clicks(log_clicks(spark, folder), key)


def visitor_retention(spark: SparkSession, folder: str, first: str = LOG_FIRST, last: str = LOG_LAST) -> DataFrame:
    """How many of each day's new visitor addresses come back on later days."""
    return visitors.visitor_retention(line_clicks(spark, folder), first, last)
