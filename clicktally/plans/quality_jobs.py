"""Data-quality jobs over the log files, their manifest and the counters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators import quality, recovery, surges
from clicktally.operators.metrics import daily_counters
from clicktally.operators.parse import category_clicks, rejected_lines
from clicktally.plans.log_jobs import LOG_FIRST, LOG_LAST, line_clicks, log_clicks, parsed_log
from clicktally.session import new_work_dir
from clicktally.sinks.tables import read_written, write_counter_table, write_quarantine
from clicktally.sources.tables import ACCESS_LOG, LOG_FILES, read_table


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts written more than once, which the counters count every time."""
    return quality.duplicate_lines(read_table(spark, folder, ACCESS_LOG))


def duplicate_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Log files shipped twice, whose lines the counters would count again."""
    return quality.duplicate_log_files(read_table(spark, folder, ACCESS_LOG))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines per edge host and reason, with their share of the host's lines."""
    return quality.reject_summary(parsed_log(spark, folder), read_table(spark, folder, LOG_FILES))


def late_clicks(spark: SparkSession, folder: str, grace_seconds: int = 3600) -> DataFrame:
    """Per day, the clicks written in a log file opened well after them."""
    return quality.late_clicks(log_clicks(spark, folder), read_table(spark, folder, LOG_FILES), grace_seconds)


def late_file_arrivals(spark: SparkSession, folder: str, grace_seconds: int = 3600) -> DataFrame:
    """Log files that became available long after their rotation period ended."""
    return quality.late_file_arrivals(read_table(spark, folder, LOG_FILES), grace_seconds)


def member_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Counter members that differ only in case, surrounding spaces or Unicode form."""
    return quality.member_variants(daily_counters(line_clicks(spark, folder)))


def canonical_daily_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counters with members folded to their canonical form (see ``member_variants``)."""
    return quality.canonical_counters(daily_counters(line_clicks(spark, folder)))


def replay_free_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counters as written and without the lines and files that were shipped twice."""
    return quality.replay_free_counters(read_table(spark, folder, ACCESS_LOG))


def category_surges(spark: SparkSession, folder: str, first: dt.date | str = LOG_FIRST, last: dt.date | str = LOG_LAST,
                    factor: float = 3.0, least: int = 5) -> DataFrame:
    """Hours in which a category draws far more clicks than usual, so that a hit or an attack is noticed."""
    clicks = quality.marked_replays(read_table(spark, folder, ACCESS_LOG)).where("NOT replayed")
    return surges.category_surges(clicks, first, last, factor, least)


def quarantine_replay(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily counters with the clicks won back from lines that were set aside only for their form.

    ``out`` gets the counter table, with the clicks that were ``recovered`` in it, and a
    quarantine of the lines that still fail.  Both are replaced as a whole, so doing it
    again adds nothing.
    """
    out = out or new_work_dir(spark, "recovered")
    parsed = parsed_log(spark, folder)
    rejected = rejected_lines(parsed)
    again = recovery.read_again(rejected)
    write_quarantine(rejected_lines(again), f"{out}/quarantine")
    won_back = category_clicks(again, keys=()).withColumn("won_back", F.lit(True))
    clicks = line_clicks(spark, folder).withColumn("won_back", F.lit(False)).unionByName(won_back)
    counts = daily_counters(clicks, extra_keys=("won_back",)).groupBy("dimension", "day", "member").agg(
        F.sum("clicks").alias("clicks"), F.coalesce(F.sum(F.when(F.col("won_back"), F.col("clicks"))), F.lit(0)).alias("recovered"))
    write_counter_table(counts, f"{out}/counters", whole=True)
    return read_written(spark, f"{out}/counters").select("dimension", "day", "member", "clicks", "recovered")
