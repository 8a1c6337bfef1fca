"""Batch jobs over the message topic's records and the consumer groups' commits.

``log_messages`` holds the topic records in the broker's schema and
``offset_commits`` the commit log of the consumer groups.  Lines are decoded
and parsed with the same operators as the log files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktally.operators import topics as topic_ops
from clicktally.operators.counters import merge_counters as add_counters
from clicktally.operators.metrics import daily_counters
from clicktally.operators.parse import category_clicks, parse_click_log
from clicktally.plans.log_jobs import line_clicks
from clicktally.session import new_work_dir
from clicktally.sinks.tables import read_written, write_quarantine
from clicktally.sources.kafka import DEFAULT_TOPICS, kafka_lines as decode_records
from clicktally.sources.tables import LOG_MESSAGES, OFFSET_COMMITS, read_table

RECORD_KEYS = ("topic", "partition", "offset", "timestamp")


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """The topic records."""
    return read_table(spark, folder, LOG_MESSAGES)


def parsed_lines(records: DataFrame, topics: Sequence[str] | None = DEFAULT_TOPICS) -> DataFrame:
    """Decoded and parsed lines of ``records``, keeping the record coordinates."""
    return parse_click_log(decode_records(records, topics), value_col="line")


def counters_of_records(records: DataFrame, topics: Sequence[str] | None = DEFAULT_TOPICS,
                        extra_keys: Sequence[str] = ()) -> DataFrame:
    """The counter table over the click lines of ``records``."""
    clicks = category_clicks(parsed_lines(records, topics), keys=RECORD_KEYS)
    return daily_counters(clicks, extra_keys)


def kafka_lines(spark: SparkSession, folder: str, topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Topic records decoded into log lines, with topic, partition, offset and broker time."""
    return decode_records(topic_records(spark, folder), topics)


def kafka_rejected_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the quarantine of records whose line is malformed and return it."""
    parsed = parsed_lines(topic_records(spark, folder))
    rejected = parsed.where("reject_reason IS NOT NULL").select(
        "topic", "partition", "offset", "line", "reject_reason"
    )
    out = out or new_work_dir(spark, "topic-quarantine")
    write_quarantine(rejected, out)
    return read_written(spark, out)


def kafka_batch_counters(spark: SparkSession, folder: str) -> DataFrame:
    """All three metrics over every record of both topics, read as one batch."""
    return counters_of_records(topic_records(spark, folder))


def merge_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the log files' counters and the topic's counters."""
    from_files = daily_counters(line_clicks(spark, folder))
    from_topic = counters_of_records(topic_records(spark, folder))
    return add_counters(from_files, from_topic)


def resume_from_committed_offsets(spark: SparkSession, folder: str, group: str = "clickstats") -> DataFrame:
    """Counters over the records at or after each partition's last commit of ``group``."""
    starts = topic_ops.resume_offsets(read_table(spark, folder, OFFSET_COMMITS), group)
    records = topic_ops.records_from_offsets(topic_records(spark, folder), starts)
    return counters_of_records(records)


def kafka_time_range_backfill(spark: SparkSession, folder: str,
                              start: dt.datetime | str = "2025-12-25 00:00:00",
                              end: dt.datetime | str = "2026-01-01 00:00:00") -> DataFrame:
    """Counters over the records whose broker time is in ``[start, end)`` (UTC)."""
    records = topic_ops.records_in_time_range(topic_records(spark, folder), start, end)
    return counters_of_records(records)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer group is behind the end of each partition it committed on."""
    return topic_ops.consumer_lag(topic_records(spark, folder), read_table(spark, folder, OFFSET_COMMITS))


def offset_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a group's position backwards, making records count again."""
    return topic_ops.offset_resets(read_table(spark, folder, OFFSET_COMMITS))


def kafka_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Records repeating the previous record of their partition: producer retries."""
    return topic_ops.retry_duplicates(topic_records(spark, folder))


def undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose value is missing or not valid UTF-8, with their sender."""
    return topic_ops.undecodable_messages(topic_records(spark, folder))


def approx_arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles per topic of how long click lines take to reach it."""
    return topic_ops.arrival_delay_quantiles(parsed_lines(topic_records(spark, folder)))
