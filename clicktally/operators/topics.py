"""Operators over topic records and consumer-group offset commits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.text import decode_utf8, text_digest
from clicktally.operators.ordering import with_previous
from clicktally.sources.kafka import starting_offsets_json

PARTITION_KEYS = ("topic", "partition")
# Offsets per bucket when looking up a record's predecessor in its partition.
OFFSET_BUCKET = 1_000_000
# Commit-log span per bucket when looking up a commit's predecessor.
COMMIT_BUCKET_SECONDS = 86_400


def _utc(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def records_in_time_range(records: DataFrame, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Records whose broker time is in ``[start, end)``; naive times are UTC.

    The range is a plain predicate on ``timestamp``, so it reaches the Parquet
    scan as a pushed filter.
    """
    ts = F.col("timestamp")
    return records.where((ts >= _utc(start)) & (ts < _utc(end)))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each ``(group_id, topic, partition)``'s committed offset: the latest commit, ties to the larger offset.

    A plain aggregation, so commits logged twice change nothing.
    """
    return commits.groupBy("group_id", *PARTITION_KEYS).agg(
        F.max_by("offset", F.struct("committed_at", "offset")).alias("committed")
    )


def resume_offsets(commits: DataFrame, group: str) -> DataFrame:
    """``(topic, partition, start_offset)`` where ``group`` resumes reading."""
    latest = latest_commits(commits.where(F.col("group_id") == group))
    return latest.select(*PARTITION_KEYS, F.col("committed").alias("start_offset"))


def kafka_resume_offsets(commits: DataFrame, group: str, partitions: DataFrame | None = None) -> str:
    """The Kafka ``startingOffsets`` option that resumes where ``group`` stopped.

    ``partitions`` (``topic, partition``) lists every partition to read;
    those without a commit of the group start at their end (``-1``).  The
    result has one entry per topic partition, a size bounded by the topics'
    partition counts, so it is collected to the Spark driver.
    """
    starts = resume_offsets(commits, group)
    if partitions is not None:
        starts = partitions.select(*PARTITION_KEYS).distinct().join(starts, list(PARTITION_KEYS), "left") \
            .select(*PARTITION_KEYS, F.coalesce("start_offset", F.lit(-1)).alias("start_offset"))
    return starting_offsets_json((r.topic, r.partition, r.start_offset) for r in starts.collect())


def records_from_offsets(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after each partition's start offset.

    Partitions without a start contribute nothing: reading begins at their
    end.  ``starts`` has one row per topic partition, a size bounded by the
    topics' partition counts, so it is broadcast and the records are filtered
    where they are read.
    """
    joined = records.join(F.broadcast(starts), list(PARTITION_KEYS), "inner")
    return joined.where(F.col("offset") >= F.col("start_offset")).drop("start_offset")


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group is behind the end of each partition it committed on."""
    ends = records.groupBy(*PARTITION_KEYS).agg((F.max("offset") + 1).alias("log_end"))
    lag = latest_commits(commits).join(ends, list(PARTITION_KEYS), "left")
    return lag.select(
        "group_id", *PARTITION_KEYS, "committed", "log_end",
        (F.col("log_end") - F.col("committed")).alias("lag"),
    )


def offset_resets(commits: DataFrame, bucket_seconds: int = COMMIT_BUCKET_SECONDS) -> DataFrame:
    """Commits that moved a group's position backwards, with the offset before.

    Exact repeats of a commit are dropped first; commits are ordered by time,
    ties by offset.
    """
    distinct = commits.dropDuplicates()
    bucket = F.floor(F.unix_micros("committed_at") / F.lit(bucket_seconds * 1_000_000))
    with_prev = with_previous(
        distinct, ["group_id", *PARTITION_KEYS], ["committed_at", "offset"], [], bucket
    )
    return with_prev.where(F.col("offset") < F.col("previous_offset")).select(
        "group_id", *PARTITION_KEYS, "committed_at", "offset", "previous_offset"
    )


def retry_duplicates(records: DataFrame, bucket_offsets: int = OFFSET_BUCKET) -> DataFrame:
    """Records whose value repeats, byte for byte, the record just before in their partition.

    ``delay_ms`` is the broker-time difference to that record, rounded down.
    Values are compared by their SHA-256 digests, so no value is shuffled.
    """
    bucket = F.floor(F.col("offset") / F.lit(bucket_offsets))
    with_prev = with_previous(
        records.select(*PARTITION_KEYS, "offset", text_digest(F.col("value")).alias("digest"), "timestamp"),
        list(PARTITION_KEYS), ["offset"], ["digest", "timestamp"], bucket,
    )
    delay_us = F.unix_micros("timestamp") - F.unix_micros("previous_timestamp")
    # A copy of a record (same offset) is not its own predecessor.
    return with_prev.where(
        (F.col("digest") == F.col("previous_digest")) & (F.col("previous_offset") < F.col("offset"))
    ).select(
        *PARTITION_KEYS, "offset", "previous_offset",
        F.floor(delay_us / F.lit(1000)).cast("bigint").alias("delay_ms"),
    )


def undecodable_messages(records: DataFrame) -> DataFrame:
    """Records whose value is missing (``null``) or not well-formed UTF-8 (``invalid_utf8``)."""
    problem = F.when(F.col("value").isNull(), F.lit("null")).when(
        ~F.is_valid_utf8(F.col("value").cast("string")), F.lit("invalid_utf8")
    )
    return records.select(
        *PARTITION_KEYS, "offset", decode_utf8(F.col("key")).alias("sender"), problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def arrival_delay_quantiles(parsed_lines: DataFrame, quantiles=(0.5, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per topic of broker time minus the line's own time, in seconds.

    ``percentile_approx`` keeps a bounded summary per topic and task and merges
    them, so the whole topic is never sorted; its rank error is at most
    ``1 / accuracy`` of the count.
    """
    accepted = parsed_lines.where(F.col("reject_reason").isNull())
    delay = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    per_topic = accepted.groupBy("topic").agg(
        F.percentile_approx(delay, list(quantiles), accuracy).alias("_values")
    )
    levels = F.array(*[F.lit(float(q)) for q in quantiles])
    return per_topic.select("topic", F.posexplode("_values").alias("_i", "delay_seconds")).select(
        "topic",
        F.get(levels, F.col("_i")).cast("double").alias("quantile"),
        F.col("delay_seconds").cast("double"),
    )
