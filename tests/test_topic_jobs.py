"""Topic jobs against a row-by-row Python model of the same rules."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from clicktally.operators import topics
from clicktally.plans import topic_jobs

from tests.conftest import data_dir
from tests.model import counter_rows, counters, decode, parse, read_rows

TOPICS = ("web-clicks", "app-clicks")


def records(scale):
    return read_rows(data_dir(scale), "log_messages")


def test_kafka_lines_decode_like_python(spark):
    folder = data_dir("odd")
    got = {(r.topic, r.partition, r.offset): r.line for r in topic_jobs.kafka_lines(spark, folder).collect()}
    want = {(r["topic"], r["partition"], r["offset"]): decode(r["value"])
            for r in records("odd") if r["topic"] in TOPICS}
    assert got == want


def test_kafka_batch_counters(spark):
    for scale in ("sf0.01", "odd"):
        want = counters(decode(r["value"]) for r in records(scale) if r["topic"] in TOPICS)
        assert counter_rows(topic_jobs.kafka_batch_counters(spark, data_dir(scale))) == want


def test_kafka_rejected_lines(spark):
    folder = data_dir("odd")
    got = {(r.topic, r.partition, r.offset): r.reject_reason
           for r in topic_jobs.kafka_rejected_lines(spark, folder).collect()}
    want = {}
    for r in records("odd"):
        _, reason = parse(decode(r["value"]))
        if reason:
            want[(r["topic"], r["partition"], r["offset"])] = reason
    assert got == want


def test_merge_counters_adds_log_and_topic(spark):
    folder = data_dir("sf0.01")
    want = counters(r["value"] for r in read_rows(folder, "access_log"))
    want.update(counters(decode(r["value"]) for r in records("sf0.01") if r["topic"] in TOPICS))
    assert counter_rows(topic_jobs.merge_counters(spark, folder)) == want


def test_resume_from_committed_offsets(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        latest = {}
        for c in read_rows(folder, "offset_commits"):
            if c["group_id"] != "clickstats":
                continue
            key = (c["topic"], c["partition"])
            cand = (c["committed_at"], c["offset"])
            if key not in latest or cand > latest[key]:
                latest[key] = cand
        lines = [decode(r["value"]) for r in records(scale)
                 if (r["topic"], r["partition"]) in latest and r["topic"] in TOPICS
                 and r["offset"] >= latest[(r["topic"], r["partition"])][1]]
        got = counter_rows(topic_jobs.resume_from_committed_offsets(spark, folder))
        assert got == counters(lines)


def test_kafka_time_range_backfill(spark):
    folder = data_dir("sf0.01")
    start = dt.datetime(2025, 12, 25, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    lines = [decode(r["value"]) for r in records("sf0.01")
             if r["topic"] in TOPICS and start <= r["timestamp"] < end]
    got = counter_rows(topic_jobs.kafka_time_range_backfill(spark, folder))
    assert got == counters(lines)
    assert any(day < start.date() for (_, day, _) in got)


def test_retry_duplicates_do_not_depend_on_bucket_width(spark):
    recs = topic_jobs.topic_records(spark, data_dir("odd"))
    wide = {tuple(r) for r in topics.retry_duplicates(recs).collect()}
    narrow = {tuple(r) for r in topics.retry_duplicates(recs, bucket_offsets=7).collect()}
    assert wide and wide == narrow


def test_offset_resets_do_not_depend_on_bucket_width(spark):
    commits = spark.read.parquet(data_dir("odd") + "/offset_commits.parquet")
    wide = {tuple(r) for r in topics.offset_resets(commits).collect()}
    narrow = {tuple(r) for r in topics.offset_resets(commits, bucket_seconds=3600).collect()}
    assert wide and wide == narrow


def test_arrival_delay_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    delays = {}
    for r in records("sf0.01"):
        if r["topic"] not in TOPICS:
            continue
        rec, _ = parse(decode(r["value"]))
        if rec is None:
            continue
        ts = r["timestamp"].replace(tzinfo=None) if r["timestamp"].tzinfo else r["timestamp"]
        delays.setdefault(r["topic"], []).append((ts - rec["event_time"]).total_seconds())
    got = topic_jobs.approx_arrival_delay_quantiles(spark, folder).collect()
    assert {(r.topic, r.quantile) for r in got} == {(t, q) for t in delays for q in (0.5, 0.9, 0.99)}
    for r in got:
        values = sorted(delays[r.topic])
        n = len(values)
        lo = sum(v < r.delay_seconds for v in values)
        hi = sum(v <= r.delay_seconds for v in values)
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_kafka_resume_offsets_for_a_group(spark):
    import json

    folder = data_dir("sf0.01")
    commits = spark.read.parquet(folder + "/offset_commits.parquet")
    partitions = topic_jobs.topic_records(spark, folder).select("topic", "partition")
    spec = json.loads(topics.kafka_resume_offsets(commits, "clickstats", partitions))
    latest = {}
    for c in read_rows(folder, "offset_commits"):
        if c["group_id"] == "clickstats":
            key = (c["topic"], c["partition"])
            latest[key] = max(latest.get(key, (c["committed_at"], c["offset"])), (c["committed_at"], c["offset"]))
    for r in {(r["topic"], r["partition"]) for r in records("sf0.01")}:
        want = latest[r][1] if r in latest else -1
        assert spec[r[0]][str(r[1])] == want


def test_retry_duplicates_with_copies_and_gaps(spark):
    from clicktally.sources.kafka import RECORD_SCHEMA

    t = dt.datetime(2025, 12, 18, 0, 0, 0)
    ms = dt.timedelta(milliseconds=1)
    # Made-up records: offset 2 is stored twice (a copy), offset 4 is missing.
    rows = [("web-clicks", 0, 1, None, b"a", t, 0), ("web-clicks", 0, 2, None, b"a", t + 1500 * ms, 0),
            ("web-clicks", 0, 2, None, b"a", t + 1500 * ms, 0), ("web-clicks", 0, 3, None, b"b", t + 2000 * ms, 0),
            ("web-clicks", 0, 5, None, b"b", t + 2999 * ms, 0), ("web-clicks", 0, 6, None, None, t, 0),
            ("web-clicks", 0, 7, None, None, t, 0), ("app-clicks", 0, 1, None, b"b", t, 0)]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    for width in (1, 2, 1000):
        got = sorted(tuple(r) for r in topics.retry_duplicates(df, bucket_offsets=width).collect())
        assert got == [("web-clicks", 0, 2, 1, 1500), ("web-clicks", 0, 5, 3, 999)]
