"""The streaming command and the take-over of live totals, on made-up records; protocol files stand in for the hash store."""

import datetime as dt
import tempfile
import threading
import time

import pytest

from clicktally.operators.counters import to_hash_entries
from clicktally.sources.kafka import RECORD_SCHEMA

from tests.model import counters
from tests.test_streaming import line

FIRST = [line("10.0.0.1", "2025-12-18 00:01:00", "/www/7"), "broken", line("10.0.0.2", "2025-12-18 00:02:00", "/www/8")]
SECOND = [line("10.0.0.3", "2025-12-18 00:03:00", "/www/7"), line("10.0.0.3", "2025-12-19 00:03:00", "/www/9", area="")]
HELD = {("categaryCounts", "20251218_7"): "40", ("categaryCounts", "20251218_8"): "12x", ("categaryCounts", "20251201_7"): "007",
        ("areaCounts", "20251218_Valdoro"): "-3", ("areaCounts", "no day"): "5", ("referCounts", "20251218_"): ""}


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="command-test-")


def add_records(spark, work, lines, start, partition=0):
    rows = [("web-clicks", partition, start + k, None, text.encode(), dt.datetime(2025, 12, 19), 0) for k, text in enumerate(lines)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/archive")


def command(work, metric, *options):
    return [metric, "--archive", f"{work}/archive", "--store", f"{work}/store", "--checkpoint", f"{work}/{metric}",
            "--hashes", f"{work}/hashes", *options]


def expected(spark, lines):
    rows = [(*key, n) for key, n in counters(lines).items()]
    entries = to_hash_entries(spark.createDataFrame(rows, "dimension STRING, day DATE, member STRING, clicks BIGINT"))
    want = dict(HELD)
    for r in entries.collect():
        old = want.get((r.hash, r.field), "0")
        want[r.hash, r.field] = str(r.clicks + (int(old) if old.lstrip("-").isdigit() else 0))
    return want


def test_kafka_starts_cover_all_partitions(spark, work, monkeypatch):
    import clicktally.streaming.__main__ as run

    asked = {}
    monkeypatch.setattr(run, "first_offsets", lambda *_: spark.createDataFrame([("a", 1, 7), ("c", 0, 1)], "topic STRING, partition INT, start_offset BIGINT"))
    monkeypatch.setattr(run, "read_kafka_records", lambda spark, brokers, topics, starting: asked.update(brokers=brokers, starting=starting))
    args = run.arguments().parse_args(["all", "--brokers", "b:9092", "--topics", "a,b", "--store", work, "--checkpoint", work,
                                       "--commits", f"{work}/commits", "--partitions", "2"])
    monkeypatch.setattr(type(spark), "read", type("Reader", (), {"parquet": lambda *_: None})())
    run.records_of(spark, args, None)
    assert asked == {"brokers": "b:9092", "starting": '{"a": {"0": -1, "1": 7}, "b": {"0": -1, "1": -1}}'}
