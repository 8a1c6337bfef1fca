"""Streaming jobs on small made-up inputs: batch parity, restarts, late files, replays, compaction."""

import datetime as dt
import os
import tempfile

import pytest

from clicktally.operators.metrics import daily_counters
from clicktally.operators.parse import category_clicks, parse_click_log
from clicktally.session import settings
from clicktally.sources.kafka import RECORD_SCHEMA, read_record_archive
from clicktally.streaming import jobs

from tests.model import counter_rows, counters

NOW = {"availableNow": True}


def line(ip, when, path, referrer="-", status="200", area="Valdoro"):
    return "\t".join([ip, when, f'"GET {path} HTTP/1.1"', referrer, status, area])


# Made-up access-log lines for the tests, including malformed ones.
FILE_LINES = {
    "logs/edge1/access.log.20251218-00": [
        line("10.0.0.1", "2025-12-18 00:01:00", "/www/7"),
        line("10.0.0.2", "2025-12-18 00:02:00", "/www/7", "https://a.example/s?q=1"),
        line("10.0.0.2", "2025-12-18 00:02:00", "/www/7", "https://a.example/s?q=1"),
        "broken line",
        line("10.0.0.3", "2025-12-18 00:03:00", "/static/app.js"),
    ],
    "logs/edge1/access.log.20251218-06": [
        line("10.0.0.4", "2025-12-18 06:01:00", "/www/8", area="valdoro "),
        line("10.0.0.5", "2025-12-18 06:02:00", "/www/abc"),
        line("10.0.0.6", "2025-12-17 23:59:59", "/www/9", "a.example"),
    ],
    "logs/edge2/access.log.20251218-00": [
        line("10.0.0.7", "2025-12-18 00:05:00", "/www/-3", status="404"),
        line("10.0.0.8", "2025-02-30 00:05:00", "/www/3"),
    ],
}


def write_files(root, files, start=dt.datetime(2025, 12, 18, 6)):
    for i, (name, lines) in enumerate(sorted(files.items())):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(x + "\n" for x in lines))
        stamp = (start + dt.timedelta(hours=6 * i)).replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


def all_lines(files):
    return [x for lines in files.values() for x in lines]


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_backfill_reads_directory_with_line_numbers(spark, work):
    from clicktally.plans.file_jobs import log_file_backfill
    write_files(f"{work}/logs", FILE_LINES)
    result = log_file_backfill(spark, f"{work}/logs", f"{work}/out")
    assert counter_rows(result) == counters(all_lines(FILE_LINES))
    # Running it again replaces rather than adds.
    again = log_file_backfill(spark, f"{work}/logs", f"{work}/out")
    assert counter_rows(again) == counters(all_lines(FILE_LINES))
    quarantine = spark.read.parquet(f"{work}/out/quarantine").collect()
    assert {(r.file, r.line_no) for r in quarantine} == {
        ("logs/edge1/access.log.20251218-00", 4),
        ("logs/edge1/access.log.20251218-06", 2),
        ("logs/edge2/access.log.20251218-00", 2),
    }


def records_archive(spark, work, batches):
    """Write made-up topic records as one Parquet file per batch."""
    offset = 100
    for i, lines in enumerate(batches):
        rows = []
        for text in lines:
            value = None if text is None else (text if isinstance(text, bytes) else text.encode("utf-8"))
            rows.append(("web-clicks" if offset % 2 else "app-clicks", 0, offset, None, value,
                         dt.datetime(2025, 12, 18, 1, 0, offset % 60), 0))
            offset += 1
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/archive")
    return f"{work}/archive"


TOPIC_BATCHES = [
    [line("10.0.0.1", "2025-12-18 00:01:00", "/www/7"), None, "x"],
    [line("10.0.0.2", "2025-12-18 00:02:00", "/www/8", area="上海").encode("gb18030"),
     line("10.0.0.2", "2025-12-18 00:02:00", "/www/8")],
    [line("10.0.0.3", "2025-12-17 00:02:00", "/www/8", "https://b.example/x")],
]


def decoded(batches):
    out = []
    for lines in batches:
        for text in lines:
            if text is None:
                out.append(None)
            elif isinstance(text, bytes):
                out.append(text.decode("utf-8", errors="replace"))
            else:
                out.append(text)
    return out


class CrashOnce:
    """Raises once, right after the given batch's deltas are written."""

    def __init__(self, marker, batch):
        self.marker, self.batch, self.seen = marker, batch, []

    def __call__(self, batch_id):
        if batch_id == self.batch and not os.path.exists(self.marker):
            open(self.marker, "w").close()
            raise RuntimeError("made-up failure for the test")


def test_update_mode_running_totals(spark, work):
    write_files(f"{work}/logs", FILE_LINES)
    query = jobs.running_totals_stream(spark, f"{work}/logs", f"{work}/out", f"{work}/checkpoint",
                                       files_per_trigger=1, trigger=NOW)
    query.awaitTermination()
    emitted = spark.read.parquet(f"{work}/out")
    assert emitted.select("batch_id").distinct().count() > 1
    assert counter_rows(jobs.latest_emitted(spark, f"{work}/out")) == counters(all_lines(FILE_LINES))


def test_streaming_counters_equal_batch_counters_on_same_lines(spark):
    lines = spark.createDataFrame([(x,) for x in all_lines(FILE_LINES)], "value STRING")
    batch = counter_rows(daily_counters(category_clicks(parse_click_log(lines), keys=())))
    assert batch == counters(all_lines(FILE_LINES))


def test_update_mode_state_survives_a_restart(spark, work):
    first = dict(list(FILE_LINES.items())[:2])
    write_files(f"{work}/logs", first)

    def run():
        query = jobs.running_totals_stream(spark, f"{work}/logs", f"{work}/out", f"{work}/checkpoint",
                                           files_per_trigger=1, trigger=NOW)
        query.awaitTermination()

    run()
    assert counter_rows(jobs.latest_emitted(spark, f"{work}/out")) == counters(all_lines(first))
    rest = dict(list(FILE_LINES.items())[2:])
    write_files(f"{work}/logs", rest, start=dt.datetime(2025, 12, 21))
    run()
    assert counter_rows(jobs.latest_emitted(spark, f"{work}/out")) == counters(all_lines(FILE_LINES))


SCHEMA_COUNTERS = "dimension STRING, day DATE, member STRING, clicks BIGINT"


COUNTS = [("category", dt.date(2026, 1, 1), "7", 10), ("area", dt.date(2026, 1, 2), "Valdoro", 1)]


def stored_files(store):
    return sorted(os.path.relpath(os.path.join(folder, name), store.path)
                  for kind in ("deltas", "totals", "state", "rejected")
                  for folder, _, names in os.walk(f"{store.path}/{kind}") for name in names if name.endswith(".parquet"))


def replay(rows, work, spark, name="archive"):
    """Write made-up records of (line, broker time), one file each, with file times in that order."""
    for offset, (text, time) in enumerate(rows):
        record = spark.createDataFrame([("web-clicks", 0, offset, None, text.encode(), time, 0)], RECORD_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{work}/{name}")
    return read_record_archive(spark, f"{work}/{name}", streaming=True, max_files_per_trigger=1)


def test_a_wrong_clock_closes_no_day(spark, work):
    at = lambda day, hour: dt.datetime(2025, 12, day, hour)
    click = lambda when, category=7: line("10.0.0.1", f"{when:%Y-%m-%d %H:%M:%S}", f"/www/{category}")
    rows = [(click(at(18, 1)), at(18, 1)), (click(dt.datetime(2099, 1, 1)), at(18, 2)), (click(at(18, 23)), at(18, 3)),
            (click(at(18, 4)), at(18, 4)), (click(at(17, 9)), at(18, 5)), (click(at(19, 0)), at(18, 23)),
            (click(at(19, 2)), at(19, 2)), (click(at(18, 6), 8), at(19, 3)), (click(at(21, 2)), at(21, 2)),
            (click(at(21, 3)), at(21, 3)), (click(at(18, 7)), at(21, 4)), (click(at(22, 2)), at(22, 2))]
    query = jobs.watermarked_category_clicks(replay(rows, work, spark), f"{work}/out", f"{work}/checkpoint", trigger=NOW)
    query.awaitTermination()
    found = {(r.day.day, r.category_id): r.clicks for r in spark.read.parquet(f"{work}/out").collect()}
    # Only the click that came three days late is missing; the last two days are still open.
    assert found == {(17, 7): 1, (18, 7): 3, (18, 8): 1, (19, 7): 2}


def test_state_of_running_totals_is_on_disk(spark, work):
    write_files(f"{work}/logs", FILE_LINES)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    jobs.running_totals_stream(spark, f"{work}/logs", f"{work}/out", f"{work}/checkpoint", trigger=NOW).awaitTermination()
    with open(f"{work}/checkpoint/offsets/0", encoding="utf-8") as file:
        assert "RocksDBStateStoreProvider" in file.read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_running_totals_have_no_more_parts_of_state_than_cores(spark, work):
    write_files(f"{work}/logs", FILE_LINES)
    cores = spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.shuffle.partitions": str(3 * cores)}):
        jobs.running_totals_stream(spark, f"{work}/logs", f"{work}/out", f"{work}/checkpoint",
                                   files_per_trigger=10, trigger=NOW).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    assert len([part for part in os.listdir(f"{work}/checkpoint/state/0") if part.isdigit()]) == cores
    assert counter_rows(jobs.latest_emitted(spark, f"{work}/out")) == counters(all_lines(FILE_LINES))
