"""Campaign reach, pseudonyms, surges and recovered lines on made-up lines and against plain Python."""

import datetime as dt
import hmac
from collections import defaultdict

import pytest

from clicktally.operators import recovery, surges
from clicktally.plans import log_jobs, quality_jobs

from tests.conftest import data_dir
from tests.model import counter_rows, host_of, parse, read_rows
from tests.test_streaming import line


def test_campaign_reach_takes_the_best_category_each_time(spark):
    folder = data_dir("sf0.001")
    audience = defaultdict(set)
    for row in read_rows(folder, "access_log"):
        record, _ = parse(row["value"])
        if record and record["category_id"]:
            audience[record["category_id"]].add(record["ip"])
    everyone, reached, want = set().union(*audience.values()), set(), []
    while reached != everyone:
        best = min(audience, key=lambda c: (-len(audience[c] - reached), c))
        new = len(audience[best] - reached)
        reached |= audience[best]
        want.append((len(want) + 1, best, len(audience[best]), new, len(reached), len(reached) / len(everyone)))
    assert [tuple(r) for r in log_jobs.campaign_reach(spark, folder).orderBy("place").collect()] == want


def test_pseudonyms_tell_visitors_apart_and_hide_them(spark):
    folder, key = data_dir("odd"), b"made-up key for the test"
    want = {}
    for row in read_rows(folder, "access_log"):
        record, _ = parse(row["value"])
        if record and record["category_id"]:
            host = host_of(record["referrer"])
            site = None if host is None else host.split("?")[0].split("#")[0].rsplit("@", 1)[-1]
            want[row["file"], row["line_no"]] = (hmac.new(key, record["ip"].encode(), "sha256").hexdigest(), site, record["area"])
    shared = log_jobs.pseudonymous_clicks(spark, folder, key)
    assert shared.columns == ["file", "line_no", "visitor", "event_time", "day", "category_id", "referrer_site", "status", "area"]
    assert {(r.file, r.line_no): (r.visitor, r.referrer_site, r.area) for r in shared.collect()} == want
    assert key.decode() not in shared._jdf.queryExecution().toString()
    with pytest.raises(ValueError, match="key"):
        log_jobs.pseudonymous_clicks(spark, folder, b"")


def test_a_surge_is_judged_by_the_median_of_its_week(spark):
    at = lambda day, hour: dt.datetime(2025, 12, 1, hour) + dt.timedelta(days=day)
    week = [0, 9, 1, 2, 100, 0, 3]
    hours = [(at(day, 5), n) for day, n in enumerate(week)] + [(at(7, 5), 7), (at(7, 6), 5), (at(7, 7), 4), (at(8, 5), 8)]
    clicks = spark.createDataFrame([(7, when, when.date()) for when, n in hours for _ in range(n)], "category_id INT, event_time TIMESTAMP, day DATE")
    found = {(r.hour, r.clicks, r.usual) for r in surges.category_surges(clicks, "2025-12-01", "2025-12-31").collect()}
    # On the first day usual is 2, on the next 3: 7 > 2 + 3 * 1.41, but 8 < 3 + 3 * 1.73.
    assert found == {(at(7, 5), 7, 2), (at(7, 6), 5, 0)}


@pytest.mark.parametrize("written, found", [
    (line("1.1.1.1", "2025-12-18 00:01:00", "/www/7?src=push"), (dt.datetime(2025, 12, 18, 0, 1), 7, "Valdoro")),
    (line("1.1.1.1", "2025-12-18T1:2:03.25Z", "/www/+7?a=/b"), (dt.datetime(2025, 12, 18, 1, 2, 3), 7, "Valdoro")),
    (line("1.1.1.1", "2025-1-8 00:01:00 +0100", "/www/7/x?y"), (dt.datetime(2025, 1, 8, 0, 1), 7, "Valdoro")),
    (line("1.1.1.1", "2025-12-18 00:01:00", "/www/7", area=""), (dt.datetime(2025, 12, 18, 0, 1), 7, "")),
    (line("1.1.1.1", "2025-02-30 00:01:00", "/www/7"), "time"),
    (line("1.1.1.1", "2025-12-18 00:01:001", "/www/7"), "time"),
    (line("1.1.1.1", "2025-12-18 00:01:00", "/www/?7"), "category"),
    (line("1.1.1.1", "2025-12-18 00:01:00", "/www/7", status=" 200"), "status"),
    ("1.1.1.1\t2025-12-18 00:01:00\t\"GET /www/7\"", "field_count"),
])
def test_lines_are_read_again(spark, written, found):
    row = recovery.read_again(spark.createDataFrame([(written, "time")], "value STRING, reject_reason STRING")).first()
    assert row.value == written
    assert (row.reject_reason or (row.event_time, row.category_id, row.area)) == found


def test_the_quarantine_keeps_what_still_fails(spark, tmp_path):
    folder = data_dir("sf0.001")
    for _ in range(2):
        result = quality_jobs.quarantine_replay(spark, folder, str(tmp_path))
    counted = {key: n for key, n in counter_rows(log_jobs.daily_counters(spark, folder)).items()}
    rows = result.collect()
    assert {(r.dimension, r.day, r.member): r.clicks - r.recovered for r in rows if r.clicks > r.recovered} == counted
    left = spark.read.parquet(f"{tmp_path}/quarantine")
    before = log_jobs.rejected_lines(spark, folder)
    assert 0 < left.count() < before.count() and left.join(before, ["file", "line_no"], "left_anti").count() == 0
