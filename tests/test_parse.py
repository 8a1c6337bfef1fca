"""The line rules on edge cases, one changed part of a good line at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicktally.functions.clicks import referrer_host
from clicktally.operators.metrics import daily_counters
from clicktally.operators.counters import to_hash_entries
from clicktally.operators.parse import category_clicks, parse_click_log

BASE = ["10.0.0.1", "2020-05-12 12:00:00", '"GET /www/7 HTTP/1.0"', "-", "200", "上海"]
FIELD = {"request": 2, "status": 4, "referrer": 3, "area": 5, "time": 1}

# (part, value, column, expected); "reject" means reject_reason.
CASES = [
    ("path", "/other/123", "category_id", 0),
    ("path", "/www/0", "category_id", 0),
    ("path", "/WWW/7", "category_id", 0),
    ("path", "/www", "category_id", 0),
    ("path", "/www/007", "category_id", 7),
    ("path", "/www/+7", "category_id", 7),
    ("path", "/www/7/extra", "category_id", 7),
    ("path", "/www/-3", "category_id", -3),
    ("path", "/www/", "reject", "category"),
    ("path", "/www//7", "reject", "category"),
    ("path", "/www/abc", "reject", "category"),
    ("path", "/www/7?x=1", "reject", "category"),
    ("path", "/www/2147483648", "reject", "category"),
    ("path", "/www/2147483647", "category_id", 2147483647),
    ("path", "/www/７", "reject", "category"),
    ("request", '"POST /www/7 HTTP/1.1"', "category_id", 7),
    ("request", '"GET  /www/7 HTTP/1.0"', "category_id", 0),
    ("request", '"GET /www/7"', "reject", "category"),
    ("request", "GET", "reject", "request"),
    ("request", "GET ", "reject", "request"),
    ("status", "404", "category_id", 7),
    ("status", "OK", "reject", "status"),
    ("status", " 200", "reject", "status"),
    ("status", "", "reject", "status"),
    ("area", "unknown", "area", "unknown"),
    ("area", "上海\tx", "area", "上海"),
    ("area", "\tx", "area", ""),
    ("area", "", "reject", "field_count"),
    ("time", "2020-05-12 23:59:59", "day", dt.date(2020, 5, 12)),
    ("time", "2020-05-13 00:00:00", "day", dt.date(2020, 5, 13)),
    ("time", "2020-12-27 12:00:00", "day", dt.date(2020, 12, 27)),
    ("time", "2020-02-30 12:00:00", "reject", "time"),
    ("time", "2020-5-12 1:2:3", "reject", "time"),
    ("time", "2020-05-12 12:00:00.5", "reject", "time"),
    ("time", "2020-05-12T12:00:00", "reject", "time"),
    ("time", "2020-05-12 24:00:00", "reject", "time"),
    ("time", "2020-05-12 12:60:00", "reject", "time"),
    ("time", "yesterday", "reject", "time"),
]


def make_line(part, value):
    fields = list(BASE)
    if part == "path":
        fields[2] = f'"GET {value} HTTP/1.0"'
    else:
        fields[FIELD[part]] = value
    return "\t".join(fields)


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(f"{i}", i, make_line(p, v)) for i, (p, v, _, _) in enumerate(CASES)]
    rows += [("empty", 0, ""), ("null", 0, None)]
    df = spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING")
    return {r.file: r for r in parse_click_log(df).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_edge_case(parsed, index):
    part, value, column, expected = CASES[index]
    row = parsed[str(index)]
    if column == "reject":
        assert row.reject_reason == expected
        assert row.ip is None and row.day is None and row.category_id is None
    else:
        assert row.reject_reason is None
        assert getattr(row, column) == expected


def test_empty_and_null_lines(parsed):
    assert parsed["empty"].reject_reason == "field_count"
    assert parsed["null"].reject_reason == "field_count"


def test_event_time_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(make_line("time", "2020-05-12 23:30:00"),)], "value STRING")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = parse_click_log(df).select(F.unix_seconds("event_time").alias("s"), "day").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.s == int(dt.datetime(2020, 5, 12, 23, 30, tzinfo=dt.timezone.utc).timestamp())
    assert row.day == dt.date(2020, 5, 12)


@pytest.mark.parametrize("referrer,host", [
    ("https://www.google.com/search?q=蔡徐坤", "www.google.com"),
    ("-", "NoneRefer"),
    ("", "NoneRefer"),
    ("a/b/c", "NoneRefer"),
    ("a/b/cd", "cd"),
    ("https://u@A.example:8443/x", "u@A.example:8443"),
    ("https://a.example?q=1", "a.example?q=1"),
    ("file:///x", ""),
    ("a.example", None),
    ("http://", None),
])
def test_referrer_host(spark, referrer, host):
    got = spark.createDataFrame([(referrer,)], "r STRING").select(referrer_host(F.col("r"))).first()[0]
    assert got == host


def test_sample_lines_give_the_expected_fields(spark):
    lines = [
        "202.123.84.201\t2020-05-12 12:47:30\t\"GET /www/3 HTTP/1.0\"\t-\t302\t广州",
        "201.125.123.202\t2020-05-11 20:18:57\t\"GET /www/7 HTTP/1.0\"\t-\t200\t河南",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "value STRING")
    entries = to_hash_entries(daily_counters(category_clicks(parse_click_log(df), keys=())))
    got = {(r.hash, r.field, r.clicks) for r in entries.collect()}
    assert got == {
        ("categaryCounts", "20200512_3", 1), ("referCounts", "20200512_NoneRefer", 1),
        ("areaCounts", "20200512_广州", 1), ("categaryCounts", "20200511_7", 1),
        ("referCounts", "20200511_NoneRefer", 1), ("areaCounts", "20200511_河南", 1),
    }


def test_fail_mode_stops_at_a_malformed_line(spark):
    df = spark.createDataFrame([(make_line("status", "OK"),)], "value STRING")
    with pytest.raises(Exception, match="malformed log line"):
        parse_click_log(df, on_malformed="fail").collect()
    good = spark.createDataFrame([(make_line("status", "200"),)], "value STRING")
    assert parse_click_log(good, on_malformed="fail").first().reject_reason is None


def test_parse_plan_splits_once_and_stays_in_the_jvm(spark):
    df = spark.createDataFrame([(make_line("status", "200"),)], "value STRING")
    plan = daily_counters(category_clicks(parse_click_log(df), keys=()))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(rtrim(value") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") == 1
