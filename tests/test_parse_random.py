"""The parse against the row-by-row model on many made-up lines built from good and bad pieces."""

import random

from clicktally.functions.clicks import referrer_host
from clicktally.operators.parse import parse_click_log
from pyspark.sql import functions as F

from tests.model import host_of, parse

IPS = ["10.0.0.1", "", "-", "100.72.14.9", "::1"]
TIMES = ["2025-12-18 00:00:00", "2025-12-31 23:59:59", "2024-02-29 12:00:00", "2025-02-29 12:00:00",
         "2025-12-18T00:00:00", "2025-12-18 00:00:00.5", "2025-12-32 00:00:00", "2025-13-01 00:00:00",
         "2025-12-18 24:00:00", "1970-01-01 00:00:00", "", "2025-1-1 1:1:1", "０２５-12-18 00:00:00",
         "2025-12-18 00:00:00Z", "0000-01-01 00:00:00"]
PATHS = ["/www/7", "/www/007", "/www/+7", "/www/-3", "/www/0", "/www/", "/www//7", "/www/7/ep-1",
         "/www/7?src=push", "/www/2147483647", "/www/2147483648", "/www/-2147483648", "/www/٣",
         "/WWW/5", "/other/123", "/", "/static/app.js", "/www", "/www/12a"]
REQUESTS = ['"GET {p} HTTP/1.1"', '"POST {p} HTTP/1.0"', '"GET  {p} HTTP/1.1"', '"GET {p}"', "GET",
            '"-"', "GET {p} HTTP/2.0", '"GET {p} HTTP/1.1"   ', " GET {p}"]
REFERRERS = ["-", "", "https://a.example/s?q=1", "https://A.Example:8443/x", "a.example", "http://",
             "file:///x", "https://u@h.example/p", "abcde", "abcdef", "https://a.example?q=1", "a/b/cd"]
STATUSES = ["200", "404", "+200", "-1", "OK", " 200", "", "2147483648", "007"]
AREAS = ["Valdoro", "valdoro ", "上海", "", "unknown", "São Lucas"]
TAILS = ["", "\tcurl/8.5.0", "\t", "\t\t", "\tx\ty"]


def made_up_lines(n, seed):
    # Made-up log lines for the test, many deliberately malformed.
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        fields = [rng.choice(IPS), rng.choice(TIMES), rng.choice(REQUESTS).format(p=rng.choice(PATHS)),
                  rng.choice(REFERRERS), rng.choice(STATUSES), rng.choice(AREAS)]
        cut = rng.random()
        if cut < 0.05:
            fields = fields[:rng.randint(0, 5)]
        out.append("\t".join(fields) + rng.choice(TAILS))
    return out


def test_parse_matches_model_on_random_lines(spark):
    lines = made_up_lines(3000, 7)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no BIGINT, value STRING")
    parsed = parse_click_log(df).withColumn("host", referrer_host(F.col("referrer")))
    got = {r.line_no: r for r in parsed.collect()}
    mismatches = []
    for i, line in enumerate(lines):
        rec, reason = parse(line)
        row = got[i]
        if reason:
            ok = row.reject_reason == reason and row.day is None and row.category_id is None
        else:
            ok = (row.reject_reason is None and row.ip == rec["ip"] and row.day == rec["day"]
                  and row.category_id == rec["category_id"] and row.status == rec["status"]
                  and row.area == rec["area"] and row.path == rec["path"]
                  and row.host == host_of(rec["referrer"]))
        if not ok:
            mismatches.append((line, reason, row.reject_reason))
    assert not mismatches, mismatches[:5]
    assert sum(r.reject_reason is None for r in got.values()) > 100
