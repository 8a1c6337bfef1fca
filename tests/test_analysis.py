"""Approximate statistics against exact answers, the forecast against numpy, bot flags on made-up clicks."""

import datetime as dt

import numpy as np
import pytest

from clicktally.operators.bots import bot_visitors
from clicktally.operators.parse import parse_click_log
from clicktally.plans import analysis_jobs, log_jobs

from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_unique_visitors_within_bounds(spark, scale):
    folder = data_dir(scale)
    exact = {(r.day, r.category_id): (r.clicks, r.visitors)
             for r in log_jobs.daily_unique_visitors(spark, folder).collect()}
    approx = {(r.day, r.category_id): (r.clicks, r.visitors_estimate)
              for r in analysis_jobs.approx_daily_unique_visitors(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    errors = []
    for key, (clicks, visitors) in exact.items():
        a_clicks, estimate = approx[key]
        assert a_clicks == clicks
        if visitors < 20:
            assert estimate == visitors
        err = abs(estimate - visitors) / visitors
        assert err <= 0.10
        errors.append(err)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_top_referrer_hosts_heavy_hitter_bounds(spark, scale):
    folder = data_dir(scale)
    phi = 0.01
    exact = {}
    for r in log_jobs.daily_referrer_clicks(spark, folder).collect():
        exact.setdefault(r.day, {})[r.referrer_host] = r.clicks
    got = {}
    for r in analysis_jobs.approx_top_referrer_hosts(spark, folder, phi).collect():
        got.setdefault(r.day, {})[r.referrer_host] = r.clicks_estimate
    for day, hosts in exact.items():
        total = sum(hosts.values())
        found = got.get(day, {})
        for host, clicks in hosts.items():
            if clicks >= phi * total:
                assert host in found
        for host, estimate in found.items():
            assert hosts[host] >= phi * total / 2
            assert abs(estimate - hosts[host]) <= phi * total / 2


def test_forecast_matches_least_squares(spark):
    folder = data_dir("sf0.01")
    daily = log_jobs.daily_category_clicks(spark, folder).collect()
    last = max(r.day for r in daily)
    first = last - dt.timedelta(days=27)
    series = {}
    for r in daily:
        if r.day >= first:
            series.setdefault(r.category_id, {})[r.day] = r.clicks
    rows = analysis_jobs.category_click_forecast(spark, folder, horizon_days=3).collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.category_id, []).append(r)
    expected_cats = {c for c, s in series.items() if (last - min(s)).days >= 1}
    assert set(by_cat) == expected_cats
    for cat, forecast in by_cat.items():
        start = min(series[cat])
        days = [start + dt.timedelta(days=i) for i in range((last - start).days + 1)]
        x = np.array([(d - last).days for d in days], dtype=float)
        y = np.array([series[cat].get(d, 0) for d in days], dtype=float)
        slope, intercept = np.polyfit(x, y, 1)
        for r in forecast:
            h = (r.day - last).days
            assert 1 <= h <= 3
            assert r.forecast_clicks == pytest.approx(max(intercept + slope * h, 0.0), abs=1e-6)
            assert r.lower <= r.forecast_clicks <= r.upper


def test_bot_flags_on_made_up_clicks(spark):
    # Made-up log lines for the test: one address bursts 30 clicks in a minute,
    # one uses a scripting client, one clicks every hour for two days, one browses briefly.
    lines = []
    for s in range(30):
        lines.append(f"10.0.0.1\t2025-12-18 10:00:{s:02d}\t\"GET /www/7 HTTP/1.1\"\t-\t200\tValdoro")
    for m in range(3):
        lines.append(f"10.0.0.2\t2025-12-18 11:0{m}:00\t\"GET /www/8 HTTP/1.1\"\t-\t200\tValdoro\tcurl/8.5.0")
    for d in (18, 19):
        for h in range(24):
            lines.append(f"10.0.0.3\t2025-12-{d} {h:02d}:30:00\t\"GET /www/9 HTTP/1.1\"\t-\t200\tOmbria")
    for m in range(5):
        lines.append(f"10.0.0.4\t2025-12-18 12:0{m}:00\t\"GET /www/{m + 1} HTTP/1.1\"\t-\t200\tOmbria")
    # Few clicks name an agent: three of 60 are enough if all are automated, one is not.
    for ip, agents in (("10.0.0.5", 3), ("10.0.0.6", 1)):
        for m in range(60):
            agent = "\tClickBot/2.1" if m < agents else ""
            lines.append(f"{ip}\t2025-12-18 13:{m:02d}:00\t\"GET /www/8 HTTP/1.1\"\t-\t200\tOmbria{agent}")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no BIGINT, value STRING")
    rows = {r.ip: r for r in bot_visitors(parse_click_log(df)).collect()}
    assert {ip: set(r.reasons) for ip, r in rows.items()} == {
        "10.0.0.1": {"rate"}, "10.0.0.2": {"agent"}, "10.0.0.3": {"around_the_clock"}, "10.0.0.5": {"agent"}}
    assert (rows["10.0.0.1"].peak_per_minute, rows["10.0.0.1"].active_minutes, rows["10.0.0.1"].categories) == (30, 1, 1)
    assert (rows["10.0.0.3"].hours_per_day, rows["10.0.0.3"].active_days, rows["10.0.0.3"].clicks) == (24, 2, 48)
    assert rows["10.0.0.5"].automated_agent_share == 1


def test_referrer_search_terms_against_python(spark):
    import re
    from collections import Counter
    from urllib.parse import unquote_plus

    from tests.model import host_of, parse, read_rows

    folder = data_dir("sf0.01")
    want = Counter()
    for row in read_rows(folder, "access_log"):
        rec, _ = parse(row["value"])
        if rec is None or rec["category_id"] == 0:
            continue
        host = host_of(rec["referrer"])
        m = re.search(r"[?&]q=([^&#]*)", rec["referrer"])
        if host in (None, "NoneRefer") or not m or not m.group(1):
            continue
        raw = m.group(1)
        if re.search(r"%(?![0-9A-Fa-f]{2})", raw):
            continue
        want[(rec["day"], host, unquote_plus(raw))] += 1
    got = {(r.day, r.referrer_host, r.term): r.clicks
           for r in log_jobs.referrer_search_terms(spark, folder).collect()}
    assert got == dict(want)
    assert got


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400 * 40])
def test_visitor_sessions_against_a_plain_sort(spark, bucket_seconds):
    from clicktally.operators.sessions import visitor_sessions
    from tests.model import parse, read_rows

    folder = data_dir("sf0.01")
    times = {}
    for row in read_rows(folder, "access_log"):
        rec, _ = parse(row["value"])
        if rec is not None and rec["category_id"] != 0:
            times.setdefault(rec["ip"], []).append(rec["event_time"])
    want = set()
    for ip, ts in times.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if (t - prev).total_seconds() >= 1800:
                want.add((ip, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        want.add((ip, start, prev, n))
    clicks = log_jobs.log_clicks(spark, folder)
    got = {(r.ip, r.session_start, r.session_end, r.clicks)
           for r in visitor_sessions(clicks, bucket_seconds=bucket_seconds).collect()}
    assert got == want


def test_session_summary_counts_and_quantiles(spark):
    from clicktally.operators.sessions import session_summary, visitor_sessions

    folder = data_dir("sf0.01")
    sessions = visitor_sessions(log_jobs.log_clicks(spark, folder))
    rows = sessions.collect()
    by_day = {}
    for r in rows:
        day = r.session_start.date()
        by_day.setdefault(day, []).append(r)
    got = {r.day: r for r in session_summary(sessions).collect()}
    assert set(got) == set(by_day)
    for day, items in by_day.items():
        g = got[day]
        assert g.sessions == len(items)
        assert g.clicks == sum(s.clicks for s in items)
        lengths = sorted(s.duration_seconds for s in items)
        n = len(lengths)
        for q, value in ((0.5, g.median_seconds), (0.9, g.p90_seconds)):
            lo = sum(v < value for v in lengths)
            hi = sum(v <= value for v in lengths)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
