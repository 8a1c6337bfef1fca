"""Quality jobs without reference SQL, against row-by-row Python models."""

import unicodedata
from collections import Counter, defaultdict

from clicktally.plans import quality_jobs

from tests.conftest import data_dir
from tests.model import counters, read_rows


def canonical(member):
    return unicodedata.normalize("NFC", member.strip()).lower()


def test_member_variants(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        totals = Counter()
        for (dim, _, member), n in counters(r["value"] for r in read_rows(folder, "access_log")).items():
            totals[(dim, member)] += n
        groups = defaultdict(set)
        for dim, member in totals:
            groups[(dim, canonical(member))].add(member)
        want = {(dim, c, m, totals[(dim, m)]) for (dim, c), ms in groups.items() if len(ms) > 1 for m in ms}
        got = {tuple(r) for r in quality_jobs.member_variants(spark, folder).collect()}
        assert got == want
        if scale == "sf0.01":
            assert got


def test_canonical_daily_counters(spark):
    folder = data_dir("odd")
    want = Counter()
    for (dim, day, member), n in counters(r["value"] for r in read_rows(folder, "access_log")).items():
        want[(dim, day, canonical(member))] += n
    got = {(r.dimension, r.day, r.member): r.clicks
           for r in quality_jobs.canonical_daily_counters(spark, folder).collect()}
    assert got == dict(want)
