"""Laws the counters obey, on random made-up counter sets and on the tables."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktally.operators.counters import merge_counters
from clicktally.plans import log_jobs

from tests.conftest import data_dir
from tests.model import counter_rows

SCHEMA = "dimension STRING, day DATE, member STRING, clicks BIGINT"


def random_counters(rng, n):
    days = [dt.date(2025, 12, 18) + dt.timedelta(days=i) for i in range(3)]
    return [(rng.choice(["category", "referrer", "area"]), rng.choice(days),
             rng.choice(["7", "-3", "", "Valdoro", "valdoro ", "NoneRefer"]), rng.randint(-5, 50))
            for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merge_is_order_and_grouping_free(spark, seed):
    rng = random.Random(seed)
    sets = [random_counters(rng, rng.randint(0, 12)) for _ in range(4)]
    frames = [spark.createDataFrame(s, SCHEMA) for s in sets]
    expected = Counter()
    for s in sets:
        for dim, day, member, clicks in s:
            expected[(dim, day, member)] += clicks
    flat = counter_rows(merge_counters(*frames))
    nested = counter_rows(merge_counters(merge_counters(frames[3], frames[1]), merge_counters(frames[2], frames[0])))
    with_empty = counter_rows(merge_counters(merge_counters(*frames), spark.createDataFrame([], SCHEMA)))
    assert flat == nested == with_empty == dict(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_metric_sums_agree_per_day(spark, scale):
    folder = data_dir(scale)

    def per_day(df):
        return {r.day: r.total for r in df.groupBy("day").agg(F.sum("clicks").alias("total")).collect()}

    category = per_day(log_jobs.daily_category_clicks(spark, folder))
    assert per_day(log_jobs.daily_area_clicks(spark, folder)) == category
    assert per_day(log_jobs.daily_category_area_clicks(spark, folder)) == category
    assert per_day(log_jobs.daily_category_status_clicks(spark, folder)) == category
    referrer = per_day(log_jobs.daily_referrer_clicks(spark, folder))
    assert per_day(log_jobs.daily_category_referrer_clicks(spark, folder)) == referrer
    assert all(referrer.get(day, 0) <= total for day, total in category.items())
    assert all(r.consistent for r in log_jobs.cross_metric_consistency(spark, folder).collect())
    assert sum(category.values()) == log_jobs.category_clicks(spark, folder).count()
