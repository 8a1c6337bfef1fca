"""Counter tables partitioned by day: reruns replace the days they write and nothing else."""

import datetime as dt
import tempfile

from clicktally.sinks.tables import write_counter_table

SCHEMA = "dimension STRING, day DATE, member STRING, clicks BIGINT"
D1, D2 = dt.date(2025, 12, 18), dt.date(2025, 12, 19)


def rows_of(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("dimension", "day", "member", "clicks").collect())


def test_rerun_replaces_written_days_only(spark):
    path = tempfile.mkdtemp(prefix="counters-") + "/table"
    first = spark.createDataFrame([("category", D1, "7", 3), ("area", D2, "", 1)], SCHEMA)
    write_counter_table(first, path)
    write_counter_table(first, path)
    assert rows_of(spark, path) == sorted([("category", D1, "7", 3), ("area", D2, "", 1)])
    second = spark.createDataFrame([("area", D2, "", 5), ("area", D2, "x", 1)], SCHEMA)
    write_counter_table(second, path)
    assert rows_of(spark, path) == sorted([("category", D1, "7", 3), ("area", D2, "", 5), ("area", D2, "x", 1)])


def test_upsert_replaces_only_recounted_days(spark):
    from clicktally.sinks.tables import upsert_days

    D0 = dt.date(2025, 12, 17)
    base = tempfile.mkdtemp(prefix="upsert-")
    stored = spark.createDataFrame([("category", D0, "7", 1), ("category", D1, "7", 2),
                                    ("category", D2, "8", 3)], SCHEMA)
    write_counter_table(stored, base + "/table")
    recount = spark.createDataFrame([("category", D1, "7", 5), ("category", D1, "9", 1),
                                     ("category", D2, "8", 4), ("category", D0, "7", 99)], SCHEMA)
    path = base + "/table"
    upsert_days(spark, path, recount, D1, D2)
    assert rows_of(spark, path) == sorted([("category", D0, "7", 1), ("category", D1, "7", 5),
                                           ("category", D1, "9", 1), ("category", D2, "8", 4)])
    # A stored day of the range without recounted rows is emptied.
    only_d1 = spark.createDataFrame([("category", D1, "7", 6)], SCHEMA)
    upsert_days(spark, path, only_d1, D1, D2)
    assert rows_of(spark, path) == sorted([("category", D0, "7", 1), ("category", D1, "7", 6)])
