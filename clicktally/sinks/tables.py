"""Writing counter tables and quarantines as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.session import checkpoint_root


def write_counter_table(counters: DataFrame, path: str, whole: bool = False) -> None:
    """Write a counter table partitioned by ``day``, replacing the days it contains.

    With dynamic partition overwrite a rerun over the same input rewrites the
    same day partitions instead of adding to them; days absent from
    ``counters`` are left as they are.  With ``whole`` they go: ``counters`` is then
    all that the table holds.
    """
    (counters.repartitionByRange("day", "dimension", "member")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy("day")
     .parquet(path))


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write set-aside rows (with their ``reject_reason``), replacing an earlier run's."""
    rejected.write.mode("overwrite").parquet(path)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def upsert_days(spark: SparkSession, table: str, recount: DataFrame, first, last) -> None:
    """Replace the days ``first..last`` of the day-partitioned counter table at ``table`` by ``recount``.

    Only those days' partitions are rewritten; all other days stay as stored.  A
    stored day without recounted rows gets an empty partition.  The lists of days
    compared are bounded by the calendar.
    """
    in_range = F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    checkpoint_root(spark)
    fresh = recount.where(in_range).select("dimension", "day", "member", "clicks").checkpoint()
    stored_days = {r.day for r in spark.read.parquet(table).where(in_range).select("day").distinct().collect()}
    fresh_days = {r.day for r in fresh.select("day").distinct().collect()}
    write_counter_table(fresh, table)
    for day in sorted(stored_days - fresh_days):
        fresh.drop("day").limit(0).write.mode("overwrite").parquet(f"{table}/day={day}")
