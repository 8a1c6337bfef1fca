"""Jobs that read, reconcile, correct and publish the store's counter hashes.

``hash_snapshot`` is a dump of the hashes an earlier counting service
wrote.  These jobs continue from it, compare it with a recount from the log
files, correct recounted days, and publish totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clicktally.operators.counters import (
    merge_counters,
    publish_diff as changed_entries,
    reconcile_counters,
    to_hash_entries,
)
from clicktally.operators.metrics import daily_counters
from clicktally.plans.log_jobs import hash_entries as log_hash_entries
from clicktally.plans.log_jobs import line_clicks
from clicktally.session import new_work_dir
from clicktally.sinks.redis import export_hash_commands
from clicktally.sinks.redis import publish_hashes as publish
from clicktally.sinks.tables import read_written, upsert_days, write_counter_table, write_quarantine
from clicktally.sources.snapshot import snapshot_counters as parse_snapshot
from clicktally.sources.tables import HASH_SNAPSHOT, read_table

# Days both the old store and the log files cover.
OVERLAP_FIRST = "2025-12-18"
OVERLAP_LAST = "2025-12-20"


def _snapshot(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return parse_snapshot(read_table(spark, folder, HASH_SNAPSHOT))


def _recount(spark: SparkSession, folder: str) -> DataFrame:
    return daily_counters(line_clicks(spark, folder))


def snapshot_counters(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Counter rows of the store dump; unparseable rows go to a quarantine written beside."""
    counters, quarantine = _snapshot(spark, folder)
    out = out or new_work_dir(spark, "snapshot")
    write_quarantine(quarantine, f"{out}/quarantine")
    return counters


def opening_totals_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The store's totals as an opening delta plus the log files' counts, written by day."""
    counters, quarantine = _snapshot(spark, folder)
    out = out or new_work_dir(spark, "opening-totals")
    write_quarantine(quarantine, f"{out}/quarantine")
    write_counter_table(merge_counters(counters, _recount(spark, folder)), f"{out}/counters")
    return read_written(spark, f"{out}/counters").select("dimension", "day", "member", "clicks")


def counter_reconciliation(spark: SparkSession, folder: str, first: dt.date | str = OVERLAP_FIRST,
                           last: dt.date | str = OVERLAP_LAST) -> DataFrame:
    """Stored totals against a recount from the log files for the days both cover."""
    counters, _ = _snapshot(spark, folder)
    return reconcile_counters(counters, _recount(spark, folder), first, last)


def recount_days_upsert(spark: SparkSession, folder: str, first: dt.date | str = OVERLAP_FIRST,
                        last: dt.date | str = OVERLAP_LAST, out: str | None = None) -> DataFrame:
    """The stored counter table with the days ``first..last`` replaced by a recount.

    The store dump is written as a day-partitioned counter table, and only the
    recounted days' partitions are then overwritten.
    """
    stored, _ = _snapshot(spark, folder)
    out = out or new_work_dir(spark, "recount")
    write_counter_table(stored, f"{out}/counters")
    upsert_days(spark, f"{out}/counters", _recount(spark, folder), first, last)
    return read_written(spark, f"{out}/counters").select("dimension", "day", "member", "clicks")


def publish_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Entries a publish of the merged totals would change in the old store."""
    counters, _ = _snapshot(spark, folder)
    merged = merge_counters(counters, _recount(spark, folder))
    return changed_entries(to_hash_entries(merged), read_table(spark, folder, HASH_SNAPSHOT))


def publish_hashes(spark: SparkSession, folder: str, connect=None) -> DataFrame:
    """Publish the log files' totals to the three hashes and return the entries written.

    The totals are counted once and stored; what is stored is published and returned.
    ``connect`` is the store (for example ``RedisStore(host, port)``); by
    default the commands go to protocol files below the checkpoint folder.
    """
    out = new_work_dir(spark, "published")
    log_hash_entries(spark, folder).write.parquet(f"{out}/entries")
    entries = read_written(spark, f"{out}/entries")
    if connect is not None:
        publish(entries, connect)
    else:
        export_hash_commands(entries, f"{out}/commands")
    return entries
