"""Batch backfill over a directory of rotated log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktally.operators.metrics import daily_counters
from clicktally.operators.parse import category_clicks, parse_click_log
from clicktally.sinks.tables import write_counter_table, write_quarantine
from clicktally.sources.files import number_lines, scan_lines, with_row_ids


def log_file_backfill(spark: SparkSession, log_root: str, out: str) -> DataFrame:
    """Count every line of every file below ``log_root`` and write the results.

    Re-shipped copies are ordinary files whose lines count again.  Writes
    ``out/quarantine`` (malformed lines with file, line number and reason) and
    ``out/counters`` partitioned by day; a rerun replaces both as a whole, days that
    no longer occur included.  Lines are counted without their numbers; only the
    malformed ones are given one.  Returns the counter table as written.
    """
    lines = scan_lines(spark.read, log_root)
    write_counter_table(daily_counters(category_clicks(parse_click_log(lines), keys=())), f"{out}/counters", whole=True)
    lines = with_row_ids(lines)
    rejected = parse_click_log(lines).where("reject_reason IS NOT NULL")
    scanned = rejected.select("file", "_file", "_block", "_row", "value", "reject_reason")
    write_quarantine(number_lines(scanned, lines).select("file", "line_no", "value", "reject_reason"), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/counters").select("dimension", "day", "member", "clicks")
