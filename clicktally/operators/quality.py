"""Data-quality views: repeated lines and files, rejects per host, late data, member variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.text import text_digest
from clicktally.operators.metrics import daily_counters
from clicktally.operators.ordering import with_previous
from clicktally.operators.parse import PARSED_COLUMNS, parse_click_log

# Length of a log file's rotation period.
ROTATION_SECONDS = 6 * 3600
# Lines of a file compared in one task.
LINE_BUCKET = 1_000_000


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts written more than once: occurrences, distinct files, and whether they count as a click.

    Counting is a partial aggregation keyed by the text; the distinct file
    count is planned keyed by ``(value, file)``, so a line repeated a million
    times is spread over many tasks.  Only the repeated texts are parsed.
    """
    repeated = lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("file").alias("files"),
    ).where(F.col("occurrences") >= 2)
    parsed = parse_click_log(repeated)
    counted = F.col("reject_reason").isNull() & (F.col("category_id") != 0)
    return parsed.select("value", "occurrences", "files", counted.alias("counted"))


def duplicate_log_files(lines: DataFrame) -> DataFrame:
    """Files whose ``(line_no, value)`` pairs equal those of a file with a smaller path.

    Each file is summarised by its line count and two order-independent sums
    of 64-bit row hashes, added up before the shuffle.  Files sharing a summary
    are candidates, and each candidate is confirmed against the smallest path
    of its group by an exact comparison of the two files' lines.  No pair of
    files is ever enumerated, and only candidate files' lines are compared.
    """
    h1 = F.xxhash64("line_no", "value").cast("decimal(20,0)")
    h2 = F.xxhash64("value", "line_no", F.lit("second")).cast("decimal(20,0)")
    prints = lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))
    groups = prints.groupBy("lines", "_h1", "_h2").agg(
        F.min("file").alias("original"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    candidates = prints.join(groups, ["lines", "_h1", "_h2"]).where(F.col("file") != F.col("original"))
    candidates = candidates.select("file", "original", "lines")

    involved = candidates.select("file").unionByName(candidates.select(F.col("original").alias("file")))
    rows = lines.select("file", "line_no", "value").join(involved.distinct(), "file", "left_semi")
    cand_rows = rows.join(candidates.select("file", "original"), "file")
    orig_rows = rows.withColumnRenamed("file", "original")
    matched = cand_rows.join(orig_rows, ["original", "line_no", "value"]).groupBy("file").agg(
        F.count(F.lit(1)).alias("_matched")
    )
    confirmed = candidates.join(matched, "file").where(F.col("_matched") == F.col("lines"))
    return confirmed.select("file", "original", F.col("lines").cast("bigint"))


def marked_replays(lines: DataFrame) -> DataFrame:
    """The clicks of ``lines`` with ``replayed``: whether the line was shipped before.

    A line is a replay if its file is a copy of another one, or if it equals
    the line before it in its file.  Lines are compared by their digests, and
    only digests and the parsed columns are shuffled.
    """
    digest = text_digest(F.col("value")).alias("digest")
    parsed = parse_click_log(lines).select("file", "line_no", digest, "reject_reason", *(name for name, _ in PARSED_COLUMNS))
    rows = with_previous(parsed, ["file"], ["line_no"], ["digest"], F.floor(F.col("line_no") / F.lit(LINE_BUCKET)))
    again = F.coalesce(F.col("digest") == F.col("previous_digest"), F.lit(False)).alias("again")
    copies = duplicate_log_files(lines).select("file", F.lit(True).alias("copy"))
    clicks = rows.where("reject_reason IS NULL AND category_id <> 0").select("file", again, *(name for name, _ in PARSED_COLUMNS))
    return (clicks.join(copies, "file", "left")
            .select(*(name for name, _ in PARSED_COLUMNS), (F.col("again") | F.col("copy").isNotNull()).alias("replayed")))


def replay_free_counters(lines: DataFrame) -> DataFrame:
    """Daily counters as written (``counted``) and without lines that were shipped again (``clicks``)."""
    counts = daily_counters(marked_replays(lines), extra_keys=("replayed",))
    return counts.groupBy("dimension", "day", "member").agg(
        F.coalesce(F.sum(F.when(~F.col("replayed"), F.col("clicks"))), F.lit(0)).alias("clicks"),
        F.sum("clicks").alias("counted"),
    )


def reject_summary(parsed: DataFrame, log_files: DataFrame) -> DataFrame:
    """Rejected lines per edge host and reason, with their share of the host's lines.

    Lines are first counted per ``(file, reason)``, so only one row per file
    and reason meets the file manifest in the join.
    """
    per_file = parsed.groupBy("file", "reject_reason").agg(F.count(F.lit(1)).alias("_lines"))
    hosts = log_files.select(F.col("path").alias("file"), "host")
    per_host = per_file.join(hosts, "file").groupBy("host", "reject_reason").agg(
        F.sum("_lines").alias("lines")
    )
    totals = per_host.groupBy("host").agg(F.sum("lines").alias("_host_lines"))
    return per_host.where(F.col("reject_reason").isNotNull()).join(totals, "host").select(
        "host", "reject_reason", F.col("lines").cast("bigint"),
        (F.col("lines") / F.col("_host_lines")).cast("double").alias("share"),
    )


def late_clicks(clicks: DataFrame, log_files: DataFrame, grace_seconds: int = 3600) -> DataFrame:
    """Per day: clicks, clicks written in a file opened more than ``grace`` after them, and the largest delay.

    Each click meets its file's row of the manifest before anything is
    shuffled, as long as the manifest is small enough for Spark to broadcast.
    """
    opened = log_files.select(F.col("path").alias("file"), "opened_at")
    joined = clicks.select("file", "day", "event_time").join(opened, "file", "left")
    delay = F.floor((F.unix_micros("opened_at") - F.unix_micros("event_time")) / F.lit(1_000_000))
    late = F.unix_micros("event_time") < F.unix_micros("opened_at") - F.lit(grace_seconds * 1_000_000)
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(late, 1)).alias("late_clicks"),
        F.max(F.when(late, delay)).cast("bigint").alias("max_delay_seconds"),
    )


def late_file_arrivals(log_files: DataFrame, grace_seconds: int = 3600) -> DataFrame:
    """Files that became available more than ``grace`` after their rotation period ended."""
    period_end_us = F.unix_micros("opened_at") + F.lit(ROTATION_SECONDS * 1_000_000)
    delay_us = F.unix_micros("modified_at") - period_end_us
    return log_files.where(delay_us > F.lit(grace_seconds * 1_000_000)).select(
        "path", "host", "opened_at", "modified_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def canonical_members(members: pd.Series) -> pd.Series:
    """Trimmed of surrounding white space, in Unicode NFC, lower-cased by Unicode rules."""
    return members.map(
        lambda m: None if m is None else unicodedata.normalize("NFC", m.strip()).lower()
    )


def member_variants(counters: DataFrame) -> DataFrame:
    """Members of a dimension that differ only in case, surrounding spaces or Unicode form.

    Totals are summed per member first, so the vectorised normalisation runs
    once per distinct member.
    """
    totals = counters.groupBy("dimension", "member").agg(F.sum("clicks").cast("bigint").alias("clicks"))
    canonical = F.pandas_udf(canonical_members, "string")
    canon = totals.withColumn("canonical", canonical(F.col("member")))
    shared = canon.groupBy("dimension", "canonical").agg(F.count(F.lit(1)).alias("_variants")).where(
        F.col("_variants") > 1
    )
    return canon.join(shared, ["dimension", "canonical"]).select("dimension", "canonical", "member", "clicks")


def canonical_counters(counters: DataFrame) -> DataFrame:
    """Counters with each member folded to its canonical form, so variants of one area or host count together.

    The canonical form (trimmed, NFC, lower-cased) is computed once per
    distinct member and joined back; the join is keyed by member, and the
    result is summed per ``(dimension, day, canonical member)``.
    """
    members = counters.select("dimension", "member").distinct()
    canonical = F.pandas_udf(canonical_members, "string")
    mapping = members.withColumn("canonical", canonical(F.col("member")))
    folded = counters.join(mapping, ["dimension", "member"])
    return folded.groupBy("dimension", "day", F.col("canonical").alias("member")).agg(
        F.sum("clicks").cast("bigint").alias("clicks")
    )
