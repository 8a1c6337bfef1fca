"""Reading rotated access-log files as lines, in batch or as a stream.

Edge servers rotate ``logs/<host>/access.log.<yyyyMMdd-HH>`` every six hours;
a file is complete once it appears in the directory (writers move finished
files in).  Spark's file source lists the directory, so:

* a backfill reads every file, with each line's file and 1-based line number;
* a stream reads each new file once, oldest first, and ignores lines appended
  to a file it has already read.

Paths are reported relative to the log root, as the file manifest names them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Longer than any log is kept.
NO_AGE_LIMIT = "36500d"


def _root_prefix(root: str) -> str:
    root = root.rstrip("/")
    if "://" in root or root.startswith("file:"):
        return root + "/"
    return os.path.abspath(root) + "/"


def relative_path(file_path: Column, root: str) -> Column:
    """``file_path`` (as Spark reports it) relative to ``root``."""
    prefix = _root_prefix(root)
    local = prefix.startswith("/")
    path = F.regexp_replace(file_path, r"^file:(//)?", "") if local else file_path
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def _text_reader(reader, root: str):
    return (reader.option("recursiveFileLookup", "true")
            .option("lineSep", "\n")
            .format("text"))


def scan_lines(reader, root: str) -> DataFrame:
    """Lines as they are scanned: ``file, value``, when the file ``arrived``, and where it was read in ``_file, _block``."""
    raw = _text_reader(reader, root).load(root)
    return raw.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("arrived"),
        "value",
    )


def with_row_ids(lines: DataFrame) -> DataFrame:
    """Add ``_row``, which rises along the lines of each file split.

    ``lines`` must come from the scan without any shuffle in between, so that the
    lines of a split are contiguous and in file order within one task.
    """
    return lines.withColumn("_row", F.monotonically_increasing_id())


def number_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to ``rows``, some of the scanned ``lines``, and drop the scan columns.

    A line's number is its place in its split plus the number of lines in the file's
    earlier splits.  Both come from a small table with one row per split, which is
    counted without parsing; only ``rows`` are joined.  Every task stays bounded by
    its split size.
    """
    splits = lines.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    line_no = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    return (rows.join(splits, ["_file", "_block"]).withColumn("line_no", line_no)
            .drop("_file", "_block", "_row", "_first", "_lines", "_before"))


def number_picked_lines(lines: DataFrame, picked: Column, columns: Sequence[str]) -> DataFrame:
    """The ``columns`` of those scanned ``lines`` that are ``picked``, with their ``line_no``, in one pass.

    The other lines of a file split are counted into one row before they are shuffled.
    This takes fewer steps than :func:`number_lines`, which matters for small
    micro-batches.  The picked lines of one file meet in one task, which spills them if
    they are many; a large backfill is better off with :func:`number_lines`.
    """
    rows = with_row_ids(lines).select("_file", "_block", "_row", F.when(picked, F.col("_row")).alias("_at"),
                                      *[F.when(picked, F.col(c)).alias(c) for c in columns])
    counted = rows.groupBy("_file", "_block", "_at", *columns).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    blocks = Window.partitionBy("_file").orderBy("_block")
    first = F.min("_first").over(blocks.rangeBetween(Window.currentRow, Window.currentRow))
    earlier = F.coalesce(F.sum("_lines").over(blocks.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = counted.select("_at", *columns, (earlier + F.col("_at") - first + 1).cast("bigint").alias("line_no"))
    return numbered.where(F.col("_at").isNotNull()).drop("_at")


def read_log_lines(spark: SparkSession, root: str, streaming: bool = False,
                   files_per_trigger: int = 1) -> DataFrame:
    """Every line of every file below ``root``: ``file, line_no, value``.

    With ``streaming`` the lines of each newly completed file arrive as a
    stream instead (see :func:`stream_log_lines`).
    """
    if streaming:
        return stream_log_lines(spark, root, files_per_trigger)
    lines = with_row_ids(scan_lines(spark.read, root))
    return number_lines(lines, lines).select("file", "line_no", "value")


def stream_log_lines(spark: SparkSession, root: str, files_per_trigger: int = 1,
                     max_file_age: str = NO_AGE_LIMIT) -> DataFrame:
    """New files below ``root`` as a stream of lines, oldest files first.

    Columns are those of :func:`scan_lines`; a micro-batch handler can give
    lines their numbers with :func:`number_lines` or :func:`number_picked_lines`.  However late a file comes, it is read: by default no file is
    too old.  The source then remembers every file it has read, a few hundred
    bytes each in the driver and the checkpoint; where that is too much, set
    ``max_file_age`` to more than the longest delay.  Files that are older than
    the newest one read by more than that are skipped.
    """
    reader = (spark.readStream
              .option("maxFilesPerTrigger", str(files_per_trigger))
              .option("latestFirst", "false")
              .option("maxFileAge", max_file_age))
    return scan_lines(reader, root)
