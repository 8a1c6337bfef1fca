"""Reading log directories: line numbers across file splits and paths relative to the log root."""

import os
import tempfile

from clicktally.sources.files import read_log_lines


def test_line_numbers_across_many_splits(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    want = {}
    for name, n in [("logs/h1/access.log.20251218-00", 4000), ("logs/h2/access.log.20251218-00.1", 3),
                    ("logs/h2/access.log.20251218-06", 0)]:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            for i in range(n):
                # Made-up lines of varying length, some empty.
                line = "" if i % 97 == 0 else f"line {i} " + "x" * (i % 61)
                fh.write(line + "\n")
                want[(name, i + 1)] = line
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_log_lines(spark, root)
        got = {(r.file, r.line_no): r.value for r in lines.collect()}
        splits = spark.read.option("recursiveFileLookup", "true").text(root).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert splits > 10
    assert got == want
