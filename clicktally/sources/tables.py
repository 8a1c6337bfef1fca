"""Reading the service's tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the click-counting service reads.
ACCESS_LOG = "access_log"
LOG_FILES = "log_files"
LOG_MESSAGES = "log_messages"
OFFSET_COMMITS = "offset_commits"
HASH_SNAPSHOT = "hash_snapshot"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
