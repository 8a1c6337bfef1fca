"""The streaming entry points of the click-counting service.

* :func:`count_topic_stream` is the counting job over topic records (the
  category, referrer and area entry points are this job restricted to one
  dimension; the combined job counts all three from one subscription).
* :func:`count_log_stream` counts new log files as they complete.
* :func:`running_totals_stream` keeps per-day totals in the query's own state
  and emits the changed rows each trigger.
* :func:`watermarked_category_clicks` finalises daily category counts once a
  watermark passes, bounding state by dropping clicks later than allowed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.operators.metrics import DIMENSIONS, daily_counters
from clicktally.operators.parse import category_clicks, parse_click_log
from clicktally.session import settings
from clicktally.sources.files import NO_AGE_LIMIT, stream_log_lines
from clicktally.sources.kafka import DEFAULT_TOPICS, kafka_lines
from clicktally.streaming.counting import FOLD_EVERY, BatchHook, start_counting
from clicktally.streaming.store import CounterStore

RECORD_KEYS = ("topic", "partition", "offset")

# State in RocksDB instead of executor memory, saved as changes.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Column name and type of each dimension's member in the per-metric tables.
METRIC_COLUMNS = {"category": ("category_id", "int"), "referrer": ("referrer_host", "string"),
                  "area": ("area", "string")}


def count_topic_stream(records: DataFrame, store: CounterStore, checkpoint: str, *,
                       topics: Sequence[str] = DEFAULT_TOPICS,
                       dimensions: Sequence[str] = DIMENSIONS, per_topic: bool = False,
                       trigger: dict | None = None, after_write: BatchHook | None = None,
                       publish: Callable | None = None, query_name: str | None = None,
                       fold_every: int | None = FOLD_EVERY) -> StreamingQuery:
    """Count clicks from streaming topic ``records`` into ``store``.

    Records of other topics are ignored; a NULL or undecodable value is a
    malformed line (quarantined with its topic, partition and offset), never a
    failure.  With ``per_topic`` the counters keep ``topic`` as a leading key.
    """
    lines = kafka_lines(records, topics, keep=RECORD_KEYS)
    return start_counting(
        lines, store, checkpoint, value_col="line", keys=RECORD_KEYS,
        extra_keys=("topic",) if per_topic else (), dimensions=dimensions, trigger=trigger,
        after_write=after_write, publish=publish, query_name=query_name, fold_every=fold_every,
    )


def count_log_stream(spark: SparkSession, log_root: str, store: CounterStore, checkpoint: str, *,
                     files_per_trigger: int = 1, trigger: dict | None = None,
                     max_file_age: str = NO_AGE_LIMIT, after_write: BatchHook | None = None,
                     publish: Callable | None = None, fold_every: int | None = FOLD_EVERY) -> StreamingQuery:
    """Count each newly completed log file below ``log_root`` into ``store``."""
    lines = stream_log_lines(spark, log_root, files_per_trigger, max_file_age)
    return start_counting(lines, store, checkpoint, value_col="value", keys=("file", "line_no"),
                          trigger=trigger, after_write=after_write, publish=publish, fold_every=fold_every)


def metric_totals(store: CounterStore, dimension: str) -> DataFrame:
    """One metric of the store's totals, typed as the per-metric tables: ``(day, <member>, clicks)``."""
    totals = store.totals().where(F.col("dimension") == dimension)
    name, dtype = METRIC_COLUMNS[dimension]
    return totals.select("day", F.col("member").cast(dtype).alias(name), "clicks")


def running_totals_stream(spark: SparkSession, log_root: str, out: str, checkpoint: str, *,
                          files_per_trigger: int = 1, trigger: dict | None = None,
                          max_file_age: str = NO_AGE_LIMIT) -> StreamingQuery:
    """Per-day totals kept in the query's state, changed rows emitted each trigger.

    There is no watermark, so no key is ever dropped however late a click;
    the state holds one row per ``(dimension, day, member)``.  It is kept in RocksDB,
    on the executors' disks, so it may outgrow their memory, and each trigger
    saves only what changed.  Every trigger opens and saves each part of the state, so
    there are no more parts than cores; a checkpoint keeps their number.  Each trigger's
    changed rows overwrite ``out/batch_id=<n>``, so a replayed trigger leaves
    the same output; :func:`latest_emitted` reads the final totals.
    """
    lines = stream_log_lines(spark, log_root, files_per_trigger, max_file_age).drop("_file", "_block")
    clicks = category_clicks(parse_click_log(lines), keys=("file",))
    totals = daily_counters(clicks)

    def emit(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(emit)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "5 seconds"})))
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    with settings(spark, STATE_ON_DISK | {"spark.sql.shuffle.partitions": str(parts)}):
        return writer.start()


def latest_emitted(spark: SparkSession, out: str) -> DataFrame:
    """For each key, the last row a running-totals query emitted."""
    rows = spark.read.option("basePath", out).parquet(out)
    return rows.groupBy("dimension", "day", "member").agg(
        F.max_by("clicks", "batch_id").cast("bigint").alias("clicks")
    )


def watermarked_category_clicks(records: DataFrame, out: str, checkpoint: str, *,
                                lateness: str = "1 day", ahead: str = "1 hour", topics: Sequence[str] = DEFAULT_TOPICS,
                                trigger: dict | None = None) -> StreamingQuery:
    """Daily category counts written once the watermark passes the day's end.

    Clicks that arrive more than ``lateness`` behind the newest click seen are
    dropped, so the state holds only the days still open.  Rows are appended to a
    Parquet table at ``out`` with exactly-once file commits.

    A wrong clock must not close days early: the watermark follows a click's time only
    up to the time at which the broker took the record.  A click of a day that began
    more than ``ahead`` after that is left out, as its day can't have come yet.
    """
    lines = kafka_lines(records, topics, keep=("timestamp",))
    clicks = category_clicks(parse_click_log(lines, value_col="line"), keys=("timestamp",))
    day_start = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400)
    # Never before the day's start, so that every click stays in its own day.
    seen = F.greatest(F.least("event_time", "timestamp"), day_start)
    daily = (clicks.where(day_start <= F.col("timestamp") + F.expr(f"INTERVAL {ahead}"))
             .select("category_id", seen.alias("seen")).withWatermark("seen", lateness)
             .groupBy(F.window("seen", "1 day").alias("w"), "category_id")
             .agg(F.count(F.lit(1)).alias("clicks"))
             .select(F.date_from_unix_date(F.floor(F.unix_seconds("w.start") / 86400).cast("int")).alias("day"),
                     "category_id", "clicks"))
    writer = (daily.writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "5 seconds"})))
    return writer.start()
