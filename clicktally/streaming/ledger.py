"""A ledger of daily counters that never change once they are reported.

Every click is booked on one date: the date on which the broker took its record, or the
click's own day plus a grace period if that is later.  A booking of day plus grace is the
day's regular count; a later one is a dated correction.  Counts by booking date are kept in
a :class:`CounterStore` until their date is over, and are then added to the ledger, a
Parquet table with a partition for each booking date.

A click dated in the future waits in the store for its date and holds up no other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from clicktally.operators.metrics import daily_counters
from clicktally.operators.parse import category_clicks, parse_click_log
from clicktally.sources.kafka import DEFAULT_TOPICS, kafka_lines
from clicktally.streaming.counting import FOLD_EVERY, BatchHook
from clicktally.streaming.store import CounterStore, stream_id

BOOKING_KEYS = ("booked_on", "dimension", "day", "member")
_POSITIONS = "topic STRING, partition INT, broker_date DATE, batch_id BIGINT"

Positions = dict[tuple[str, int], dt.date]


def _rows(store: CounterStore, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing was written yet."""
    try:
        return store.spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return store.spark.createDataFrame([], schema)


def _positions(store: CounterStore, before: int | None = None) -> Positions:
    """The broker date that each topic partition had reached, at the end or before a batch."""
    found = [r for r in _rows(store, f"{store.path}/positions", _POSITIONS).collect() if before is None or r.batch_id < before]
    last = max((r.batch_id for r in found), default=None)
    return {(r.topic, r.partition): r.broker_date for r in found if r.batch_id == last}


def with_broker_date(records: DataFrame, reached: Positions) -> tuple[DataFrame, Positions]:
    """Add ``broker_date``: the latest date up to each record's offset in its topic partition.

    Only the first offset of each date matters.  There is one for each partition and
    date of the batch, few enough to be broadcast.
    """
    date = F.to_date("timestamp")
    first = records.groupBy("topic", "partition", date.alias("date")).agg(F.min("offset").alias("from")).collect()
    starts: dict[tuple[str, int], list] = {at: [(-(1 << 63), day)] for at, day in reached.items()}
    for r in first:
        starts.setdefault((r.topic, r.partition), []).append((r["from"], r.date))
    table = records.sparkSession.createDataFrame(
        [(*at, dates) for at, dates in starts.items()], "topic STRING, partition INT, dates ARRAY<STRUCT<from: BIGINT, date: DATE>>")
    passed = F.filter("dates", lambda start: start["from"] <= F.col("offset"))
    dated = records.join(F.broadcast(table), ["topic", "partition"]).withColumn("broker_date", F.array_max(passed["date"])).drop("dates")
    return dated, {at: max(day for _, day in dates) for at, dates in starts.items()}


def start_booking(records: DataFrame, store: CounterStore, checkpoint: str, *, grace: int = 1,
                  topics: Sequence[str] = DEFAULT_TOPICS, trigger: dict | None = None, after_write: BatchHook | None = None,
                  fold_every: int | None = FOLD_EVERY) -> StreamingQuery:
    """Book the clicks of streaming ``records`` in ``store``, whose keys are :data:`BOOKING_KEYS`."""
    stream = stream_id(checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again starts from the positions before it, as it did the first time.
        dated, reached = with_broker_date(batch.where(F.col("topic").isin(list(topics))), _positions(store, batch_id))
        keys = ("topic", "partition", "offset")
        parsed = parse_click_log(kafka_lines(dated, keep=(*keys, "broker_date")), value_col="line")
        store.write_quarantine(stream, batch_id, parsed.where("reject_reason IS NOT NULL").select(*keys, "line", "reject_reason"))
        booked_on = F.greatest("broker_date", F.date_add("day", grace))
        clicks = category_clicks(parsed, keys=("broker_date",)).withColumn("booked_on", booked_on)
        store.write_deltas(stream, batch_id, daily_counters(clicks, ("booked_on",)))
        if reached:
            (store.spark.createDataFrame([(*at, day, batch_id) for at, day in reached.items()], _POSITIONS).coalesce(1)
             .write.mode("overwrite").parquet(f"{store.path}/positions/turn={batch_id % 2}"))
        if after_write is not None:
            after_write(batch_id)
        if fold_every and store.due(stream, batch_id, fold_every):
            store.fold(stream, batch_id)

    return (records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def read_ledger(store: CounterStore, path: str) -> DataFrame:
    """All bookings of the ledger."""
    rows = _rows(store, path, "dimension STRING, day DATE, member STRING, clicks BIGINT, booked_on DATE")
    return rows.select(*BOOKING_KEYS, "clicks")


def close_dates(store: CounterStore, path: str) -> DataFrame:
    """Add the bookings of all dates that are over to the ledger at ``path`` and return the ledger.

    To be called when everything that the topics held has been read, as after a run
    with ``availableNow``: the latest broker date of any partition is then the one still
    open.  Dates that the ledger already has are never written again, and a call that
    failed on the way adds the missing ones when it is repeated.  The list of dates
    compared is bounded by the calendar.
    """
    open_date = max(_positions(store).values(), default=None)
    if open_date is not None:
        closed = [r.booked_on for r in read_ledger(store, path).select("booked_on").distinct().collect()]
        due = store.totals().where((F.col("booked_on") < open_date) & ~F.col("booked_on").isin(closed))
        (due.repartition("booked_on").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("booked_on").parquet(path))
    return read_ledger(store, path)
