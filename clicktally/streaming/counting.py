"""Streaming click counting into a replay-safe counter store.

One streaming query reads log lines (from a topic or a log directory),
parses them, sets malformed lines aside and adds each micro-batch's counts to
a :class:`CounterStore`.  Spark keeps no state for the totals, so lateness is
unbounded: a click is credited to the day written in its line however late it
arrives, and the state never grows with the number of days or members.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.operators.counters import COUNTER_KEYS, to_hash_entries
from clicktally.operators.metrics import DIMENSIONS, daily_counters
from clicktally.operators.parse import category_clicks, parse_click_log
from clicktally.sinks.redis import publish_hashes
from clicktally.sources.files import number_picked_lines
from clicktally.streaming.store import CounterStore, stream_id
from clicktally.streaming.takeover import refuse_unknown_totals

BatchHook = Callable[[int], None]

# Batches between two folds: five minutes at a batch every five seconds.
FOLD_EVERY = 60


def publish_touched(store: CounterStore, stream: str, batch_id: int, connect: Callable) -> None:
    """Publish the absolute totals of the keys one batch changed.

    Only the days the batch touched are totalled; their list is bounded by
    the calendar, so it is brought to the Spark driver to prune the totals.
    """
    delta = store.batch(stream, batch_id)
    days = [] if delta is None else [r.day for r in delta.select("day").distinct().collect()]
    if not days:
        return
    totals = store.totals(days).join(delta, list(COUNTER_KEYS), "left_semi")
    publish_hashes(to_hash_entries(totals), connect)


def count_batch(parsed: DataFrame, batch_id: int, store: CounterStore, stream: str, *,
                value_col: str, keys: Sequence[str], extra_keys: Sequence[str],
                dimensions: Sequence[str], after_write: BatchHook | None = None,
                publish: Callable | None = None, fold_every: int | None = FOLD_EVERY) -> None:
    """Write the quarantine and the count deltas of one micro-batch of parsed lines.

    The batch is read once for each: that is cheaper than keeping all parsed lines.
    Both are written at the same time, as a small batch leaves most cores idle.
    Lines of log files get their numbers only when they are set aside.
    """
    def set_aside() -> None:
        malformed = F.col("reject_reason").isNotNull()
        if "_file" in parsed.columns:
            rejected = number_picked_lines(parsed, malformed, ["file", value_col, "reject_reason"])
        else:
            rejected = parsed.where(malformed)
        store.write_quarantine(stream, batch_id, rejected.select(*keys, value_col, "reject_reason"))

    with ThreadPoolExecutor(1) as pool:
        quarantine = pool.submit(inheritable_thread_target(parsed.sparkSession)(set_aside))
        deltas = daily_counters(category_clicks(parsed, keys=tuple(extra_keys)), extra_keys)
        deltas = deltas.where(F.col("dimension").isin(list(dimensions)))
        store.write_deltas(stream, batch_id, deltas)
        quarantine.result()
    if after_write is not None:
        after_write(batch_id)
    if publish is not None:
        publish_touched(store, stream, batch_id, publish)
    if fold_every and store.due(stream, batch_id, fold_every):
        # Folding the batch being processed is safe: a replay finds it in the totals.
        store.fold(stream, batch_id)


def start_counting(lines: DataFrame, store: CounterStore, checkpoint: str, *, value_col: str = "value",
                   keys: Sequence[str] = (), extra_keys: Sequence[str] = (),
                   dimensions: Sequence[str] = DIMENSIONS, trigger: dict | None = None,
                   query_name: str | None = None, after_write: BatchHook | None = None,
                   publish: Callable | None = None, fold_every: int | None = FOLD_EVERY) -> StreamingQuery:
    """Start the counting query over the streaming ``lines``.

    ``keys`` are line columns kept in the quarantine (for example ``file`` or
    ``topic, partition, offset``); ``extra_keys`` are leading counter keys
    (``topic`` to count per topic) and must match the store's keys.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: a
    micro-batch every 5 seconds).  ``after_write`` runs once a batch's deltas
    are written and before Spark commits the batch.  ``publish`` (a store
    connection factory) publishes the changed totals after each batch; hashes whose
    totals this store doesn't know are refused (see ``takeover``).
    Every ``fold_every`` batches their counts are added to the stream's totals and
    removed, so the store stays as large as its counters; None keeps them all.
    """
    stream = stream_id(checkpoint)
    if publish is not None:
        refuse_unknown_totals(store, publish, dimensions)

    def process(batch: DataFrame, batch_id: int) -> None:
        count_batch(batch, batch_id, store, stream, value_col=value_col, keys=keys,
                    extra_keys=extra_keys, dimensions=dimensions, after_write=after_write,
                    publish=publish, fold_every=fold_every)

    # Parsed as part of the stream, so that the plan is built once and not for every batch.
    parsed = parse_click_log(lines, value_col=value_col)
    writer = parsed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
