"""Start a counting job over the message topics and keep it running.

    python -m clicktally.streaming category --brokers broker1:9092,broker2:9092 \\
        --store hdfs:///clickstats/store --checkpoint hdfs:///clickstats/checkpoints/category \\
        --hashes redis.internal:6379

``category``, ``referrer`` and ``area`` count one metric each, ``all`` counts the three
together.  Jobs can run side by side on one store, each with a checkpoint of its own.
SIGTERM or Ctrl-C stops a job between two micro-batches; started again with the same
checkpoint, it goes on where it stopped.

The first start on hashes that already hold totals needs ``--take-over``; with
``--commits`` and ``--group`` it begins where that consumer group stopped.
"""

from __future__ import annotations

import argparse
import signal
import sys
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.operators.metrics import DIMENSIONS
from clicktally.operators.topics import records_from_offsets
from clicktally.session import build_session
from clicktally.sinks.redis import CommandFileStore, RedisStore
from clicktally.sources.kafka import DEFAULT_TOPICS, read_kafka_records, read_record_archive, starting_offsets_json
from clicktally.streaming.counting import FOLD_EVERY
from clicktally.streaming.jobs import count_topic_stream
from clicktally.streaming.store import CounterStore
from clicktally.streaming.takeover import first_offsets, take_over_totals


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clicktally.streaming", description="Count clicks from the message topics.")
    parser.add_argument("metric", choices=[*DIMENSIONS, "all"])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers, comma-separated")
    source.add_argument("--archive", help="folder of archived records (Parquet) to count instead")
    parser.add_argument("--topics", default=",".join(DEFAULT_TOPICS), help="topics to count, comma-separated")
    parser.add_argument("--store", required=True, help="folder of the counter store")
    parser.add_argument("--checkpoint", required=True, help="folder of this job's progress")
    parser.add_argument("--hashes", help="where to publish totals: host:port of Redis, or a folder for protocol files")
    parser.add_argument("--take-over", action="store_true", help="go on from the totals that the hashes hold at the first start")
    parser.add_argument("--commits", help="Parquet table of consumer-group commits")
    parser.add_argument("--group", default="clickstats", help="the group whose commits give the first start")
    parser.add_argument("--partitions", type=int, default=1, help="partitions of each topic, for a start from commits")
    parser.add_argument("--seconds", type=int, default=5, help="time between micro-batches")
    parser.add_argument("--fold-every", type=int, default=FOLD_EVERY, help="micro-batches between two folds of the store")
    parser.add_argument("--files-per-batch", type=int, help="archived files per micro-batch")
    parser.add_argument("--until-read", action="store_true", help="stop once everything present is counted")
    return parser


def hash_store(address: str) -> RedisStore | CommandFileStore:
    host, _, port = address.rpartition(":")
    return RedisStore(host, int(port)) if host and port.isdigit() else CommandFileStore(address)


def records_of(spark: SparkSession, args: argparse.Namespace, store: CounterStore) -> DataFrame:
    """The records to count.  A group's commits decide only where the first start begins."""
    topics = args.topics.split(",")
    starts = first_offsets(store, args.checkpoint, spark.read.parquet(args.commits), args.group) if args.commits else None
    if args.archive:
        records = read_record_archive(spark, args.archive, streaming=True, max_files_per_trigger=args.files_per_batch)
        return records if starts is None else records_from_offsets(records, starts)
    if starts is None:
        return read_kafka_records(spark, args.brokers, topics)
    # One start for each topic partition; those without a commit are read from their end.
    offsets = {(topic, number): -1 for topic in topics for number in range(args.partitions)}
    offsets |= {(row.topic, row.partition): row.start_offset for row in starts.where(F.col("topic").isin(topics)).collect()}
    return read_kafka_records(spark, args.brokers, topics, starting_offsets_json((*at, start) for at, start in offsets.items()))


def run_until_stopped(query: StreamingQuery, stop: threading.Event) -> None:
    """Wait for the query's end; once ``stop`` is set, end it as soon as no micro-batch is running."""
    while not query.awaitTermination(0.2 if stop.is_set() else 1):
        if stop.is_set() and not query.status["isTriggerActive"]:
            query.stop()


def main(argv: list[str] | None = None, stop: threading.Event | None = None) -> int:
    """Run one job; ``stop`` ends it from another thread."""
    parser = arguments()
    args = parser.parse_args(argv)
    if args.take_over and not args.hashes:
        parser.error("--take-over needs --hashes")
    if stop is None:
        stop = threading.Event()
        for sign in (signal.SIGTERM, signal.SIGINT):
            signal.signal(sign, lambda *_: stop.set())
    spark = build_session(f"clicktally-{args.metric}")
    store = CounterStore(spark, args.store)
    publish = hash_store(args.hashes) if args.hashes else None
    dimensions = DIMENSIONS if args.metric == "all" else [args.metric]
    if args.take_over:
        take_over_totals(store, publish, dimensions)
    query = count_topic_stream(
        records_of(spark, args, store), store, args.checkpoint, topics=args.topics.split(","),
        dimensions=dimensions, publish=publish, query_name=f"count-{args.metric}",
        trigger={"availableNow": True} if args.until_read else {"processingTime": f"{args.seconds} seconds"},
        fold_every=args.fold_every)
    run_until_stopped(query, stop)
    return 0


if __name__ == "__main__":
    sys.exit(main())
