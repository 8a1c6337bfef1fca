"""Topic records: the Kafka source, archived records, and decoding them into log lines.

Whatever the source, records have the broker's schema: ``topic, partition,
offset, key, value, timestamp, timestampType``.  Only the value is a log
line; key and broker metadata are kept where a job needs them.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.text import decode_utf8

RECORD_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, "
    "timestamp TIMESTAMP, timestampType INT"
)

# Topics the web and app edge servers publish their access-log lines to.
DEFAULT_TOPICS = ("web-clicks", "app-clicks")


def read_kafka_records(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                       starting_offsets: str = "earliest", streaming: bool = True,
                       options: dict[str, str] | None = None) -> DataFrame:
    """Records of ``topics`` from Kafka, as a stream (default) or a batch.

    ``starting_offsets`` is ``earliest``, ``latest`` or a per-partition JSON
    map such as the one :func:`starting_offsets_json` builds.  No consumer
    group is set: progress lives in the stream's checkpoint, so several
    counting jobs never compete for one group's partitions.
    Extra ``options`` (``maxOffsetsPerTrigger``, ``minPartitions``, security
    settings) are passed through.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_kafka_lines(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                     starting: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """A stream of decoded log lines from Kafka (see :func:`kafka_lines`).

    A new query starts at the end of the topics, like a consumer without a
    committed position; afterwards its checkpoint decides where it resumes.
    """
    records = read_kafka_records(spark, bootstrap_servers, topics, starting_offsets=starting,
                                 streaming=True, options=options)
    return kafka_lines(records)


def read_record_archive(spark: SparkSession, path: str, streaming: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Records archived as Parquet files in the broker's schema.

    As a stream each new file is read once, ``max_files_per_trigger`` files
    per micro-batch, so an archive can be replayed through the same counting
    job that reads the live topic.
    """
    if not streaming:
        return spark.read.schema(RECORD_SCHEMA).parquet(path)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_lines(records: DataFrame, topics: Iterable[str] | None = None,
                keep: Sequence[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Decode record values into log lines.

    ``line`` is the value decoded as UTF-8 with each maximal ill-formed byte
    subsequence replaced by one U+FFFD; a NULL value gives a NULL line.  Only
    records of ``topics`` are kept when given.  Nothing is de-duplicated.
    """
    if topics is not None:
        records = records.where(F.col("topic").isin(list(topics)))
    return records.select(*keep, decode_utf8(F.col("value")).alias("line"))


def starting_offsets_json(offsets: Iterable[tuple[str, int, int]]) -> str:
    """The Kafka ``startingOffsets`` option for ``(topic, partition, offset)`` starts.

    ``-1`` means the partition's end and ``-2`` its beginning.  The list has
    one entry per topic partition, so it is small enough to build on the
    Spark driver.
    """
    spec: dict[str, dict[str, int]] = {}
    for topic, partition, offset in offsets:
        spec.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(spec, sort_keys=True)
