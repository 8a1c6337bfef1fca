"""Reading the counter hashes that a store holds now."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clicktally.operators.counters import HASH_NAMES

ENTRY_SCHEMA = "hash STRING, field STRING, value STRING"


def read_hashes(spark: SparkSession, connect: Callable, hashes: Sequence[str] = tuple(HASH_NAMES.values())) -> DataFrame:
    """``(hash, field, value)`` of every field, the values as stored text.

    Each hash is scanned by one task, in portions; the store itself keeps a hash in
    one server's memory.  ``connect`` is a picklable factory such as ``RedisStore``.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("hash").to_pylist():
                connection = connect()
                try:
                    for some in batched(connection.fields(name), 10_000):
                        fields, values = ([text.decode("utf-8", "replace") for text in column] for column in zip(*some))
                        yield pa.RecordBatch.from_arrays([pa.array([name] * len(some)), pa.array(fields), pa.array(values)],
                                                         names=["hash", "field", "value"])
                finally:
                    connection.close()

    names = spark.createDataFrame([(name,) for name in hashes], "hash STRING").repartition(len(hashes), "hash")
    return names.mapInArrow(scan, ENTRY_SCHEMA).dropDuplicates(["hash", "field"])
