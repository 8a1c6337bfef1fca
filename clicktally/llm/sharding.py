"""Deal documents to shards of equal size through a fixed number of virtual slots.

A document's slot is a hash of its id and never changes.  A small table says which
shard holds each slot.  To rebalance, the bytes of each slot are added up and slots
move from the fullest shard to the emptiest until no move brings them closer; the
edited table is stored as a new version, and earlier versions stay readable.  Adding
a shard is the same edit with one more, empty, shard, so that most slots stay where
they are.

Within its shard a document has a place, counted from 0 without gaps: slots follow each
other, and documents follow by id within a slot.

A null text counts as empty.  Documents with a null id are dealt by their text.
Repeated rows share a slot.  A single very long text is never cut: shards can differ by
the smallest slot that the fullest one holds.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clicktally.session import new_work_dir

SLOTS = 4096


class SlotMap:
    """Versions of the slot-to-shard table, one folder each below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def save(self, version: int, shards: np.ndarray) -> None:
        rows = [(slot, int(shard)) for slot, shard in enumerate(shards)]
        (self.spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1)
         .write.parquet(f"{self.path}/version={version}"))

    def versions(self) -> list[int]:
        try:
            stored = self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(row["version"] for row in stored.select("version").distinct().collect())

    def table(self, version: int) -> DataFrame:
        return self.spark.read.schema("virtual_slot int, shard int").parquet(f"{self.path}/version={version}")

    def shards(self, version: int) -> np.ndarray:
        """The shard of each slot."""
        return np.array([row["shard"] for row in self.table(version).orderBy("virtual_slot").collect()], np.int64)


def even_map(shards: int, slots: int = SLOTS) -> np.ndarray:
    """A first map that gives every shard as many slots."""
    return np.arange(slots) % shards


def edit_map(owners: np.ndarray, loads: np.ndarray, shards: int) -> np.ndarray:
    """Move slots between ``shards`` shards until no single move would bring the fullest and the emptiest closer."""
    owners = owners.copy()
    total = np.bincount(owners, loads, shards)
    while True:
        full, empty = int(total.argmax()), int(total.argmin())
        gap = total[full] - total[empty]
        movable = np.flatnonzero((owners == full) & (loads > 0) & (loads < gap))
        if not len(movable):
            return owners
        slot = movable[np.abs(loads[movable] - gap / 2).argmin()]
        owners[slot] = empty
        total[full] -= loads[slot]
        total[empty] += loads[slot]


def document_slots(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (bytes and one for the end), ``text_crc32`` and ``virtual_slot`` of every row, stored."""
    text = F.coalesce(docs[text_column].cast("string"), F.lit("")).cast("binary")
    key = F.xxhash64(docs[id_column], F.when(docs[id_column].isNull(), text))
    found = docs.select(docs[id_column].alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.pmod(key, F.lit(slots)).cast("int").alias("virtual_slot"))
    path = new_work_dir(docs.sparkSession, "shard-records")
    found.write.parquet(path)
    return docs.sparkSession.read.schema(found.schema).parquet(path)


def slot_loads(records: DataFrame, slots: int = SLOTS) -> np.ndarray:
    """The bytes in each slot."""
    loads = np.zeros(slots, np.int64)
    for row in records.groupBy("virtual_slot").agg(F.sum("size").alias("size")).collect():
        loads[row["virtual_slot"]] = row["size"]
    return loads


def placed(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``place`` to the records.

    The number of records per slot gives each slot's first place in its shard, so only
    the records of one slot are ever sorted together.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = slot_map.join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("virtual_slot").orderBy(F.asc_nulls_last("doc_id"), "text_crc32", "size")
    # One row per slot: a table of fixed size.
    return (records.withColumn("at", F.row_number().over(within) - 1).join(F.broadcast(firsts), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("at")).alias("place")))


def balanced_shards(docs: DataFrame, shards: int, slot_map: SlotMap, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Deal all documents to ``shards`` shards of near equal bytes.

    The newest version of the map is edited, or an even one if there is none yet.
    """
    records = document_slots(docs, id_column, text_column)
    versions = slot_map.versions()
    if not versions:
        slot_map.save(0, even_map(shards))
        versions = [0]
    owners = slot_map.shards(versions[-1])
    edited = edit_map(owners, slot_loads(records), shards)
    if (edited != owners).any():
        versions.append(versions[-1] + 1)
        slot_map.save(versions[-1], edited)
    return placed(records, slot_map.table(versions[-1]))
