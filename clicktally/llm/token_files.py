"""Token ids of documents as compact binary files.

Ids are ranked by how often they occur in the whole table, and a rank takes as
many bytes as it needs: one for the 256 most frequent ids, up to four.  The byte
counts stand apart from the data, two bits each, four to a control byte, so a
document is decoded without branches: a table gives the four widths of each
control byte, their running sum the place of every value.

A token folder holds three Parquet tables: ``documents`` in ascending order of
id (a file is a range of ids, in order within), ``ranks`` with the token id of
each rank, and ``starts`` with the number of ids before each range.  Every
document ends with the end id; a null or empty text holds nothing else.  Equal
ids stay side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from clicktally.llm.arrays import binary_column, byte_class, column_bytes, pieces, slice_hashes
from clicktally.session import new_work_dir

END_ID = 2
_CACHED_CHUNKS = 1_500_000

# A byte-level tokenizer never joins white space to the letter or sign before it,
# so a text can be cut there and its chunks encoded one by one.  Bytes that may
# end a wider white-space character are left out: no cut follows them.
_SPACE = byte_class((0x09, 0x0D), (0x20, 0x20))
_CUT_AFTER = byte_class((0x21, 0x7E), (0x8B, 0x9E), (0xA1, 0xA7), (0xAA, 0xAE), (0xB0, 0xBF))

_WIDTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)], np.uint8)


def encode_ranks(ranks: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes and their bounds, data bytes and theirs, for sequences of ranks between ``bounds``."""
    sizes = np.diff(bounds)
    quads = np.concatenate([[0], np.cumsum(-(-sizes // 4))])
    code = np.zeros(4 * quads[-1], np.uint8)
    place = np.arange(len(ranks)) + np.repeat(4 * quads[:-1] - bounds[:-1], sizes)
    wider = [np.flatnonzero(ranks >= 1 << 8 * more) for more in (1, 2, 3)]
    width = np.ones(len(ranks), np.uint8)
    for wide in wider:
        width[wide] += 1
    code[place] = width - 1
    starts = np.concatenate([[0], np.cumsum(width, dtype=np.int64)])
    data = np.empty(starts[-1], np.uint8)
    data[starts[:-1]] = ranks.astype(np.uint8)
    for more, wide in enumerate(wider, 1):
        data[starts[wide] + more] = (ranks[wide] >> 8 * more).astype(np.uint8)
    return code[::4] | code[1::4] << 2 | code[2::4] << 4 | code[3::4] << 6, quads, data, starts[bounds]


def decode_ranks(control: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranks of sequences of the given sizes, one after another."""
    quads = -(-sizes // 4)
    first = 4 * (np.cumsum(quads) - quads)
    place = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    widths = _WIDTHS[control].reshape(-1)[place]
    starts = np.cumsum(widths, dtype=np.int64) - widths
    result = data[starts].astype(np.uint32)
    for more in (1, 2, 3):
        wide = np.flatnonzero(widths > more)
        result[wide] |= data[starts[wide] + more].astype(np.uint32) << np.uint32(8 * more)
    return result


class ChunkEncoder:
    """A tokenizer that remembers the ids of chunks it has seen, by their hashes."""

    def __init__(self, definition: str):
        self.definition = definition
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Built where it is used: an encoder is sent to the workers before its first text."""
        return Tokenizer.from_str(self.definition)

    @cached_property
    def id_type(self) -> str:
        return "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    @cached_property
    def id_bytes(self) -> np.ndarray:
        """How many bytes of text each id stands for: its name has a character for each."""
        size = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for name, number in self.tokenizer.get_vocab().items():
            size[number] = len(name)
        return size

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.numbers = np.empty(0, np.int64)
        self.ends = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _tokenize(self, chunks: list[bytes]) -> list[np.ndarray]:
        """The ids of chunks that may follow each other in one text, which saves calls."""
        joined = ["".join(part) for part in np.array_split(np.array([c.decode() for c in chunks], object), len(chunks) // 500 + 1)]
        ids = np.fromiter(chain.from_iterable(e.ids for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)), np.uint32)
        ends = np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum([len(c) for c in chunks]), "right")
        return np.split(ids, ends[:-1])

    def _learn(self, hashes: np.ndarray, chunks: list[bytes]) -> None:
        # The start of a text may lack white space and its end may be white space, which would
        # run into the next chunk's; such chunks are encoded alone.
        joins = _SPACE[[chunk[0] for chunk in chunks]] & _CUT_AFTER[[chunk[-1] for chunk in chunks]]
        spaced, alone = np.flatnonzero(joins).tolist(), np.flatnonzero(~joins).tolist()
        found: list[np.ndarray] = [np.empty(0, np.uint32)] * len(chunks)
        if spaced:
            for k, ids in zip(spaced, self._tokenize([chunks[k] for k in spaced])):
                found[k] = ids
        for k, one in zip(alone, self.tokenizer.encode_batch_fast([chunks[k].decode() for k in alone], add_special_tokens=False)):
            found[k] = np.array(one.ids, np.uint32)
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.numbers = np.insert(self.numbers, place, np.arange(len(chunks)) + len(self.ends) - 1)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found])])
        self.ids = np.concatenate([self.ids, *found])

    def _numbered(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        known = self.hashes[place] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        return place, known

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a piece's texts one after another, each with the end id, and where each text ends."""
        cut = _SPACE[data]
        cut[1:] &= _CUT_AFTER[data[:-1]]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes, first, chunk = np.unique(slice_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > _CACHED_CHUNKS:
            self._forget()
        new = np.flatnonzero(~self._numbered(hashes)[1])
        if len(new):
            self._learn(hashes[new], [data[starts[k]:ends[k]].tobytes() for k in first[new]])
        number = self.numbers[self._numbered(hashes)[0]][chunk] if len(chunk) else chunk
        size = self.ends[number + 1] - self.ends[number]
        total = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(self.ends[number] - total[:-1], size) + np.arange(total[-1])
        stops = total[np.searchsorted(starts, offsets[1:])]
        return np.insert(self.ids[source], stops, END_ID), stops + np.arange(1, len(stops) + 1)


def _encoded(docs: DataFrame, encoder: ChunkEncoder) -> DataFrame:
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("ids", T.BinaryType())])
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for rows, data, offsets in pieces(batches, "text"):
            ids, ends = encoder.encode(data, offsets)
            ids = ids.astype(encoder.id_type)
            packed = binary_column(ids.view(np.uint8), ids.itemsize * np.append(0, ends))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), packed], names=schema.names)

    return docs.mapInArrow(run, schema)


def _count_ids(width: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for _, data, _ in pieces(batches, "ids"):
            more = np.bincount(data.view(width))
            if len(more) > len(counts):
                more, counts = counts, more
            counts[:len(more)] += more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], names=["id", "count"])

    return run


def _pack(width: str, ranked: Broadcast, schema: T.StructType):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_of = np.zeros(int(ranked.value.max()) + 1, np.uint32)
        rank_of[ranked.value] = np.arange(len(ranked.value))
        for rows, data, offsets in pieces(batches, "ids"):
            ranks = rank_of[data.view(width)]
            ends = offsets // np.dtype(width).itemsize
            control, control_ends, data, data_ends = encode_ranks(ranks, ends)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(ends), pa.int64()),
                 binary_column(control, control_ends), binary_column(data, data_ends)], names=schema.names)

    return run


def _number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids before each document within its range."""
    before = 0
    for batch in batches:
        size = batch.column("n_tokens").to_numpy()
        ends = before + np.cumsum(size)
        before = int(ends[-1]) if len(ends) else before
        yield batch.append_column("before", pa.array(ends - size))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every text of ``docs`` with a byte-level tokenizer and write a new token folder.

    Texts are encoded once; only packed ids are sorted.  The ranks have at most
    one row for each id of the vocabulary.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = ChunkEncoder(file.read())
    columns = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    ids = _encoded(columns, ChunkEncoder(encoder.definition))
    encoded = new_work_dir(spark, "token-ids")
    ids.write.option("compression", "zstd").parquet(encoded)
    ids = spark.read.schema(ids.schema).parquet(encoded)

    counts = ids.select("ids").mapInArrow(_count_ids(encoder.id_type), "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    order = [row["id"] for row in counts.orderBy(F.desc("count"), "id").collect()]
    spark.createDataFrame(enumerate(order), "rank int, id int").write.parquet(f"{folder}/ranks")
    ranked = spark.sparkContext.broadcast(np.array(order or [END_ID], np.int64))

    packed = T.StructType([ids.schema["doc_id"], T.StructField("n_tokens", T.LongType()),
                           T.StructField("control", T.BinaryType()), T.StructField("data", T.BinaryType())])
    numbered = T.StructType([*packed, T.StructField("before", T.LongType())])
    (ids.mapInArrow(_pack(encoder.id_type, ranked, packed), packed)
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(_number, numbered)
     .withColumn("range", F.spark_partition_id())
     .write.parquet(f"{folder}/documents"))
    sizes = spark.read.parquet(f"{folder}/documents").groupBy("range").agg(F.sum("n_tokens").alias("n_tokens"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.select("range", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))
     .write.parquet(f"{folder}/starts"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and the packed columns."""
    documents = spark.read.parquet(f"{folder}/documents")
    starts = spark.read.parquet(f"{folder}/starts")
    return (documents.join(starts, "range")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "control", "data"))


def decoded(tokens: DataFrame, folder: str, column: T.StructField, use) -> DataFrame:
    """``doc_id``, ``start`` and ``n_tokens`` with one column more: ``use`` of each document's ids."""
    spark = tokens.sparkSession
    ranks = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()["id"]
    ids_by_rank = spark.sparkContext.broadcast(ranks.to_numpy(np.uint32))
    schema = T.StructType([*(tokens.schema[name] for name in ("doc_id", "start", "n_tokens")), column])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, _ in pieces(batches, "data"):
            sizes = rows.column("n_tokens").to_numpy()
            ranks = decode_ranks(column_bytes(rows.column("control"))[0], data, sizes)
            found = [use(ids) for ids in np.split(ids_by_rank.value[ranks], np.cumsum(sizes)[:-1])]
            kept = rows.select(["doc_id", "start", "n_tokens"])
            yield kept.append_column(column.name, pa.array(found, pa.int64() if column.dataType == T.LongType() else None))

    return tokens.mapInArrow(run, schema)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder with the CRC-32 of their ids as little-endian 32-bit integers."""
    return decoded(read_token_files(spark, folder), folder, T.StructField("ids_crc32", T.LongType()),
                   lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def token_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder with their ``ids``."""
    return decoded(read_token_files(spark, folder), folder, T.StructField("ids", T.ArrayType(T.LongType())),
                   lambda ids: ids.tolist())
