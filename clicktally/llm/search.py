"""Rank documents for queries by their shared terms.

A term's weight falls with the number of documents that hold it.  Its impact in a
document grows with its occurrences there and falls with the document's length.  A
document's score for a query sums weight times impact over the query's terms.

Documents are indexed in parts.  A part has a posting list for each query term, with a
sparse table that gives the largest impact in any range of the list at once.  A query
starts with one interval that holds all documents of the part.  The sum of its terms'
largest weighted impacts bounds every score in an interval; the most promising
intervals are taken first and split at the document with the largest single
contribution, short ones are scored in full, and an interval whose bound is below the
worst score in the result is dropped.  A task keeps its best documents from part to
part, so that later parts are bounded early; the tasks' results are merged at the end.

Queries are taken in blocks of bounded size, each against all documents.  Null and
empty texts have no terms, match nothing and don't count as documents.  Repeated
documents and queries are ranked each for itself.  Of equal scores the smaller id
comes first, null last.  A very long text is read block by block.  Without
documents or queries the result is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from clicktally.llm.arrays import SliceHashes, byte_class, column_bytes, cut_between_words, pieces, runs

#: Weight of the length of a document, in percent.
LENGTH_SHARE = 50
_QUERY_BYTES = 4_000_000
_PART_POSTINGS = 1_000_000
_PART_DOCUMENTS = 32_768
#: Intervals taken at a time, and the number of documents up to which one is scored in full.
_TAKEN, _SHORT = 256, 128
_INDEX_BITS = 32


# Digits, letters and every byte of a wider character; only A-Z are lower-cased.
_WORD = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _terms(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and 64-bit hashes of all terms, part by part for a very long text."""
    for part, ends in cut_between_words(data, offsets, _WORD):
        starts, stops = runs(_WORD[part], ends)
        yield np.searchsorted(ends, starts, "right") - 1, SliceHashes(_LOWER[part]).of(starts, stops)


@dataclass
class Queries:
    """The hashes of all query terms in order, and for each query its id and the places of its terms among them."""

    vocabulary: np.ndarray
    ids: list
    terms: list[np.ndarray]


def queries_of(items: list[tuple]) -> Queries:
    found = list(_terms(*column_bytes(pa.array([text for _, text in items], pa.string()))))
    rows, hashes = (np.concatenate(some) for some in zip(*found))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    return Queries(vocabulary, [item for item, _ in items], [np.unique(some) for some in
                   np.split(term, np.searchsorted(rows, np.arange(1, len(items))))][:len(items)])


def _postings(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """The number of terms in each text, and row, term and occurrences of every query term in it."""
    length, size = np.zeros(len(offsets) - 1, np.int64), max(1, len(vocabulary))
    found = [np.empty(0, np.int64)]
    for rows, hashes in _terms(data, offsets):
        length += np.bincount(rows, minlength=len(length))
        place = np.searchsorted(vocabulary, hashes)
        place[place == len(vocabulary)] = 0
        known = vocabulary[place] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
        found.append(rows[known] * size + place[known])
    keys, times = np.unique(np.concatenate(found), return_counts=True)
    return length, keys // size, keys % size, times


@dataclass
class Collection:
    """Documents with a term, all their terms, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray


def collection_of(texts: DataFrame, queries: Queries) -> Collection:
    """Count the documents in all and by query term."""
    size = len(queries.vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two more counts follow those of the terms: documents with a term, and terms in all.
        total = np.zeros(size + 2, np.int64)
        for _, data, offsets in pieces(batches, "text"):
            length, _, term, _ = _postings(data, offsets, queries.vocabulary)
            total[:size] += np.bincount(term, minlength=size)
            total[size:] += (np.count_nonzero(length), length.sum())
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["counted", "n"])

    counts = [0] * (size + 2)
    for row in texts.select("text").mapInArrow(run, "counted long, n long").groupBy("counted").agg(F.sum("n").alias("n")).collect():
        counts[row["counted"]] = row["n"]
    *held, documents, terms = counts
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held]
    return Collection(documents, terms, np.array(weights, np.int64))


class Part:
    """Posting lists of some documents, one after another, with a sparse table of their largest impacts."""

    def __init__(self, documents: int, document: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.lexsort((document, term))
        self.documents, self.document, self.impact = documents, document[order], impact[order]
        self.terms, self.first = np.unique(term[order], return_index=True)
        self.last = np.append(self.first[1:], len(order))[:len(self.terms)]
        self.key = term[order] * documents + self.document
        # An entry holds an impact and, below it, the posting's number.  Ranges never leave their list.
        level = self.impact << _INDEX_BITS | np.arange(len(order))
        levels = [level]
        span, longest = 1, int((self.last - self.first).max(initial=1))
        while 2 * span <= longest:
            level = np.append(np.maximum(level[:-span], level[span:]), level[-span:])
            levels.append(level)
            span *= 2
        self.table = np.concatenate(levels)

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The largest entry in each range of postings, -1 if it is empty."""
        size = high - low
        power = np.frexp(np.maximum(size, 1))[1] - 1
        row = power * len(self.impact)
        both = np.maximum(self.table[row + np.minimum(low, len(self.impact) - 1)],
                          self.table[row + np.maximum(high - (1 << power), 0)])
        return np.where(size > 0, both, -1)


def _scores(part: Part, low: np.ndarray, high: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents in the given ranges of postings, and their scores."""
    size = (high - low).ravel()
    ends = np.cumsum(size)
    at = np.repeat(low.ravel() - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
    value = np.repeat(np.broadcast_to(weights, low.shape).ravel(), size) * part.impact[at]
    documents, place = np.unique(part.document[at], return_inverse=True)
    # Sums of whole numbers below 2**53 are exact.
    return documents, np.bincount(place, value, len(documents)).astype(np.int64)


def _best(documents: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((documents, -scores))[:most]
    return documents[order], scores[order]


def search(part: Part, terms: np.ndarray, weights: np.ndarray, most: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """The best documents of a part for a query, by score and then number; those below ``floor`` may be missing."""
    place = np.searchsorted(part.terms, terms)
    held = place < len(part.terms)
    held[held] = part.terms[place[held]] == terms[held]
    held &= weights > 0
    place, terms, weights = place[held], terms[held], weights[held]
    documents, scores = np.empty((2, 0), np.int64)
    if not len(terms):
        return documents, scores
    start, stop = np.array([0]), np.array([part.documents])
    low, high = part.first[place][None, :], part.last[place][None, :]

    def bounded(start, stop, low, high):
        """Intervals with their bounds and the document with the largest contribution."""
        entry = part.largest(low, high)
        share = np.where(entry >= 0, entry >> _INDEX_BITS, 0) * weights
        strongest = entry[np.arange(len(entry)), share.argmax(1)] & ((1 << _INDEX_BITS) - 1)
        bound = share.sum(1)
        kept = bound >= max(floor, 1)
        return [x[kept] for x in (start, stop, low, high, bound, part.document[np.minimum(strongest, len(part.document) - 1)])]

    waiting = bounded(start, stop, low, high)
    while len(waiting[0]):
        order = np.argsort(-waiting[4], kind="stable")
        start, stop, low, high, _, middle = (x[order[:_TAKEN]] for x in waiting)
        waiting = [x[order[_TAKEN:]] for x in waiting]
        short = stop - start <= _SHORT
        # A long interval is split: the document in the middle is scored, both sides go on.
        long = ~short
        at = np.searchsorted(part.key, terms * part.documents + middle[long, None])
        after = at + ((at < high[long]) & (part.document[np.minimum(at, len(part.document) - 1)] == middle[long, None]))
        found = _scores(part, np.concatenate([low[short], at]), np.concatenate([high[short], after]), weights)
        documents, scores = _best(np.append(documents, found[0]), np.append(scores, found[1]), most)
        if len(scores) == most:
            floor = max(floor, int(scores[-1]))
        sides = bounded(np.append(start[long], middle[long] + 1), np.append(middle[long], stop[long]),
                        np.concatenate([low[long], after]), np.concatenate([at, high[long]]))
        waiting = [np.concatenate(pair) for pair in zip(waiting, sides)]
        kept = waiting[4] >= max(floor, 1)
        waiting = [x[kept] for x in waiting]
    return documents[scores > 0], scores[scores > 0]


def _rank_key(found: tuple[int, object]) -> tuple:
    score, document = found
    return -score, document is None, document


def _indexed(batches: Iterable[pa.RecordBatch], queries: Queries, collection: Collection) -> Iterator[tuple[list, Part]]:
    """Parts of bounded size: the ids of their documents in ascending order, and the index."""
    ids, lengths, found, count = [], [], [], 0

    def part() -> tuple[list, Part]:
        order = sorted(range(len(ids)), key=lambda k: (ids[k] is None, ids[k]))
        number = np.empty(len(ids), np.int64)
        number[order] = np.arange(len(ids))
        document, term, times = (np.concatenate(some) for some in zip(*found))
        length = np.concatenate(lengths)[document]
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * length * collection.documents // collection.terms
        impact = 1_000_000_000 * times // (1000 * times + 20 * norm)
        return [ids[k] for k in order], Part(len(ids), number[document], term, impact)

    for rows, data, offsets in pieces(batches, "text"):
        length, row, term, times = _postings(data, offsets, queries.vocabulary)
        found.append((row + len(ids), term, times))
        lengths.append(length)
        ids += rows.column("doc_id").to_pylist()
        count += len(row)
        if count >= _PART_POSTINGS or len(ids) >= _PART_DOCUMENTS:
            yield part()
            ids, lengths, found, count = [], [], [], 0
    if count:
        yield part()


def _merged(found: DataFrame, most: int) -> DataFrame:
    """The best ``most`` rows of each query.  A first cut by parts of the ids keeps the last sort small."""
    best = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id", "score"), F.lit(64))
    cut = (found.withColumn("part", part)
           .withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*best))).where(F.col("rank") <= most))
    return (cut.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*best))).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))


def _blocks(items: DataFrame, size: int) -> Iterator[list[tuple]]:
    """The queries in parts of about ``size`` bytes."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // size) or 1
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block)
        yield [(row["item_id"], row["text"]) for row in part.collect()]


def ranked_search(docs: DataFrame, items: DataFrame, most: int = 50, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", block_bytes: int = _QUERY_BYTES) -> DataFrame:
    """The ``most`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``."""
    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    asked = items.select(items[item_column].alias("item_id"), items[item_text_column].cast("string").alias("text"))
    schema = T.StructType([T.StructField("query", T.IntegerType()), asked.schema["item_id"], texts.schema["doc_id"],
                           T.StructField("score", T.LongType())])
    spark = docs.sparkSession

    def against(block: list[tuple]) -> DataFrame:
        queries = queries_of(block)
        collection = collection_of(texts, queries)
        shared = spark.sparkContext.broadcast((queries, collection))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, collection = shared.value
            kept: list[list[tuple[int, object]]] = [[] for _ in queries.ids]
            for ids, part in _indexed(batches, queries, collection):
                for query, terms in enumerate(queries.terms):
                    known = kept[query]
                    floor = known[-1][0] if len(known) == most else 1
                    documents, scores = search(part, terms, collection.weights[terms], most, floor)
                    if len(documents):
                        new = [(score, ids[k]) for k, score in zip(documents.tolist(), scores.tolist())]
                        kept[query] = sorted(known + new, key=_rank_key)[:most]
            rows = [(query, queries.ids[query], document, score) for query, known in enumerate(kept) for score, document in known]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), arrow)], schema=arrow)

        return _merged(texts.mapInArrow(run, schema), most)

    arrow = to_arrow_schema(schema)
    return reduce(DataFrame.unionByName, map(against, _blocks(asked, block_bytes)))
