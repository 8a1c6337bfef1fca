"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The vectors of three letters in a
row, each rotated by its place, are multiplied into one vector for the sequence,
and a text is the sum over its sequences; everything between two words counts as
one mark.  A language's prototype sums the texts known to be in it, each at unit
length.  A text has the language whose prototype has the largest cosine with it.

Texts without a letter, null and empty ones too, are ``und`` with score 0.  Of
equal cosines, the language that sorts first wins.  A very long text is read in parts.
Without any known language, and for an empty table, nothing is predicted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.llm.arrays import byte_class, cut_between_words, mix, pieces

UNKNOWN = "und"
DIMENSIONS = 1024
_PIECE = 1_000_000
_SCALE = 1 << 30
_BLOCK = 8192
_TABLED = 128
# Counts held at a time, and how many of them may be zero before texts are added up sequence by sequence.
_CELLS, _SPARSE = 4_000_000, 32
_WITHIN_CHARACTER = byte_class((0x80, 0xBF))


@cache
def _letters() -> np.ndarray:
    """The lower-case letter of each code point; 0 for all that are no letters."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        if chr(point).isalpha():
            table[point] = ord(chr(point).lower()[0])
    return table


def _letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    words = np.arange(dimensions // 64, dtype=np.uint64)
    bits = mix(letters.astype(np.uint64)[:, None] * np.uint64(1_000_003) + words[None, :] + np.uint64(1))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def text_vectors(data: np.ndarray, offsets: np.ndarray, dimensions: int = DIMENSIONS) -> tuple[np.ndarray, np.ndarray]:
    """A unit vector for each text, and whether it has a letter."""
    # A text longer than a piece is read in parts that end between two characters.
    parts = [_sums(part, ends, dimensions) for part, ends in cut_between_words(data, offsets, _WITHIN_CHARACTER, _PIECE)]
    vectors, lettered = (np.sum(some, 0) for some in zip(*parts))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vectors, lettered > 0


def _sums(data: np.ndarray, offsets: np.ndarray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the vectors of each text's letter sequences, and whether the text has a letter."""
    count = len(offsets) - 1
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    letter = _letters()[points]
    text = np.repeat(np.arange(count), np.diff(characters[offsets]))
    # One mark before each text and between words: drop every mark that follows another.
    letter = np.insert(letter, characters[offsets[:-1]], 0)
    text = np.insert(text, characters[offsets[:-1]], np.arange(count))
    letter, text = np.append(letter, [0, 0]), np.append(text, [count, count])
    kept = np.ones(len(letter), bool)
    kept[1:] = (letter[1:] != 0) | (letter[:-1] != 0) | (text[1:] != text[:-1])
    letter, text = letter[kept], text[kept]

    alphabet, code = np.unique(letter, return_inverse=True)
    size = len(alphabet)
    # A sequence that runs over the end of its text ends with the next one's mark.
    inside = text[1:-1] == text[:-2]
    third = np.where(text[2:] == text[:-2], code[2:], 0)
    sequence = ((code[:-2] * size + code[1:-1]) * size + third)[inside]
    owner = text[:-2][inside]
    lettered = np.bincount(text[letter != 0], minlength=count)[:count] > 0

    if size <= _TABLED:
        seen = np.zeros(size ** 3, bool)
        seen[sequence] = True
        sequences = np.flatnonzero(seen)
        place = (np.cumsum(seen) - 1)[sequence]
    else:
        sequences, place = np.unique(sequence, return_inverse=True)
    letters = _letter_vectors(alphabet, dimensions)
    first, second = np.roll(letters, 2, 1), np.roll(letters, 1, 1)
    vectors = np.zeros((count, dimensions), np.float32)
    for low in range(0, len(sequences), _BLOCK):
        block = sequences[low:low + _BLOCK]
        bound = (first[block // (size * size)] * second[block // size % size] * letters[block % size]).astype(np.float32)
        some = (place >= low) & (place < low + _BLOCK)
        _add(vectors, owner[some], place[some] - low, bound)
    return vectors, lettered


def _add(vectors: np.ndarray, owner: np.ndarray, sequence: np.ndarray, bound: np.ndarray) -> None:
    """Add the vector of each owner's sequences to its own; owners are in order.  Memory is bounded however many there are."""
    width = len(bound)
    if len(owner) * _SPARSE > len(vectors) * width:
        rows = max(1, _CELLS // width)
        for low in range(0, len(vectors), rows):
            first, last = np.searchsorted(owner, [low, low + rows])
            here = min(rows, len(vectors) - low)
            counts = np.bincount((owner[first:last] - low) * width + sequence[first:last], minlength=here * width)
            vectors[low:low + here] += counts.reshape(here, width).astype(np.float32) @ bound
        return
    # Few of the sequences occur in any one text: add them up one by one.
    for low in range(0, len(owner), _BLOCK):
        rows = owner[low:low + _BLOCK]
        heads = np.flatnonzero(np.diff(rows, prepend=-1))
        vectors[rows[heads]] += np.add.reduceat(bound[sequence[low:low + _BLOCK]], heads, axis=0)


def learn_prototypes(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                     dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A unit prototype for each non-null language of ``docs``.

    Each task sends one sum per language; only these small tables meet.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for rows, data, offsets in pieces(batches, "text", _PIECE):
            vectors, lettered = text_vectors(data, offsets, dimensions)
            langs = np.array(rows.column("lang").to_pylist(), object)
            for lang in set(langs):
                # Whole numbers, so that the sum doesn't depend on its order.
                some = np.rint(vectors[(langs == lang) & lettered].astype(np.float64) * _SCALE).astype(np.int64).sum(0)
                totals[lang] = totals.get(lang, 0) + some
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * dimensions), pa.array(range(dimensions), pa.int32()),
                                              pa.array(total)], names=["lang", "at", "value"])

    known = docs.select(docs[text_column].cast("string").alias("text"), docs[lang_column].alias("lang"))
    sums = (known.where("lang IS NOT NULL AND text IS NOT NULL").mapInArrow(run, "lang string, at int, value long")
            .groupBy("lang", "at").agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("double").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias("vector")))
    found = {row["lang"]: np.array(row["vector"]) for row in sums.orderBy("lang").collect()}
    return {lang: vector / max(np.linalg.norm(vector), 1e-9) for lang, vector in found.items()}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_column: str = "doc_id",
                      text_column: str = "text", dimensions: int = DIMENSIONS) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score``, the cosine (0 if negative)."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    names = np.array([*sorted(prototypes), UNKNOWN], object)
    matrix = np.array([prototypes[lang] for lang in names[:-1]], np.float32).reshape(-1, dimensions)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches, "text", _PIECE):
            vectors, lettered = text_vectors(data, offsets, dimensions)
            cosine = vectors @ matrix.T if len(matrix) else np.zeros((len(vectors), 1), np.float32)
            best = np.where(lettered, cosine.argmax(1), -1) if len(matrix) else np.full(len(vectors), -1)
            score = np.where(best >= 0, cosine.max(1).clip(0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                             names=schema.names)

    columns = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    return columns.mapInArrow(run, schema)
