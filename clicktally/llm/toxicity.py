"""Score texts for insults with a subsequence string kernel.

The kernel of two words adds up the letter triples they share in order, each
worth less the further it is stretched, so ``idxiot`` stays close to ``idiot``.
A support vector machine separates insulting from ordinary words by their
kernel values with a set of landmark words (the Nyström method).  As the kernel
is a product of triple weights, the trained machine is one table of 32**3
weights, and a word is scored from its own triples without visiting a landmark.

Labels are given for whole documents.  Words are taken for insults if far
more toxic than clean documents use them.  A word with the one before it counts for
one document only, so that copies of a document add no evidence.  A document's score weighs the sum of its
insulting words' decisions, that sum for its length, and the highest one, as fits
the labels best.  Signs and digits within a word are dropped, and letters
that stand alone in a row are read as one word.

Null, empty and wordless texts get the lowest score.  If the labels show no
insult, all texts do.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DECAY = 0.6
_SPAN = 9
_LETTERS = 32
_CACHED_WORDS = 500_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Signs, digits, and the lead bytes of wider letters, which their other bytes tell apart.
_DROPPED = bytes(c for c in range(256) if (not chr(c).isalpha() and c < 128 or c >= 192) and c not in b" \t\n\v\f\r")
# a to z, then six classes for all other letters; a capital and its small letter share one.
_CODES = np.array([c - 97 if c < 128 else 26 + (c & 31) % 6 for c in range(256)])
_SPELLED = re.compile(rb"(?<!\S)(?:[a-z]\s+){2,}[a-z](?!\S)")


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words without signs and digits; spelled-out words are joined."""
    plain = text.translate(_LOWER, _DROPPED)
    return _SPELLED.sub(lambda m: b"".join(m[0].split()), plain).split()


def _triples(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word, triple number and weight of all letter triples, one stretch after another."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = _CODES[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))
    scale = _norms(int(sizes.max(initial=0)))[sizes]
    for last in range(2, _SPAN):
        at = np.flatnonzero(left > last)
        if not len(at):
            return
        weight = _DECAY ** last / scale[owner[at]]
        for middle in range(1, last):
            yield owner[at], (letters[at] * _LETTERS + letters[at + middle]) * _LETTERS + letters[at + last], weight


def _norms(longest: int) -> np.ndarray:
    """The length of a word's triple vector, by number of letters, if no triple occurs twice."""
    size = np.arange(longest + 1)
    square = sum((size - last).clip(0) * (last - 1) * _DECAY ** (2 * last) for last in range(2, _SPAN))
    return np.sqrt(np.where(square > 0, square, 1.0))


def triple_vectors(words: list[bytes]) -> np.ndarray:
    found = np.zeros((len(words), _LETTERS ** 3), np.float32)
    for word, triple, weight in _triples(words):
        np.add.at(found, (word, triple), weight)
    return found


@dataclass
class WordScorer:
    """A trained machine: positive decisions are insults."""

    weights: np.ndarray
    bias: float
    document: tuple[float, ...] = (-4.0, 0.0, 0.0, 4.0)

    def decide(self, words: list[bytes]) -> np.ndarray:
        total = np.full(len(words), self.bias)
        for word, triple, weight in _triples(words):
            total += np.bincount(word, self.weights[triple] * weight, len(words))
        return total


def summarize(decisions: list[float]) -> tuple[float, float, float, float]:
    """What a document's words say together: a constant, the sum of insults, their density and the worst."""
    total = sum(min(d, 1.0) for d in decisions if d > 0)
    return 1.0, math.log1p(total), total / math.sqrt(len(decisions) + 1), max(0.0, min(1.0, max(decisions, default=0.0)))


class RememberedDecisions:
    """Decisions of words, each made once for many documents."""

    def __init__(self, scorer: WordScorer):
        self.scorer = scorer
        self.known: dict[bytes, float] = {}

    def summaries(self, texts: pa.Array) -> np.ndarray:
        found = [words_of(text.as_py() or b"") for text in texts.cast(pa.large_binary())]
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        new = list({word for words in found for word in words if word not in self.known})
        for some in range(0, len(new), 100_000):
            part = new[some:some + 100_000]
            self.known.update(zip(part, self.scorer.decide(part).tolist()))
        return np.array([summarize([*map(self.known.__getitem__, words)]) for words in found]).reshape(-1, 4)


def fit_logistic(points: np.ndarray, labels: np.ndarray, times: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights that make the logistic of ``points @ weights`` fit the 0 or 1 labels, each point counted ``times``."""
    weights = np.zeros(points.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-(points @ weights).clip(-30, 30)))
        slope = points.T @ (times * (labels - chance)) - ridge * weights
        step = np.linalg.solve((points * (times * chance * (1 - chance))[:, None]).T @ points + ridge * np.eye(len(weights)), slope)
        weights = weights + step.clip(-5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return weights


NO_INSULTS = WordScorer(np.zeros(_LETTERS ** 3), -1.0)


def train(insults: list[bytes], ordinary: list[bytes], landmarks: int = 256, penalty: float = 10.0) -> WordScorer:
    """A support vector machine with squared hinge loss over the landmarks' kernel values."""
    if not insults:
        return NO_INSULTS
    words = insults + ordinary
    sides = np.repeat([1.0, -1.0], [len(insults), len(ordinary)])
    cost = penalty * np.where(sides > 0, max(1.0, len(ordinary) / len(insults)), 1.0)
    vectors = triple_vectors(words)
    chosen = vectors[:len(insults) + landmarks]
    value, base = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    used = value > 1e-6 * value[-1]
    whiten = base[:, used] / np.sqrt(value[used])
    points = np.hstack([(vectors @ chosen.T) @ whiten, np.ones((len(words), 1))])
    plane = np.zeros(points.shape[1])
    ridge = np.append(np.ones(points.shape[1] - 1), 1e-3)
    for _ in range(50):
        inside = sides * (points @ plane) < 1
        some = points[inside]
        new = np.linalg.solve(np.diag(ridge) + (some * cost[inside, None]).T @ some, some.T @ (cost * sides)[inside])
        if np.allclose(new, plane, atol=1e-9):
            break
        plane = new
    return WordScorer((chosen.T @ (whiten @ plane[:-1])).astype(np.float64), float(plane[-1]))


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = set()
        texts = batch.column("text").cast(pa.large_binary())
        for text, toxic, doc in zip(texts, batch.column("toxic").to_pylist(), batch.column("doc").to_pylist()):
            words = words_of(text.as_py() or b"")
            found.update(zip(words, [b"", *words], repeat(toxic), repeat(doc)))
        word, before, toxic, doc = zip(*found) if found else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(word, pa.binary()), pa.array(before, pa.binary()),
                                          pa.array(toxic, pa.int32()), pa.array(doc, pa.int64())],
                                         names=["word", "before", "toxic", "doc"])


def _scored(scorer: WordScorer):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(scorer.decide(batch.column("word").to_pylist()))],
                                             names=["word", "decision"])

    return run


def learn_insults(docs: DataFrame, labels: DataFrame, most_documents: int = 10_000, most_words: int = 500) -> WordScorer:
    """Train on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Of either label at most ``most_documents`` are used, chosen by a hash of their
    id, and at most ``most_words`` insults and three times as many ordinary words.
    The second half of those are the clean words that a first machine took for insults.
    Scores are fitted to the labels' true shares: a used document stands for all of its
    label that it was chosen from.
    """
    order = F.xxhash64("doc_id", F.lit(1))
    sample = None
    for toxic in (1, 0):
        part = labels.where(F.col("toxic") == toxic).select("doc_id", F.col("toxic").cast("int")).orderBy(order, "doc_id").limit(most_documents)
        sample = part if sample is None else sample.unionByName(part)
    known = docs.join(F.broadcast(sample), "doc_id").select("text", "toxic", F.xxhash64("doc_id").alias("doc"))
    counts = (known.mapInArrow(_contexts, "word binary, before binary, toxic int, doc long")
              .groupBy("word", "before", "toxic").agg(F.min("doc").alias("doc")).select("word", "toxic", "doc").distinct()
              .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))).checkpoint()
    bad_total, good_total, different = counts.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    if not bad_total or not good_total:
        return NO_INSULTS
    both = F.col("bad") + F.col("good")
    share = bad_total / (bad_total + good_total)
    evidence = (F.col("bad") * F.log(F.col("bad") / (both * share))
                + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (both * (1 - share)))).otherwise(0))
    # Among so many words, hardly one gets as far by chance.
    chance = 5 + math.log(different)
    long_enough = counts.where(F.length("word") >= 4)
    insults = [bytes(row["word"]) for row in
               long_enough.where((F.col("bad") >= 5) & (F.col("good") <= 0.05 * F.col("bad") * (1 - share) / share) & (evidence > chance))
               .orderBy(evidence.desc(), "word").limit(most_words).collect()]
    clean = counts.where("good > 0").select("word")
    ordinary = [bytes(row["word"]) for row in clean.orderBy(F.xxhash64("word"), "word").limit(2 * most_words).collect()]
    ordinary = [word for word in ordinary if word not in set(insults)]
    first = train(insults, ordinary)
    hard = (clean.mapInArrow(_scored(first), "word binary, decision double").orderBy(F.desc("decision"), "word")
            .limit(most_words + len(insults)).collect())
    more = [bytes(row["word"]) for row in hard if bytes(row["word"]) not in set(insults)]
    words = train(insults, more + ordinary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decisions = RememberedDecisions(words)
        for batch in batches:
            columns = decisions.summaries(batch.column("text")).T
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column("toxic")], names=["a", "b", "c", "d", "toxic"])

    fitted = known.mapInArrow(run, "a double, b double, c double, d double, toxic int").orderBy("b", "c", "d", "toxic").toPandas()
    totals = labels.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    times = np.array([max(1.0, total / most_documents) for total in totals])
    toxic = fitted["toxic"].to_numpy()
    document = fit_logistic(fitted[["a", "b", "c", "d"]].to_numpy(), toxic, times[toxic])
    return WordScorer(words.weights, words.bias, tuple(document.tolist()))


def toxicity_scores(docs: DataFrame, scorer: WordScorer, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, above one half if the text is likelier toxic than not."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType), T.StructField("score", T.DoubleType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decisions = RememberedDecisions(scorer)
        for batch in batches:
            total = decisions.summaries(batch.column("text")) @ np.array(scorer.document)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-total.clip(-30, 30))))],
                                             names=schema.names)

    columns = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    return columns.mapInArrow(run, schema)
