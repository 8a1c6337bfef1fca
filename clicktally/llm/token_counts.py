"""Count a unigram tokenizer's pieces without building them.

The tokenizer splits a text before each space and gives every word the
segmentation with the highest sum of piece scores.  An Aho-Corasick automaton
of the vocabulary lists all pieces that end at each character; a pass over them
carries the best score and its number of pieces.  As in the tokenizer, of equal
sums the one whose last piece starts first wins, and a character that is no
piece costs a penalty below the worst score and counts one piece per UTF-8 byte.

Null and empty texts count zero.  Equal texts count alike.  A very long text without
spaces is one word; it is passed part by part.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
# Words are remembered up to this length; in a text without spaces a word can be the whole text.
_CACHED_WORDS, _CACHED_LENGTH = 500_000, 40
# Characters of a long word that are passed at a time.
_PART = 1 << 16


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, in id order."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Piece counts of words, remembered for words seen before."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.vocabulary = vocabulary
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.longest = max(len(piece) for piece, _ in vocabulary)
        self.unknown = min(score for _, score in vocabulary) - _UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        """Built where it is used: a counter is sent to the workers before its first count."""
        found = ahocorasick.Automaton()
        for piece, score in self.vocabulary:
            found.add_word(piece, (len(piece), score))
        found.make_automaton()
        return found

    def count_word(self, word: str) -> int:
        """A long word is passed part by part: only scores within a piece's length of a part are still needed."""
        best, count = [0.0], [0]
        for start in range(0, max(1, len(word)), _PART):
            behind = max(0, start - self.longest)
            best, count = best[behind - start - 1:], count[behind - start - 1:]
            self._pass(word[behind:start + _PART], start - behind, best, count)
        return count[-1]

    def _pass(self, part: str, done: int, best: list[float], count: list[int]) -> None:
        """Extend the best scores and their piece counts, known for the first ``done`` characters, to the whole part."""
        best += [-math.inf] * (len(part) - done)
        count += [0] * (len(part) - done)
        strange = [] if self.single.issuperset(part) else [
            at for at in range(len(part) - 1, done - 1, -1) if part[at] not in self.single]

        def pass_over(until: int) -> None:
            while strange and strange[-1] < until:
                at = strange.pop()
                if best[at] + self.unknown > best[at + 1]:
                    best[at + 1] = best[at] + self.unknown
                    count[at + 1] = count[at] + len(part[at].encode())

        for last, (length, score) in self.pieces.iter(part):
            if last < done:
                continue
            if strange:
                pass_over(last)
            end = last + 1
            score += best[end - length]
            if score > best[end]:
                best[end] = score
                count[end] = count[end - length] + 1
        pass_over(len(part))

    def count(self, text: str) -> int:
        if not text:
            return 0
        known = self.known
        total = 0
        for word in text.replace(" ", SPACE).removeprefix(SPACE).split(SPACE):
            number = known.get(word)
            if number is None:
                number = self.count_word(SPACE + word)
                if len(word) <= _CACHED_LENGTH:
                    if len(known) >= _CACHED_WORDS:
                        known.clear()
                    known[word] = number
            total += number
        return total


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``n_tokens``."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType), T.StructField("n_tokens", T.LongType())])
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in batches:
            counts = (counter.count(text.as_py() or "") for text in batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], names=schema.names)

    columns = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    return columns.mapInArrow(run, schema)
