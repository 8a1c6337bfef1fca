"""Texts longer than the pieces that operators work on; all texts are made up."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicktally.llm.arrays import PIECE_BYTES, SliceHashes, slice_hashes, sums
from clicktally.llm.decontamination import find_phrases, phrases_of
from clicktally.llm.repeated_passages import remove_repeats
from clicktally.llm.repetition import measure
from clicktally.llm.token_files import ChunkEncoder


def long_text(seed, size=2 * PIECE_BYTES + 300_000):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(5000)]
    text = " ".join(draw.choices(words, k=size // 4))[:size]
    return re.sub(r"(.{500}) ", r"\1\n", text)


def as_piece(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return data, np.array([0, len(data)])


@pytest.mark.parametrize("size", [1, 3, 50, 1000])
@pytest.mark.parametrize("length", [0, 1, 100])
def test_hashes_do_not_depend_on_the_blocks(length, size):
    draw = np.random.default_rng(length)
    values = draw.integers(0, 256, length).astype(np.uint8)
    starts = np.sort(draw.integers(0, length + 1, 30))
    ends = np.maximum(starts, np.sort(draw.integers(0, length + 1, 30)))
    assert slice_hashes(values, starts, ends, size).tolist() == SliceHashes(values).of(starts, ends).tolist()


def test_sums_of_rows_without_values():
    assert sums(np.array([True, True, False, True]), np.array([0, 0, 2, 2, 4, 4])).tolist() == [0, 2, 0, 1, 0]
    assert sums(np.array([], bool), np.array([0, 0])).tolist() == [0]


def test_passages_across_parts_are_removed(spark):
    text, other = long_text(1), long_text(2, 5000)
    passages = [text[at - 150:at + 150] for at in (PIECE_BYTES, 2 * PIECE_BYTES, PIECE_BYTES + 70_000)]
    # Upper-case letters around each copy keep it from matching any further.
    rows = [(0, text), (1, other), *((k, f"A{p}B" + other[k:k + 90]) for k, p in enumerate(passages, 2))]
    found = {r["doc_id"]: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    left = text
    for passage in passages:
        left = left.replace(passage, "")
    assert (found[0]["n_removed"], found[0]["n_spans"]) == (900, 3)
    assert bytes(found[0]["kept"]).decode() == left
    assert [found[k]["n_removed"] for k in range(1, 5)] == [0, 300, 300, 300]


def test_copies_of_a_long_text_are_removed_whole(spark):
    text = long_text(3)
    rows = [(0, text), (1, text), (2, "X" + text)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_bytes"] - r["n_removed"], r["n_spans"]) for r in found) == [(0, 0, 1), (1, 0, 1), (2, 1, 1)]


def test_phrases_across_parts_are_found():
    text = long_text(4)
    words = text.split()
    at = len(text[:PIECE_BYTES].split()) - 5
    starts, _, _, word, _ = find_phrases(*as_piece(text), phrases_of([("item", " ".join(words[at:at + 10]).upper())]))
    assert len(starts) == len(words) and word.tolist() == [at]


def test_tokens_are_those_of_the_whole_text():
    definition = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(definition, encoding="utf-8") as file:
        encoder = ChunkEncoder(file.read())
    text = long_text(5, PIECE_BYTES + 1000)
    ids, ends = encoder.encode(*as_piece(text))
    assert ids[:-1].tolist() == Tokenizer.from_file(definition).encode(text, add_special_tokens=False).ids
    assert ends.tolist() == [len(ids)]


def test_counts_of_a_long_text():
    text = long_text(6, PIECE_BYTES + 1000)
    copied = "\n".join(text.split("\n")[-7:-3])
    text += "\n" + copied + " # & é"
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {at + k for at, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
    found = {name: int(value[0]) for name, value in measure(*as_piece(text), 8).items()}
    assert found["n_words"] == len(words) and found["word_chars"] == sum(map(len, words)) and found["n_symbols"] == 2
    assert found["n_dup_lines"] == len(lines) - len(set(lines)) > 0
    assert found["n_repeat_words"] == len(repeated)
    assert found["longest_repeat"] == len(copied.split())
