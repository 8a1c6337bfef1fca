import random
from collections import Counter

import numpy as np
import pytest

from clicktally.llm import repeated_passages
from clicktally.llm.arrays import column_bytes
from clicktally.llm.repeated_passages import remove_repeats
from clicktally.llm.suffix_array import suffix_order


def model(texts, length):
    """Removed bytes by looking every string up."""
    texts = [(text or "").encode() for text in texts]
    count = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    result = []
    for text in texts:
        gone = set()
        for i in range(len(text) - length + 1):
            if count[text[i:i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(1 for i in gone if i - 1 not in gone)
        result.append((len(text), len(gone), spans, bytes(c for i, c in enumerate(text) if i not in gone)))
    return result


def made_up_texts():
    """Texts with copies, near copies, shared passages, repeats within a text and periodic stretches."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7)))
    plain = lambda n: " ".join(word() for _ in range(n))
    shared, base = plain(60), plain(150)
    texts = [plain(draw.randint(1, 200)) for _ in range(40)]
    texts += [plain(20) + shared[draw.randint(0, 90):] + plain(20) for _ in range(25)]
    for _ in range(40):
        words = base.split(" ")
        words[draw.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += [base] * 5 + ["", None, "x" * 199, "x" * 200, "y" * 201, "ab" * 300, "z" * 450 + plain(9), shared + plain(30) + shared]
    return texts


@pytest.mark.parametrize("group_bytes", [2_000_000, 2_000])
def test_removes_exactly_the_repeated_strings(spark, group_bytes):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {row["doc_id"]: (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"]))
             for row in remove_repeats(docs, group_bytes=group_bytes).collect()}
    expected = model(texts, 200)
    assert {i: e for i, e in enumerate(expected) if found[i] != e} == {}


def test_a_passage_that_two_texts_share_goes_from_both(spark):
    draw = random.Random(1)
    plain = lambda size: "".join(draw.choice("abcdefgh ") for _ in range(size))
    texts = []
    for size in range(200, 1400, 40):
        passage = plain(size)
        texts += [plain(300) + passage + plain(300), passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {row["doc_id"]: row["n_removed"] for row in remove_repeats(docs).collect()}
    assert [removed[i] for i in range(len(texts))] == [n_removed for _, n_removed, *_ in model(texts, 200)]


def test_repeated_rows_are_copies_of_each_other(spark):
    text = "one two three four " * 3 + "".join(chr(97 + i * i % 23) for i in range(300))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "short")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["n_removed"]) for r in remove_repeats(docs).collect()) == [(1, len(text)), (1, len(text)), (2, 0)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("text", [b"a", b"banana", b"aaaaaa", b"mississippi", b"ab" * 40 + b"aaa", bytes(range(200)) * 2])
def test_two_stage_order_is_the_suffix_order(text):
    order = suffix_order(np.frombuffer(text, np.uint8), len(text) + 1)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_slices_hold_every_string_once():
    import pyarrow as pa

    texts = [t for t in made_up_texts() if t]
    data, offsets = column_bytes(pa.array(texts))
    text, start, strings, *_ = repeated_passages.slices_of(data, offsets, 200)
    held = [(t, s) for t, first, n in zip(text, start, strings) for s in range(first, first + n)]
    assert held == [(t, s) for t, one in enumerate(texts) for s in range(len(one.encode()) - 199)]
