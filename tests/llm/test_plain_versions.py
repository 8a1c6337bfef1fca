"""Text operators against plain versions that follow the definitions word for word; all texts are made up."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from clicktally.llm import decontamination, language, mixing, personal_data, repetition, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def longest_repeats(words):
    """For each place, the longest run of words from there that also starts elsewhere."""
    def common(a, b):
        n = 0
        while max(a, b) + n < len(words) and words[a + n] == words[b + n]:
            n += 1
        return n
    return [max((common(a, b) for b in range(len(words)) if b != a), default=0) for a in range(len(words))]


def test_repeated_parts_and_verdicts(spark):
    draw = random.Random(4)
    some = lambda n: [draw.choice("abcdefghij") * draw.randint(1, 4) for _ in range(n)]
    passages = [some(12) for _ in range(12)]
    texts = [" ".join(words) for p in passages for words in (some(90), p + some(60) + p, some(40) + p + p + some(9))]
    found = by_id(repetition.repetition_measures(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    for k, text in enumerate(texts):
        words, covered = WORD.findall(text), set()
        repeats = longest_repeats(words)
        for at, n in enumerate(repeats):
            covered |= set(range(at, at + n)) if n >= 8 else set()
        assert (found[k]["n_covered_words"], found[k]["longest_repeat"]) == (len(covered), max(repeats))
        kept = (not found[k]["base_failed"] and len(covered) <= 0.3 * len(words) and max(repeats) <= max(8, 0.25 * len(words)))
        assert found[k]["kept"] == kept
    assert len({row["kept"] for row in found.values()}) == 2


def luhn(digits):
    doubled = [2 * int(d) if k % 2 else int(d) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_base(spark):
    draw = random.Random(8)
    parts = ["4539 1488 0343 6467", "+1 (428) 555-5743", "10.0.0.255", "1.2.3.400", "joe@mail.example.com", "@", "a.b", " ", "-", ".", "+", "é", "7",
             "12", "(", ") ", "x@y", "\n", "00000000000000", "日本 "]
    texts = [None, ""] + ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(600)]
    found = by_id(personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    for k, text in enumerate(texts):
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, valid)) in enumerate(KINDS.items())
                 for m in re.finditer(pattern, text or "") if valid(m[0])]
        counts = Counter(span.split(":")[0] for *_, span in spans)
        assert [found[k][f"n_{kind}"] for kind in KINDS] == [counts[kind] for kind in KINDS]
        assert found[k]["base_sha256"] == sha256(",".join(span for *_, span in sorted(spans)).encode()).hexdigest()


def test_mixing_targets(spark):
    sizes = {"a": 10, "b": 1000, "c": 700, "d": 0, "é": 40, None: 90}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r for r in mixing.source_targets(table).collect()}
    weight = {source: 1 + k % 3 for k, source in enumerate(["a", "b", "c", "d", "é", None])}
    # Fill all sources by weight; take out those that are full and share what is left again.
    target, left = {}, sum(sizes.values())
    while True:
        open_ones = [s for s in sizes if s not in target]
        level = (left - sum(target.values())) / sum(weight[s] for s in open_ones)
        full = [s for s in open_ones if level * weight[s] > 3 * sizes[s]]
        if not full:
            break
        target |= {s: 3 * sizes[s] for s in full}
    target |= {s: level * weight[s] for s in open_ones}
    assert {s: r["target"] for s, r in found.items()} == pytest.approx(target)


def texts_of(draw, alphabet, n, words):
    return [" ".join("".join(draw.choices(alphabet, k=draw.randint(1, 6))) for _ in range(draw.randint(1, words))) for _ in range(n)]


def plain_vector(text):
    """The sum over all three letters in a row, one mark between words and at both ends."""
    marks = "\0" + "\0".join(re.findall(r"[^\W\d_]+", text.lower())) + "\0"
    total = np.zeros(language.DIMENSIONS)
    for at in range(len(marks) - 2):
        letters = np.array([ord(c) for c in marks[at:at + 3]], np.uint32)
        a, b, c = language._letter_vectors(letters, language.DIMENSIONS)
        total += np.roll(a, 2) * np.roll(b, 1) * c
    return total / max(np.linalg.norm(total), 1e-9)


@pytest.mark.parametrize("cells, sparse", [(4_000_000, 32), (50, 32), (4_000_000, 0), (50, 1_000_000)])
def test_language_vectors(monkeypatch, cells, sparse):
    monkeypatch.setattr(language, "_CELLS", cells)
    monkeypatch.setattr(language, "_SPARSE", sparse)
    draw = random.Random(6)
    texts = texts_of(draw, "abcdeé", 30, 12) + texts_of(draw, [chr(0x4E00 + k) for k in range(900)], 30, 12)
    encoded = [text.encode() for text in texts]
    data, offsets = np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])
    vectors, lettered = language.text_vectors(data, offsets)
    assert lettered.all()
    assert np.allclose(vectors, [plain_vector(text) for text in texts], atol=1e-5)


def test_a_long_text_has_the_vector_of_its_parts(monkeypatch):
    text = " ".join(texts_of(random.Random(7), "abcdeé", 300, 12)).encode()
    data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    whole, _ = language.text_vectors(data, offsets)
    monkeypatch.setattr(language, "_PIECE", 1000)
    parts, _ = language.text_vectors(data, offsets)
    assert (whole * parts).sum() > 0.999


def test_counts_of_words_passed_in_parts(monkeypatch):
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = ["".join(texts_of(random.Random(k), "theinganrsouñ日本ქ\n", 40, 3)).replace(" ", "") for k in range(8)]
    monkeypatch.setattr(token_counts, "_PART", 7)
    counter = token_counts.PieceCounter(vocabulary)
    assert [counter.count(text) for text in texts] == [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
    assert not counter.known


def test_phrases_are_all_windows_of_all_items():
    items = [("a", "one two three four five"), ("b", None), ("c", "Two three, FOUR"), ("d", "six"), ("e", "two three four five one"), ("f", "")]
    found = decontamination.phrases_of(items, 3)
    words = {k: text.lower().replace(",", "").split() for k, text in items if text}
    want = {}
    for item, some in words.items():
        for at in range(max(1, len(some) - 2)):
            want.setdefault(tuple(some[at:at + 3]), set()).add(item)
    name = {int(h): w for some in words.values() for w in some
            for h in decontamination._words(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w)]))[2]}
    got = {tuple(name[int(found.vocabulary[s - 1])] for s in symbols[:size]): set(found.held_by([p]))
           for p, (symbols, size) in enumerate(zip(found.symbols, found.sizes))}
    assert got == want
