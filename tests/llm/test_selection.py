"""Importance draws, ranked search and shards against plain versions, on small made-up rows."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from clicktally.llm import arrays, importance, search, sharding
from clicktally.session import new_work_dir

DOCS = "doc_id long, text string, score string, rank string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_texts():
    """Odd texts, copies and a common word, with columns named like those that the operators add."""
    draw = random.Random(11)
    words = ["".join(draw.choice("aeiounstéß") for _ in range(draw.randint(1, 5))) for _ in range(150)]
    plain = lambda n: " ".join(draw.choice(words[:draw.choice([5, 40, 150])]) for _ in range(n))
    copied = plain(60)
    texts = [None, "", " ", "!?", "a\0b a\0B", "ÀÉ The THE the 12%", "x" * 3000, copied, copied, copied, plain(4000)]
    return texts + [plain(draw.randint(1, 90)) for _ in range(150)]


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    return [(3 * i - 20, text, "kept", "kept") for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.fixture(scope="module")
def items(spark, rows):
    texts = [rows[7][1], rows[12][1], None, "", "never-seen", rows[7][1], "THE the", " ".join(text or "" for _, text, *_ in rows[20:40])]
    return spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")


def features(text):
    words = words_of(text)
    return [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_importance_draw(docs, rows, items):
    raw, target = Counter(), Counter()
    for _, text, *_ in rows:
        raw.update(features(text))
    for row in items.collect():
        target.update(features(row["text"]))
    every, wanted = sum(raw.values()), sum(target.values())
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (every + 10000) / ((raw[b] + 1) * (wanted + 10000))))
    expected = {}
    for doc_id, text, *_ in rows:
        found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        expected[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = [doc_id for doc_id, text, *_ in rows if len(words_of(text)) >= 20]
    for rank, doc_id in enumerate(sorted(able, key=lambda i: (-expected[i][2], i))[:25 * len(able) // 100], 1):
        expected[doc_id][3] = rank
    gains = importance.bucket_gains(importance.bucket_counts(docs), importance.bucket_counts(items))
    found = importance.draw(importance.document_weights(docs, gains)).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == expected


def ranking(rows, query, most):
    held = [(doc_id, Counter(words_of(text))) for doc_id, text in rows]
    held = [(doc_id, terms, sum(terms.values())) for doc_id, terms in held if terms]
    everything, df = sum(n for *_, n in held), Counter(t for _, terms, _ in held for t in terms)
    found = []
    for doc_id, terms, n in held:
        norm = 50 + 50 * n * len(held) // everything
        score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 20 * norm))
                    for t in set(words_of(query)) if t in terms)
        if score > 0:
            found.append((-score, doc_id))
    return [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:most], 1)]


@pytest.mark.parametrize("postings, taken, short", [(1_000_000, 256, 128), (200, 2, 1)])
def test_ranked_search(monkeypatch, docs, rows, items, postings, taken, short):
    monkeypatch.setattr(search, "_PART_POSTINGS", postings)
    monkeypatch.setattr(search, "_TAKEN", taken)
    monkeypatch.setattr(search, "_SHORT", short)
    found = {}
    for r in search.ranked_search(docs.coalesce(1), items, most=12, block_bytes=1000).collect():
        found.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    for item in items.collect():
        assert sorted(found.get(item["item_id"], [])) == ranking([r[:2] for r in rows], item["text"], 12)


def test_range_maxima_equal_scans():
    draw = np.random.default_rng(3)
    keys = draw.choice(40 * 300, 3000, replace=False)
    part = search.Part(300, keys % 300, keys // 300, draw.integers(1, 50, 3000))
    low, high = np.sort(draw.integers(0, part.last - part.first + 1, (2, 500, len(part.terms))), 0) + part.first
    largest = part.largest(low, high)
    for a, b, entry in zip(low.ravel().tolist(), high.ravel().tolist(), largest.ravel().tolist()):
        assert (entry >> 32 if b > a else entry) == (part.impact[a:b].max() if b > a else -1)


def test_long_texts_are_cut_between_words():
    text = np.frombuffer(b"one two  three-four " * 40 + b"x" * 90 + b" end", np.uint8)
    parts = list(arrays.cut_between_words(text, np.array([0, len(text)]), search._WORD, 16))
    assert b"".join(part.tobytes() for part, _ in parts) == text.tobytes() and len(parts) > 20
    assert [w for part, _ in parts for w in re.findall(rb"\w+", part.tobytes())] == re.findall(rb"\w+", text.tobytes())


@pytest.mark.parametrize("size", [40, 100_000])
def test_features_of_cut_texts(monkeypatch, rows, size):
    monkeypatch.setattr(importance, "cut_between_words", lambda *a: arrays.cut_between_words(*a, size))
    for _, text, *_ in rows:
        data = np.frombuffer((text or "").encode(), np.uint8)
        blocks = list(importance.feature_blocks(data, np.array([0, len(data)]), 10000))
        assert sum(len(words) for words, *_ in blocks) == len(words_of(text))
        assert Counter(np.concatenate([bucket for *_, bucket in blocks]).tolist()) == Counter(features(text))


def test_shards(spark, docs, rows):
    slot_map = sharding.SlotMap(spark, new_work_dir(spark, "test-map"))
    found = sharding.balanced_shards(docs, 4, slot_map).collect()
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    loads = Counter()
    for r in found:
        loads[r["shard"]] += r["size"]
    longest = max(map(len, texts.values()))
    assert max(loads.values()) - min(loads.values()) < max(60, 2 * longest - sum(loads.values()) // 4)
    for shard in range(4):
        mine = [r for r in found if r["shard"] == shard]
        assert sorted(r["place"] for r in mine) == list(range(len(mine)))

    # One more shard: slots keep their numbers, and hardly any moves between the old shards.
    grown = {r["doc_id"]: r for r in sharding.balanced_shards(docs, 5, slot_map).collect()}
    assert all(grown[r["doc_id"]]["virtual_slot"] == r["virtual_slot"] for r in found)
    assert sum(grown[r["doc_id"]]["shard"] not in (r["shard"], 4) for r in found) < len(found) / 10
    assert slot_map.versions()[:2] == [0, 1] and (slot_map.shards(0) == sharding.even_map(4)).all()


def test_edited_map_is_balanced():
    loads = np.random.default_rng(1).integers(0, 1000, 4096)
    owners = sharding.edit_map(sharding.even_map(8), loads, 8)
    total = np.bincount(owners, loads)
    assert total.max() - total.min() <= 10
    assert (owners != sharding.even_map(8)).mean() < 0.1


def test_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    some = spark.createDataFrame([(None, "a b", "", ""), (None, "a b", "", ""), (1, None, "", ""), (1, "b", "", "")], DOCS)
    items = spark.createDataFrame([(None, "b"), (None, "b")], "item_id int, text string")
    for docs, n in ((empty, 0), (some, 4)):
        gains = importance.bucket_gains(importance.bucket_counts(docs), importance.bucket_counts(empty))
        assert importance.draw(importance.document_weights(docs, gains), least_words=1).count() == n
        assert sharding.balanced_shards(docs, 2, sharding.SlotMap(spark, new_work_dir(spark, "test-map"))).count() == n
        found = search.ranked_search(docs, items).orderBy("rank").collect()
        assert [r["doc_id"] for r in found] == ([1, 1, None, None, None, None] if n else [])
    assert search.ranked_search(some, empty.withColumnRenamed("doc_id", "item_id")).count() == 0
