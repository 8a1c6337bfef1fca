"""The text operators against plain versions of themselves, on small made-up rows."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer, models, pre_tokenizers

from clicktally.llm import decontamination, language, mixing, personal_data, repetition, simhash, token_counts, token_files, toxicity
from clicktally.session import new_work_dir

DOCS = "doc_id long, text string, source string, row string"


def made_up_rows():
    """Odd texts, copies, and a column named like one that operators use inside; personal data is made up."""
    draw = random.Random(5)
    plain = lambda n: " ".join("".join(draw.choice("aeiounst") for _ in range(draw.randint(1, 6))) for _ in range(n))
    base = plain(120)
    texts = [None, "", " ", "!!", "The THAT the that", "a  b\n\n a b\tc é 日本語 x\x1cy", "go go go go " * 30, base, base, base + " end",
             "mail joe.b@mail.example.com or +1 (428) 555-5743, card 4539 1488 0343 6467, host 10.0.0.255 and 1.2.3.400",
             "word\n" * 60, plain(3000), "x" * 5000, "it's <|endoftext|> y'all 12%"] + [plain(draw.randint(1, 300)) for _ in range(40)]
    return [(i, text, draw.choice(["a", "b", None]), "kept") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_repetition_counts(docs, rows):
    found = by_id(repetition.repetition_measures(docs))
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
        longest = max((n for n in range(1, len(words)) if len(words) < 400
                       if max(Counter(tuple(words[k:k + n]) for k in range(len(words) - n + 1)).values()) > 1), default=0)
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        if len(words) < 400:
            assert row["longest_repeat"] == longest
    kept = repetition.keep_unrepetitive(docs)
    assert kept.schema == docs.schema
    assert {r["doc_id"] for r in kept.collect()} == {i for i, row in found.items() if row["kept"]}


def test_fingerprint_groups(docs, rows):
    found = by_id(simhash.near_duplicates(docs))
    prints = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[i]["fingerprint"] == f"{prints[i]:016x}"
    group = {i: i for i in prints}
    while True:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == group:
            break
        group = new
    assert {i: row["component_id"] for i, row in found.items()} == group
    kept = simhash.drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_texts_without_an_id_of_their_own_are_kept(spark):
    texts = ["one two three four", "red green blue", "sun moon", "north east south west"]
    docs = spark.createDataFrame([*zip([None, None, 7, 7], texts), (None, texts[0]), (8, texts[2])], "doc_id long, text string")
    assert sorted(r["text"] for r in simhash.drop_near_duplicates(docs).collect()) == sorted(texts)


def test_full_buckets_are_dealt_out_again(spark, monkeypatch):
    draw = random.Random(1)
    centre = draw.getrandbits(64)
    prints = sorted({centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 6))) for _ in range(1500)})
    monkeypatch.setattr(simhash, "_FULL", 200)
    links = simhash.fingerprint_links(spark.createDataFrame([(simhash._signed(p),) for p in prints], "a long")).collect()
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in links:
        parent[root(a % (1 << 64))] = root(b % (1 << 64))
    values = np.array(prints, np.uint64)
    for k, value in enumerate(values):
        for other in np.flatnonzero(np.bitwise_count(values ^ value) <= 3):
            assert root(prints[k]) == root(prints[other])


@pytest.mark.parametrize("block_bytes", [1_000_000, 300])
def test_benchmark_hits(spark, docs, rows, block_bytes):
    text = {i: t for i, t, *_ in rows}
    items = [("1", text[12][100:400]), ("2", "THE that"), ("3", None), ("4", "..."), ("5", text[7]), ("5b", text[7][:90]), ("6", "é 日本語 X")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = defaultdict(set)
    for item, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            phrases[tuple(w[k:k + 10])].add(item)
    found = by_id(decontamination.benchmark_hits(docs, benchmark, block_bytes=block_bytes))
    for i, t in text.items():
        w, hit, held = words(t), set(), set()
        for phrase, holders in phrases.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k:k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    held |= holders
        assert (found[i]["n_words"], found[i]["n_hit"], list(found[i]["items"])) == (len(w), len(hit), sorted(held)), i
    clean = decontamination.drop_contaminated(docs, benchmark, block_bytes=block_bytes)
    assert sorted(r["doc_id"] for r in clean.collect()) == [i for i in sorted(text) if not found[i]["n_hit"]]


def test_benchmark_hits_of_rows_that_share_an_id(spark):
    draw = random.Random(4)
    passages = [" ".join("".join(draw.choices("aeiounst", k=5)) for _ in range(12)) for _ in range(6)]
    benchmark = spark.createDataFrame([(str(k), p) for k, p in enumerate(passages)], "item_id string, text string")
    texts = [passages[0], f"some {passages[1]} {passages[2]}", "clean", None, passages[3], passages[3]]
    docs = spark.createDataFrame([(i, text) for i in (None, 7) for text in texts], "doc_id long, text string")
    whole, parts = (sorted(map(repr, decontamination.benchmark_hits(docs, benchmark, block_bytes=size).collect())) for size in (1_000_000, 100))
    assert len(whole) == 12 and parts == whole


def test_token_files_round_trip(spark, docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    out = new_work_dir(spark, "token-test")
    token_files.write_token_files(docs, out, path)
    lists, sums, start = by_id(token_files.token_lists(spark, out)), by_id(token_files.token_checksums(spark, out)), 0
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (lists[i]["start"], lists[i]["n_tokens"], lists[i]["ids"]) == (start, len(ids), ids)
        assert sums[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_white_space_at_the_end_of_a_text_stays_there():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.ChunkEncoder(file.read())
    texts = [f"word{end}" for end in ("\n", "\n\n", " ", "\t", " \u3000", " x\n")]
    # So many that some come right after the ends above, whatever order the encoder takes.
    texts += [f"one\n\n{a}{b}" for a in "abcdefghijklmnopqrst" for b in "aeiounst"]
    parts = [text.encode() for text in texts]
    ids, ends = encoder.encode(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    for text, found in zip(texts, np.split(ids, ends)):
        assert found.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [2], text


def test_packing_of_all_widths():
    ranks = np.concatenate([np.random.default_rng(k).integers(0, 1 << k, 37) for k in range(1, 33)])
    bounds = np.array([0, 0, 1, 5, 9, 9, 100, len(ranks)])
    control, _, data, _ = token_files.encode_ranks(ranks, bounds)
    assert (token_files.decode_ranks(control, data, np.diff(bounds)) == ranks).all()


def test_mixture_meets_its_targets(spark, docs, rows):
    totals = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 50), (None, 10), ("d", 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(totals).collect()}
    # Weights a 1, b 2, c 3, d 1, null 2; a, c and null are full at three times their size, b takes the rest.
    assert found == pytest.approx({"a": 300, "b": 680, "c": 150, "d": 0, None: 30})
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    sizes = mixing.document_sizes(docs)
    taken = {r["doc_id"]: r["copies"] for r in mixing.copies_taken(sizes, mixing.mixing_rates(sizes)).collect()}
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({i: n for i, n in taken.items() if n})
    assert max(taken.values()) <= 3


def test_personal_data(docs):
    row = by_id(personal_data.personal_data(docs))[10]
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (1, 1, 1, 1)
    assert row["spans"].split(",")[0] == "email:5:27"


def test_token_counts_agree_with_the_tokenizer(docs, rows):
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    found = by_id(token_counts.token_counts(docs, vocabulary))
    assert {i: r["n_tokens"] for i, r in found.items()} == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows}


def test_languages_are_told_apart(spark):
    draw = random.Random(2)
    kinds = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["sch", "ein", "er", "ung"]}
    text = lambda lang: " ".join("".join(draw.choices(kinds[lang], k=3)) for _ in range(20))
    known = spark.createDataFrame([(text(lang), lang) for lang in kinds for _ in range(20)] + [(None, "xx"), ("a", None)], "text string, lang string")
    tested = spark.createDataFrame([(k, text("xx" if k % 2 else "yy")) for k in range(30)] + [(90, None), (91, "12 !")], "doc_id long, text string")
    found = by_id(language.identify_language(tested, language.learn_prototypes(known)))
    assert all(found[k]["lang_pred"] == ("xx" if k % 2 else "yy") for k in range(30))
    assert [found[k]["lang_pred"] for k in (90, 91)] == ["und", "und"]


def test_stretched_insults_stay_close():
    machine = toxicity.train([b"idiot", b"moron"], [b"table", b"window", b"garden", b"letter", b"morning"])
    words = [b"idiot", b"idiiot", b"mooron", b"table", b"garden"]
    assert (machine.decide(words) > 0).tolist() == [True, True, True, False, False]
    assert toxicity.words_of(b"some I d i o t here, an id.iot!") == [b"some", b"idiot", b"here", b"an", b"idiot"]


def test_toxicity_scores_do_not_depend_on_the_sample(spark):
    # Made-up texts: two thirds of the toxic ones hold the made-up insult, the others look like clean ones.
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("aeiounst") for _ in range(5))
    rows = [(k, f"{word()} {'blorfwig' if k < 40 else word()} {word()}", int(k < 60)) for k in range(1260)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    every, some = (toxicity.learn_insults(docs, labels, most_documents=most) for most in (10_000, 100))
    assert every.document[3] != toxicity.NO_INSULTS.document[3] and some.document[3] != toxicity.NO_INSULTS.document[3]
    assert some.document[0] == pytest.approx(every.document[0], abs=0.5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    for found in (repetition.repetition_measures(none), simhash.near_duplicates(none), decontamination.benchmark_hits(none, benchmark),
                  mixing.mix_sources(none), personal_data.personal_data(none), language.identify_language(none, {}),
                  toxicity.toxicity_scores(none, toxicity.NO_INSULTS)):
        assert found.collect() == []
    out = new_work_dir(spark, "token-test")
    token_files.write_token_files(none, out, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_files.token_checksums(spark, out).collect() == []
