"""The whole corpus pipeline and the folds of the learned operators, on made-up tables."""

import os
import random
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clicktally.llm import jobs
from clicktally.llm.token_files import END_ID

FIELDS = "doc_id long, text string, lang string, source string, n_chars long"


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean texts, exact and near copies, repetitive, short and contaminated ones."""
    draw = random.Random(21)
    words = ["".join(draw.choice("aeiounstrl") for _ in range(draw.randint(2, 8))) for _ in range(3000)]
    plain = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passage, copied = plain(40), plain(400)
    near = copied.split()
    near[200] = "changed"
    texts = {"clean": [plain(draw.randint(80, 300)) for _ in range(60)], "copy": [copied] * 4 + [" ".join(near)],
             "repetitive": [plain(9) + " buy this now today" * 60, (plain(30) + " ") * 5], "short": ["too short", "", None],
             "leaked": [f"{plain(90)} {passage} {plain(90)}"]}
    rows = [(kind, text) for kind, some in texts.items() for text in some]
    draw.shuffle(rows)
    folder = str(tmp_path_factory.mktemp("corpus"))
    save(spark, folder, "documents", [(k, text, "xx", draw.choice("ab"), len(text or "")) for k, (_, text) in enumerate(rows)], FIELDS)
    save(spark, folder, "benchmark", [("item", passage), ("other", plain(30))], "item_id string, text string")
    return folder, {k: (kind, text) for k, (kind, text) in enumerate(rows)}


def test_pipeline_keeps_clean_documents_once(spark, corpus):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    kept = Counter(rows[r.doc_id][0] for r in docs.collect())
    assert kept == {"clean": 60, "copy": 1}


def test_pipeline_writes_the_tokens_of_what_is_left(spark, corpus):
    folder, rows = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    start = 0
    for r in found:
        ids = tokenizer.encode(rows[r.doc_id][1], add_special_tokens=False).ids + [END_ID]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert {rows[r.doc_id][0] for r in found} <= {"clean", "copy"} and len(found) > 30


def test_held_out_labels_are_never_learned(spark, tmp_path):
    draw = random.Random(9)
    kinds = {"xx": "kalomitu", "yy": "schengr"}
    rows = []
    for k in range(200):
        lang = draw.choice("xy") * 2
        rows.append((k, " ".join("".join(draw.choices(kinds[lang], k=4)) for _ in range(15)), lang, "a", 0))
    fold = lambda k, parts: zlib.crc32(str(k).encode()) % parts
    results = []
    for wrong in (False, True):
        # In the second table, every held-out label is wrong.
        folder = f"{tmp_path}/{wrong}"
        save(spark, folder, "documents", [(k, text, "zz" if wrong and fold(k, 4) == 2 else lang, *rest) for k, text, lang, *rest in rows], FIELDS)
        save(spark, folder, "labels", [(k, 1, int((lang == "xx") != (wrong and fold(k, 5) == 0))) for k, _, lang, *_ in rows], "doc_id long, quality int, toxic int")
        langs = {r.doc_id: (r.held_out, r.lang_pred, r.score) for r in jobs.document_languages(spark, folder).collect()}
        toxic = {r.doc_id: (r.held_out, r.score) for r in jobs.toxicity_predictions(spark, folder).collect()}
        assert {k: v[0] for k, v in langs.items()} == {k: fold(k, 4) == 2 for k in range(200)}
        assert {k: v[0] for k, v in toxic.items()} == {k: fold(k, 5) == 0 for k in range(200)}
        results.append((langs, toxic))
    assert results[0] == results[1]
    assert all(results[0][0][k][1] == lang for k, _, lang, *_ in rows)
