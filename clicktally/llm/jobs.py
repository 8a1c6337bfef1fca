"""The operators applied to whole tables: each job takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm import (decontamination, importance, language, mixing, personal_data, repeated_passages, repetition,
                            search, sharding, simhash, token_counts, token_files, toxicity)
from clicktally.session import new_work_dir
from clicktally.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(parts: int):
    """A fold of documents that depends on their id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that occurs twice in the corpus; give what is left of each document."""
    found = repeated_passages.remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in id order and read back each one's place, size and checksum."""
    out = new_work_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), out, _tokenizer("byte_bpe_50k.json"))
    return token_files.token_checksums(spark, out)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and from which items."""
    found = decontamination.benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each document repeats itself and decide whether it is kept."""
    found = repetition.repetition_measures(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                        "n_covered_words", "longest_repeat")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints differ in at most three bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture with target weights takes from each document."""
    sizes = mixing.document_sizes(read_table(spark, folder, "documents"))
    return (mixing.copies_taken(sizes, mixing.mixing_rates(sizes))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List the personal data in each document."""
    return personal_data.personal_data(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from profiles of three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(4) == 2
    prototypes = language.learn_prototypes(docs.where(~held_out))
    return (language.identify_language(docs, prototypes)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def toxicity_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, learning from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(5) == 0
    scorer = toxicity.learn_insults(docs, read_table(spark, folder, "labels").where(~held_out))
    return (toxicity.toxicity_scores(docs, scorer)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens under a unigram vocabulary."""
    vocabulary = token_counts.read_vocabulary(_tokenizer("piece_bpe_32k.model"))
    return token_counts.token_counts(read_table(spark, folder, "documents"), vocabulary)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the quarter of the documents whose word pairs are most like those of the benchmark."""
    docs = read_table(spark, folder, "documents")
    gains = importance.bucket_gains(importance.bucket_counts(docs), importance.bucket_counts(read_table(spark, folder, "benchmark")))
    return importance.draw(importance.document_weights(docs, gains)).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 50 documents that match each benchmark item best."""
    return search.ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to eight shards of near equal bytes, each with its place in its shard."""
    slot_map = sharding.SlotMap(spark, new_work_dir(spark, "slot-map"))
    found = sharding.balanced_shards(read_table(spark, folder, "documents"), 8, slot_map)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
