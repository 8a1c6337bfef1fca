"""Turn raw documents into token files for training.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last one writes the token files and lists what they hold.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clicktally.llm.decontamination import drop_contaminated
from clicktally.llm.mixing import mix_sources
from clicktally.llm.repetition import keep_unrepetitive
from clicktally.llm.simhash import drop_near_duplicates
from clicktally.llm.token_files import token_checksums, write_token_files
from clicktally.session import new_work_dir
from clicktally.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return keep_unrepetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mix_sources(docs)


def token_output(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and read back each document's place, size and checksum."""
    out = new_work_dir(spark, "pipeline-tokens")
    write_token_files(docs, out, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_checksums(spark, out)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        stored = new_work_dir(spark, "pipeline-stage")
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return STAGES[-1][1](spark, docs, folder)
