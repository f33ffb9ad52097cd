"""Prepare a text corpus for training: good texts, without repeated lines, near copies and benchmark passages, as tokens.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), works
on all that the step before kept, and returns a DataFrame; ``run`` applies
them to the documents table and writes each step's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm import bpe, decontaminate, line_dedup, quality, simhash_dedup
from pagepulse.llm.corpus import read_corpus, stored
from pagepulse.plans.common import table_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality.keep_good_texts(docs, read_corpus(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that at least three documents share out of all but one; documents without text left stay, empty."""
    cleaned = line_dedup.remove_repeated_lines(docs, table_dir(spark, folder, "pipeline_line_index"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group."""
    groups = simhash_dedup.near_duplicate_groups(docs, shingle_words=3, most_bits=3)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    leaks = decontaminate.find_benchmark_passages(docs, read_corpus(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe.encode_texts(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet`` and return the tokens per document."""
    docs = read_corpus(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
