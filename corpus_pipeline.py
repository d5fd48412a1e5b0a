"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack.

Each stage takes the documents that the one before it left and returns what
remains of them; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import find_contamination
from tidemark.llm.near_duplicates import group_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import judge_quality
from tidemark.llm.queries import END_ID, tokenizer_definition
from tidemark.llm.run_index import remove_repeated_bytes
from tidemark.llm.storage import read_table, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.join(judge_quality(docs).filter("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    first = group_near_duplicates(docs).filter("doc_id = group_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without long strings that occur earlier in the corpus."""
    kept = remove_repeated_bytes(docs, as_text=True).select("doc_id", F.col("kept").alias("text"))
    cut = docs.drop("text", "n_chars").join(kept, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    leaks = find_contamination(docs, read_table(spark, base, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024."""
    return pack_documents(docs, tokenizer_definition(), END_ID)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
