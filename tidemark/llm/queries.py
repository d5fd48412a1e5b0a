"""Corpus jobs over a folder of tables: ``(spark, base) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.collocations import collocations
from tidemark.llm.contamination import find_contamination
from tidemark.llm.host_reputation import Rule, filter_urls
from tidemark.llm.language_id import predict_language
from tidemark.llm.line_repeats import remove_repeated_lines
from tidemark.llm.near_duplicates import group_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import judge_quality
from tidemark.llm.relative_parse import remove_copied_passages
from tidemark.llm.run_index import remove_repeated_bytes
from tidemark.llm.shards import assign_shards
from tidemark.llm.storage import read_table
from tidemark.llm.suffix_tree import score_texts

URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]
END_ID = 2


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder`` (by default that in ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def id_remainder(divisor: int) -> Column:
    """Which of ``divisor`` folds a document belongs to, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    return judge_quality(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's address judged by rules and host reputation.

    A page's address ends with the number of the document it shows; pages of
    labelled documents count as bad if those are toxic or of low quality.
    """
    pages = read_table(spark, base, "pages").select("page_id", "url")
    labels = read_table(spark, base, "labels").select(
        "doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    number = F.regexp_extract("url", r"/(\d{1,18})(?:\.html)?/?(?:[?#].*)?$", 1)
    outcomes = pages.filter(number != "").select("page_id", number.cast("long").alias("doc_id")).join(labels, "doc_id")
    return filter_urls(pages, outcomes, URL_RULES)


def shard_plan(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    rows = assign_shards(read_table(spark, base, "documents"), n_shards=24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    packed = pack_documents(read_table(spark, base, "documents"), tokenizer_definition(), END_ID)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def language_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document; one fold of four is held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(4) == 2
    return predict_language(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    return remove_repeated_bytes(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def copied_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without 13-word sequences of earlier ones."""
    return remove_copied_passages(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return group_near_duplicates(read_table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage."""
    return find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every text's log probability; one fold of seven is held out of the model."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return score_texts(docs, id_remainder(7) == 2)


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 best phrases of two to four words in each language."""
    return collocations(read_table(spark, base, "documents"))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without lines that later documents share."""
    return remove_repeated_lines(read_table(spark, base, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
