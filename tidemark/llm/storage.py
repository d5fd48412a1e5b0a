"""Tables read by the corpus jobs, and intermediate results kept between stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tidemark.session import new_job_dir
from tidemark.sources.sinks import written


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def named(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns of documents that have a ``doc_id``.

    Results are told apart by it, so the corpus jobs leave rows without one out.
    """
    return docs.filter("doc_id is not null").select("doc_id", *columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared job folder and read it back.

    Later plans start from the written files, so a lost executor costs a
    re-read and never a recomputation of everything before it.
    """
    return written(df, new_job_dir(df.sparkSession, name))
