"""Writing results: tables, and one table per branch of a result."""

from __future__ import annotations

from pyspark.sql import DataFrame

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_branches(df: DataFrame, path: str, by: str = "status",
                   mode: str = "overwrite") -> None:
    """Write a result with its branch column as a partition folder
    (``path/status=matched/...``), so each branch reads as its own table."""
    df.write.mode(mode).partitionBy(by).parquet(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a new table at ``path`` and read it back.

    What was shuffled for it is freed once it is written, so that the steps of
    a long job don't add up on the executors' disks.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
