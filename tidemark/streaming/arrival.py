"""Arrival order: streaming sources with positions, and the row watermark.

The watermark a row sees is the largest event time among all rows that
arrived before it.  Within a micro-batch it is an exclusive running maximum
in arrival order, computed as a distributed scan: per-block maxima, a prefix
maximum over the (few) blocks, and a running maximum inside each block.  The
maximum of earlier batches seeds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import SCHEMAS

BLOCK_ROWS = 1 << 20


def arrival_stream(spark: SparkSession, folder: str, name: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``folder`` with arrival positions.

    The table is one file or more, or a folder of part files.  Files are taken
    oldest first; among those of the same time shorter names come first, so
    that part 2 is before part 10.  Within a file rows arrive in stored order.
    Adds ``_src`` (file modification time and path) and ``_pos`` (row index
    in the file).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
    path = F.col("_metadata.file_path")
    return df.select(
        *SCHEMAS[name].fieldNames(),
        F.concat(F.lpad(F.unix_micros(F.col("_metadata.file_modification_time"))
                        .cast("string"), 20, "0"),
                 F.lpad(F.length(path).cast("string"), 5, "0"), path).alias("_src"),
        F.col("_metadata.row_index").alias("_pos"))


def with_prior_max(df: DataFrame, value: str, prior: int | None,
                   out: str = "_m") -> DataFrame:
    """Add ``out``: the largest ``value`` of the rows before each row in
    arrival order ``(_src, _pos)``, or of earlier batches (``prior``)."""
    blocked = df.withColumn("_blk", F.floor(F.col("_pos") / F.lit(BLOCK_ROWS)))
    blocks = blocked.groupBy("_src", "_blk").agg(F.max(value).alias("_bmax"))
    before = Window.orderBy("_src", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_src", "_blk", F.max("_bmax").over(before).alias("_before"))
    # One row per million input rows; adaptive execution broadcasts it once
    # its measured size is under the broadcast threshold.
    joined = blocked.join(blocks, ["_src", "_blk"])
    inside = Window.partitionBy("_src", "_blk").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, -1)
    seed = F.lit(prior).cast("bigint")
    return joined.withColumn(out, F.greatest(seed, F.col("_before"),
                                             F.max(value).over(inside))) \
        .drop("_blk", "_before")
