"""Commit-once folders and small state files on any Hadoop file system.

A micro-batch may run again after a failure.  Its output is written to a
hidden temporary folder and renamed to its final name only if that name does
not exist yet, so a replayed batch never adds a second copy.  Names starting
with ``_`` are ignored by Spark's file listing, so half-written folders are
never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path`` (none if it doesn't exist)."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def _commit(spark: SparkSession, tmp: str, final: str) -> None:
    fs, src = _fs(spark, tmp)
    _, dst = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst) and not exists(spark, final):
        raise RuntimeError(f"could not commit {final}")


def write_once(df: DataFrame, folder: str, name: str, by: str | None = None,
               note: object = None) -> bool:
    """Write ``df`` as Parquet to ``folder/name`` unless it is already there.

    ``by`` names a partition column; ``note`` is stored with the rows, for
    :func:`read_note`.  Returns whether this call wrote the folder.
    """
    spark = df.sparkSession
    final = f"{folder}/{name}"
    if exists(spark, final):
        return False
    tmp = f"{folder}/_tmp-{name}-{uuid.uuid4().hex[:8]}"
    (df.write.partitionBy(by) if by else df.write).parquet(tmp)
    if note is not None:
        _write_text(spark, f"{tmp}/_note.json", json.dumps(note))
    _commit(spark, tmp, final)
    return True


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p)
    out.write(bytearray(text.encode()))
    out.close()


def write_note(spark: SparkSession, path: str, note: object) -> None:
    """Store a small value as JSON at ``path``, complete or not at all."""
    folder, name = path.rsplit("/", 1)
    tmp = f"{folder}/_tmp-{name}-{uuid.uuid4().hex[:8]}"
    _write_text(spark, tmp, json.dumps(note))
    _commit(spark, tmp, path)


def read_note(spark: SparkSession, path: str):
    """The value stored at ``path`` or with the rows of the folder ``path``, or None."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    if fs.getFileStatus(p).isDirectory():
        _, p = _fs(spark, f"{path}/_note.json")
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
