"""Message topics on Kafka: publish text messages and read them as a stream.

The Spark Kafka connector must be on the classpath.  Messages are unkeyed; the
value is the UTF-8 text, unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Topic:
    """A topic and the servers that hold it."""

    name: str
    servers: str


def as_messages(df: DataFrame, value: str) -> DataFrame:
    """One message per row: the text of column ``value``."""
    return df.select(F.col(value).cast("string").alias("value"))


def publish(messages: DataFrame, topic: Topic) -> None:
    """Publish every row's ``value`` as one unkeyed message."""
    (messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", topic.servers)
     .option("topic", topic.name).save())


def read_stream(spark: SparkSession, topic: Topic, starting: str = "latest") -> DataFrame:
    """The topic's messages as a stream with one ``value`` column.

    The first run starts at ``starting``; later ones go on from the checkpoint.
    """
    return as_messages(spark.readStream.format("kafka").option("kafka.bootstrap.servers", topic.servers)
                       .option("subscribe", topic.name).option("startingOffsets", starting).load(), "value")
