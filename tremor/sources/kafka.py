"""The event topic on a Kafka broker: reads and writes through Spark's Kafka connector.

The connector jar (``spark-sql-kafka-0-10``) must be on the classpath. Offline,
the same records live in Parquet with the connector's columns (see ``tables``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def read_topic(spark: SparkSession, bootstrap: str, topic: str, starting: str | dict = "earliest",
               streaming: bool = True, min_partitions: int | None = None,
               options: dict | None = None) -> DataFrame:
    """Records of ``topic``; ``starting`` is "earliest", "latest" or {partition: offset}.

    A restarted stream resumes from its checkpoint, which takes precedence over
    ``starting`` as Spark's Kafka source defines. Offsets that the broker has lost fail the read.
    """
    reader = spark.readStream if streaming else spark.read
    if isinstance(starting, dict):
        starting = json.dumps({topic: {str(p): int(o) for p, o in starting.items()}})
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_topic(records: DataFrame, bootstrap: str, topic: str, checkpoint: str | None = None):
    """Publish ``key``/``value`` columns; batch frames write once, streams append."""
    if records.isStreaming:
        return (records.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap)
                .option("topic", topic)
                .option("checkpointLocation", checkpoint)
                .start())
    (records.write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap)
     .option("topic", topic)
     .save())
    return None
