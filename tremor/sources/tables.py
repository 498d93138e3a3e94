"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremor.schemas import FEED_MESSAGE_SCHEMA, LOG_RECORD_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, of which the last counts; else such messages would be refused."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed event topic landed as Parquet with the columns of Spark's Kafka source."""
    accept_repeated_keys(spark)
    return read_table(spark, base_dir, "event_log")


def read_feed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw feed messages as received: ``msg_id``, ``received_at``, ``payload``."""
    accept_repeated_keys(spark)
    return read_table(spark, base_dir, "feed_messages")


def stream_files(spark: SparkSession, source_dir: str, schema, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files landed in ``source_dir``, or only of its table ``glob``.

    The table may be one file or a folder of part files: a pattern as the source's path
    covers both. Files arriving later become new micro-batches, oldest first.
    """
    accept_repeated_keys(spark)
    reader = spark.readStream.schema(schema)
    if glob:
        source_dir = f"{source_dir.rstrip('/')}/{glob[:-1]}[{glob[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def stream_event_log(spark: SparkSession, source_dir: str, glob: str | None = "event_log.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_files(spark, source_dir, LOG_RECORD_SCHEMA, glob, max_files_per_trigger)


def stream_feed_messages(spark: SparkSession, source_dir: str, glob: str | None = "feed_messages.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_files(spark, source_dir, FEED_MESSAGE_SCHEMA, glob, max_files_per_trigger)
