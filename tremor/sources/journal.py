"""The journal: every raw message as received, partitioned by UTC receipt date, never edited.

Written by a checkpointed file-sink stream, so a stopped and restarted writer adds
each message exactly once. Replays read only the date partitions of a time range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.functions.times import utc_date

JOURNAL_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_date", T.DateType()),
])


def journal_rows(raw: DataFrame) -> DataFrame:
    """Raw messages with their receipt date; payloads unchanged, null and invalid ones included."""
    return raw.select("msg_id", "received_at", "payload",
                      utc_date(F.col("received_at")).alias("received_date"))


def write_journal(raw: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append ``raw`` (a stream of feed messages) to the journal at ``path``.

    The file sink commits each micro-batch in its metadata log, so restarting from
    ``checkpoint`` neither loses nor repeats a message. Returns the started query.
    """
    writer = (journal_rows(raw).writeStream.format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint)
              .partitionBy("received_date").outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    """The whole journal with its declared schema (the partition column is not inferred)."""
    return spark.read.schema(JOURNAL_SCHEMA).parquet(path)


def replay(spark: SparkSession, path: str, since: dt.datetime | None = None,
           until: dt.datetime | None = None) -> DataFrame:
    """Journal rows with ``since <= received_at < until`` (UTC), touching only the dates in range."""
    df = read_journal(spark, path)
    if since is not None:
        since = _utc(since)
        df = df.where((F.col("received_date") >= F.lit(since.date())) & (F.col("received_at") >= F.lit(since)))
    if until is not None:
        until = _utc(until)
        last_day = (until - dt.timedelta(microseconds=1)).date()
        df = df.where((F.col("received_date") <= F.lit(last_day)) & (F.col("received_at") < F.lit(until)))
    return df.select("msg_id", "received_at", "payload")


def _utc(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)
