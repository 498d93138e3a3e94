"""Sinks: printing results, and writing keyed records and result records to folders."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _print_rows(rows) -> None:
    for row in rows:
        print(row, flush=True)


def print_results(df: DataFrame):
    """Print every result row: tasks print their own rows to their output, a stream uses the console sink."""
    if df.isStreaming:
        return df.writeStream.format("console").option("truncate", "false").option("numRows", 2**31 - 1).start()
    df.foreachPartition(_print_rows)
    return None


def append_missing(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` the Parquet folder ``path`` does not hold yet.

    Running a job again into the same folder so adds nothing, and nothing is overwritten.
    Repeated rows within ``df`` are all kept.
    """
    try:
        written = df.sparkSession.read.schema(df.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        written = written.select([F.col(k).alias(f"written_{k}") for k in keys]).distinct()
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"written_{k}")) for k in keys])
        df = df.join(written, same, "left_anti")
    df.write.mode("append").parquet(path)


def write_batch_idempotent(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``batch_id=<n>``; a replayed batch overwrites its own folder.

    Used from ``foreachBatch``: Spark may re-run the last batch after a failure, and
    overwriting its folder keeps the output exactly-once.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What ``write_batch_idempotent`` wrote to ``path``, all micro-batches together."""
    return spark.read.schema(schema).parquet(path).drop("batch_id")
