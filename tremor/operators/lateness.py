"""Lateness against a zero-delay watermark, in arrival (offset) order within a log partition.

The watermark of a record is the largest event time among records of the same
partition at lower offsets. A partition can be very large, so offsets are cut
into fixed-size chunks: a running maximum inside each chunk, combined with the
maximum of all earlier chunks taken from a small per-chunk table (a segmented scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION_KEY = ["topic", "partition"]


def with_watermark_before(df: DataFrame, time_col: str, chunk: int = 100_000) -> DataFrame:
    """Adds ``watermark_ts``: the max of ``time_col`` over rows of the same partition at lower offsets.

    The per-chunk table has one row per ``chunk`` offsets of each partition; adaptive
    execution broadcasts it when its measured size is under the broadcast threshold
    and falls back to a shuffle join otherwise.
    """
    rows = df.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk)))
    inside = Window.partitionBy(*PARTITION_KEY, "_chunk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_chunk", F.max(time_col).over(inside))
    per_chunk = rows.groupBy(*PARTITION_KEY, "_chunk").agg(F.max(time_col).alias("_chunk_max"))
    earlier = Window.partitionBy(*PARTITION_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.withColumn("_before", F.max("_chunk_max").over(earlier)).drop("_chunk_max")
    joined = rows.join(prefix, [*PARTITION_KEY, "_chunk"], "left")
    wm = F.greatest(F.col("_in_chunk"), F.col("_before"))
    return joined.withColumn("watermark_ts", wm).drop("_chunk", "_in_chunk", "_before")


def late_rows(df: DataFrame, time_col: str, out_time: str) -> DataFrame:
    """Rows whose ``time_col`` is below their watermark, with how far behind in microseconds."""
    marked = with_watermark_before(df, time_col)
    late = marked.where(F.col(time_col) < F.col("watermark_ts"))
    return late.select("topic", "partition", "offset", F.col(time_col).alias(out_time), "watermark_ts",
                       (F.unix_micros("watermark_ts") - F.unix_micros(time_col)).alias("behind_us"))
