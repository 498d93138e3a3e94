"""Places of rows in a global order, without a task that sees the whole order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tremor.session import new_work_dir


def with_positions(spark: SparkSession, rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position``, the place from 0 of a row in its ``group`` by ascending ``order``, and ``total``.

    Rows are range-partitioned, sorted and written with their number, so a group of any size spreads
    over many tasks; one row per group and task then tells where each part starts. Nulls come first, a
    null group is a group, and rows equal in ``order`` follow one another in any order.
    """
    path = new_work_dir(spark, "positions")
    (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
     .withColumn("row_number", F.monotonically_increasing_id())
     .write.mode("overwrite").parquet(path))
    placed = spark.read.schema(StructType([*rows.schema, StructField("row_number", LongType())])).parquet(path)
    part = F.shiftright("row_number", 33).alias("part")
    parts = placed.groupBy(group, part).agg(F.min("row_number").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col(group).alias("part_group"), "part", (before - F.col("first")).alias("shift"),
                         F.sum("n").over(whole).alias("total"))
    same = placed[group].eqNullSafe(parts["part_group"]) & (F.shiftright(placed["row_number"], 33) == parts["part"])
    return (placed.join(parts, same).withColumn("position", F.col("row_number") + F.col("shift"))
            .drop("row_number", "part_group", "part", "shift"))
