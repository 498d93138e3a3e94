"""Exact percentiles per group, without holding a group in one place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.session import new_work_dir

#: Parts into which the rows of one group are split to meet what is known about the group.
SALTS = 32


def _meet(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    """Join ``rows`` to the few rows of ``groups``, with each group spread over ``SALTS`` tasks."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    spread = rows.withColumn("_salt", F.pmod(F.xxhash64("_value"), F.lit(SALTS)).cast("int"))
    return spread.join(groups.withColumn("_salt", salts), [*on, "_salt"]).drop("_salt")


def _values_at(counts: DataFrame, ranks: dict[str, Column]) -> DataFrame:
    """The values at ``ranks`` (columns of the group's size ``n``) of groups given as ``_key, _range, _value, _count``.

    Counts per range show which ranges hold the ranks, and only those are put in order.
    """
    ranges = counts.groupBy("_key", "_range").agg(F.sum("_count").alias("_held"), F.max("_value").alias("_largest"))
    group = Window.partitionBy("_key")
    ranges = (ranges.withColumn("n", F.sum("_held").over(group)).withColumn("largest", F.max("_largest").over(group))
                    .withColumn("_upto", F.sum("_held").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)))
                    .withColumn("_before", F.col("_upto") - F.col("_held")))
    holds = [(F.col("_before") < rank) & (F.col("_upto") >= rank) for rank in ranks.values()]
    ranges = ranges.where(reduce(lambda a, b: a | b, holds)).select("_key", "_range", "n", "largest", "_before")

    in_order = Window.partitionBy("_key", "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = _meet(counts, ranges, ["_key", "_range"]).withColumn("_rank", F.col("_before") + F.sum("_count").over(in_order))
    reached = [F.min(F.when(F.col("_rank") >= rank, F.col("_value"))).alias(name) for name, rank in ranks.items()]
    return (ranked.groupBy("_key").agg(F.first("n").alias("n"), *reached, F.first("largest").alias("largest"))
                  .select("_key.*", "n", *ranks, "largest"))


def _rank(percent: int) -> Column:
    return F.floor((F.col("n") * percent + 99) / 100)


def _value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    return (df.where(F.col(value).isNotNull()).groupBy(F.struct(*keys).alias("_key"), F.col(value).alias("_value"))
              .agg(F.count(F.lit(1)).alias("_count")))


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int],
                      span: int = 1_000_000) -> DataFrame:
    """Per group: ``n``, a column per entry of ``percents``, and the largest value as ``largest``.

    For whole numbers. A percentile is the smallest value of the group that at least that share of its
    values does not exceed. Equal values are counted first, and then sorted into ranges of ``span``
    values, so a range has at most ``span`` distinct values however large the group is.
    Null values are ignored, and groups without a value are absent.
    """
    path = new_work_dir(df.sparkSession, "value-counts")
    counts = _value_counts(df, keys, value).withColumn("_range", F.floor(F.col("_value") / F.lit(span)))
    counts.write.mode("overwrite").parquet(path)  # read twice below, where ``df`` may be costly
    counts = df.sparkSession.read.schema(counts.schema).parquet(path)
    return _values_at(counts, {name: _rank(p) for name, p in percents.items()})


def exact_percentiles_of_doubles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int],
                                 accuracy: int = 10_000) -> DataFrame:
    """As ``exact_percentiles``, for any numbers, with the mean of the two middle values as ``median``.

    A sketch of each group gives two bounds close to every percentile, with a few ``accuracy``-ths of the group's
    values between them. The values outside are only counted. Should a bound miss its percentile, the
    counts show that, and the range that does hold it is put in order instead: the result is exact in any case.
    """
    path = new_work_dir(df.sparkSession, "values")
    kept = df.where(F.col(value).isNotNull()).select(*keys, value)
    kept.write.mode("overwrite").parquet(path)
    kept = df.sparkSession.read.schema(kept.schema).parquet(path)

    near = sorted({min(max(p / 100 + side * 2 / accuracy, 0.0), 1.0) for p in {50, *percents.values()} for side in (-1, 1)})
    cuts = kept.groupBy(F.struct(*keys).alias("_key")).agg(F.percentile_approx(value, near, accuracy).alias("_cuts"))
    below = sum((F.when(F.col("_value") > F.get("_cuts", i), 1).otherwise(0) for i in range(len(near))), F.lit(0))
    counts = _meet(_value_counts(kept, keys, value), cuts, ["_key"]).withColumn("_range", below).drop("_cuts")
    ranks = {"_low": _rank(50), "_high": F.floor(F.col("n") / 2) + 1} | {name: _rank(p) for name, p in percents.items()}
    middle = F.col("_low") / 2 + F.col("_high") / 2  # halves first: the sum of two large values may overflow
    return _values_at(counts, ranks).select(*keys, "n", middle.alias("median"), *percents, "largest")
