"""Counts, centres and epicenters of events, overall, per key and per event-time window.

All are built-in aggregates with partial (map-side) aggregation, so a hot key or a
crowded window is pre-combined in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.text import mean_six_decimals, nano_units
from tremor.functions.windows import (duration_us, index_start, sliding_indexes,
                                      tumbling_start, window_end)
from tremor.operators.percentiles import exact_percentiles_of_doubles


def mean_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), F.avg("x").alias("avg_x"), F.avg("y").alias("avg_y")]


def with_tumbling_window(df: DataFrame, time_col: str, size: str | int) -> DataFrame:
    """Adds ``window_start`` / ``window_end`` of the tumbling window holding ``time_col``."""
    size_us = duration_us(size)
    start = tumbling_start(F.col(time_col), size_us)
    return df.withColumn("window_start", start).withColumn("window_end", window_end(start, size_us))


def with_sliding_windows(df: DataFrame, time_col: str, size: str | int, slide: str | int) -> DataFrame:
    """One row per (input row, window holding it), with ``window_start`` / ``window_end``.

    Suits moderate overlap (size / slide up to a few dozen); for high overlap use
    ``tremor.plans.sliding``, which never materialises every window.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    k = F.explode(sliding_indexes(F.col(time_col), size_us, slide_us)).alias("_k")
    out = df.select("*", k)
    start = index_start(F.col("_k"), slide_us)
    return (out.withColumn("window_start", start)
               .withColumn("window_end", window_end(start, size_us)).drop("_k"))


def tumbling_aggregate(df: DataFrame, keys: Sequence[str], time_col: str, size: str | int,
                       aggs: Sequence[Column]) -> DataFrame:
    w = with_tumbling_window(df, time_col, size)
    return w.groupBy(*keys, "window_start", "window_end").agg(*aggs)


def sliding_aggregate(df: DataFrame, keys: Sequence[str], time_col: str, size: str | int,
                      slide: str | int, aggs: Sequence[Column]) -> DataFrame:
    w = with_sliding_windows(df, time_col, size, slide)
    return w.groupBy(*keys, "window_start", "window_end").agg(*aggs)


def window_counts(df: DataFrame, keys: Sequence[str] = ("action",), time_col: str = "record_ts",
                  size: str | int = "5 milliseconds", slide: str | int | None = "2 milliseconds") -> DataFrame:
    """Records per key and window; ``slide=None`` means tumbling windows."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if slide is None or duration_us(slide) == duration_us(size):
        out = tumbling_aggregate(df, keys, time_col, size, aggs)
    else:
        out = sliding_aggregate(df, keys, time_col, size, slide, aggs)
    return out.select(*keys, "window_start", "window_end", "n")


def mean_coordinates(pts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Planar mean of x and y, with the number of points.

    With no keys the result is always exactly one row: an empty input gives
    ``n = 0`` and null means. Longitudes are averaged as plain numbers, so a
    cluster straddling 180 degrees averages near 0.
    """
    if keys:
        return pts.groupBy(*keys).agg(*mean_aggs()).select(*keys, "n", "avg_x", "avg_y")
    return pts.agg(*mean_aggs())


def window_centroid(pts: DataFrame, time_col: str = "record_ts", size: str | int = "30 minutes") -> DataFrame:
    """Mean coordinates of all points in each tumbling window."""
    out = tumbling_aggregate(pts, [], time_col, size, mean_aggs())
    return out.select("window_start", "window_end", "n", "avg_x", "avg_y")


def positive_weight(weight: Column) -> Column:
    """A weight counts only when positive; null and non-positive weights give none."""
    return F.when(weight > 0, weight)


def epicenter_aggs(weight: str = "mag", count_col: Column | None = None) -> list[Column]:
    """Aggregates of a weighted centre: n, weight_sum and sum(w*x)/sum(w), likewise y."""
    w = positive_weight(F.col(weight))
    wsum = F.sum(w)
    return [
        (count_col if count_col is not None else F.count(F.lit(1))).alias("n"),
        F.coalesce(wsum, F.lit(0.0)).alias("weight_sum"),
        F.try_divide(F.sum(w * F.col("x")), wsum).alias("epicenter_x"),
        F.try_divide(F.sum(w * F.col("y")), wsum).alias("epicenter_y"),
    ]


def window_epicenter(pts: DataFrame, weight: str = "mag", time_col: str = "record_ts",
                     size: str | int = "30 minutes") -> DataFrame:
    """Weighted centre of each tumbling window: sum(w*x)/sum(w), likewise y.

    Equal weights give the plain mean; a window without positive weight gets null
    coordinates and ``weight_sum = 0``.
    """
    out = tumbling_aggregate(pts, [], time_col, size, epicenter_aggs(weight))
    return out.select("window_start", "window_end", "n", "weight_sum", "epicenter_x", "epicenter_y")


def window_median_center(pts: DataFrame, time_col: str = "record_ts", size: str | int = "30 minutes",
                         exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Median x and y per tumbling window, each taken separately.

    ``exact`` gives the middle value, or the mean of the two middle values for even n, and holds no window
    in one task; otherwise ``percentile_approx`` with bounded memory, as a stream requires.
    """
    bounds = ["window_start", "window_end"]
    if exact:
        axes = F.explode(F.array(*[F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("value")) for axis in ("x", "y")]))
        values = with_tumbling_window(pts, time_col, size).select(*bounds, axes.alias("v")).select(*bounds, "v.axis", "v.value")
        medians = exact_percentiles_of_doubles(values, [*bounds, "axis"], "value", {}, accuracy)
        return medians.groupBy(*bounds).agg(F.max("n").alias("n"), *[
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(f"median_{axis}") for axis in ("x", "y")])
    aggs = [F.count(F.lit(1)).alias("n"),
            F.percentile_approx("x", 0.5, accuracy).alias("median_x"),
            F.percentile_approx("y", 0.5, accuracy).alias("median_y")]
    return tumbling_aggregate(pts, [], time_col, size, aggs).select(*bounds, "n", "median_x", "median_y")


def window_distinct_events(typed: DataFrame, time_col: str = "record_ts", size: str | int = "30 minutes",
                           exact: bool = True, rsd: float = 0.02) -> DataFrame:
    """Records and distinct earthquake ids per tumbling window (null ids skipped)."""
    with_id = typed.where(F.col("id").isNotNull())
    distinct = F.count_distinct("id") if exact else F.least(F.approx_count_distinct("id", rsd), F.count(F.lit(1)))
    out = tumbling_aggregate(with_id, [], time_col, size,
                             [F.count(F.lit(1)).alias("n_records"), distinct.alias("n_events")])
    return out.select("window_start", "window_end", "n_records", "n_events")


def describe_means(typed: DataFrame, time_col: str = "record_ts", size: str | int = "30 minutes") -> DataFrame:
    """Readable text for each window's mean and for the overall mean.

    Every window with a decodable record gets a row (``kind = window``), plus one
    ``overall`` row with null bounds. Means are over located points only and are
    printed with exactly six decimals; a window without points says so.
    """
    point = (F.abs("x") < F.lit(float("inf"))) & (F.abs("y") < F.lit(float("inf")))
    aggs = [F.count(F.when(point, 1)).alias("n"),
            F.sum(F.when(point, nano_units(F.col("x")))).alias("sx"),
            F.sum(F.when(point, nano_units(F.col("y")))).alias("sy")]
    text = F.when(F.col("n") == 0, F.lit("No coordinates in the window")).otherwise(
        F.concat(F.lit("Average: ("), mean_six_decimals(F.col("sx"), F.col("n")), F.lit(", "),
                 mean_six_decimals(F.col("sy"), F.col("n")), F.lit(")")))
    # One pass over the events: the overall row sums the (small, exact) per-window sums.
    sums = tumbling_aggregate(typed, [], time_col, size, aggs).persist()
    per_window = sums.select(F.lit("window").alias("kind"), "window_start", "window_end", text.alias("text"))
    total = sums.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"))
    overall = total.select(F.lit("overall").alias("kind"), F.lit(None).cast("timestamp").alias("window_start"),
                           F.lit(None).cast("timestamp").alias("window_end"), text.alias("text"))
    return per_window.unionByName(overall)


def wrapped_epicenter_aggs(weight: str = "mag") -> list[Column]:
    """Weighted epicenter with the longitude averaged on the circle.

    Longitude is the direction of the weighted sum of unit vectors (atan2 of summed
    sines and cosines), so 179 and -179 average to 180 rather than 0; latitude stays
    the weighted planar mean. Null when no positive weight, or when the directions
    cancel exactly.
    """
    w = positive_weight(F.col(weight))
    rad = F.radians("x")
    s, c = F.sum(w * F.sin(rad)), F.sum(w * F.cos(rad))
    lon = F.when((F.abs(s) + F.abs(c)) > 0, F.degrees(F.atan2(s, c)))
    return [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(w), F.lit(0.0)).alias("weight_sum"),
            lon.alias("epicenter_x"), F.try_divide(F.sum(w * F.col("y")), F.sum(w)).alias("epicenter_y")]


def window_epicenter_wrapped(pts: DataFrame, weight: str = "mag", time_col: str = "record_ts",
                             size: str | int = "30 minutes") -> DataFrame:
    """Per tumbling window, the weighted epicenter with longitudes averaged on the circle."""
    out = tumbling_aggregate(pts, [], time_col, size, wrapped_epicenter_aggs(weight))
    return out.select("window_start", "window_end", "n", "weight_sum", "epicenter_x", "epicenter_y")
