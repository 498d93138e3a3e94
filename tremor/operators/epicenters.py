"""The two-observation epicenter formula, and the pull of single earthquakes on an epicenter.

For two observations, with d the planar distance between the two points it gives
``x = (i1*y2 - i2*y1) / d`` and ``y = (i2*x1 - i1*x2) / d``. This is **not** a
weighted centroid and not a physical location: (30, 60, 8) and (31, 59, 9) give
(-48.083261, 15.556349). For a located centre use
``aggregates.window_epicenter``, the weighted mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.operators.aggregates import positive_weight, tumbling_aggregate


def pair_epicenters(pairs: DataFrame, keep: list[str], digits: int = 6) -> DataFrame:
    """Adds nothing, removes nothing: one row per input row with ``epicenter_x``/``epicenter_y``.

    Both are null when any input is null or the points coincide (d = 0); values are
    rounded half away from zero to ``digits`` decimals.
    """
    x1, y1, i1 = F.col("x1"), F.col("y1"), F.col("intensity1")
    x2, y2, i2 = F.col("x2"), F.col("y2"), F.col("intensity2")
    d = F.sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))
    ok = x1.isNotNull() & y1.isNotNull() & i1.isNotNull() & x2.isNotNull() & y2.isNotNull() \
        & i2.isNotNull() & (d != 0)
    ex = F.when(ok, F.round((i1 * y2 - i2 * y1) / d, digits))
    ey = F.when(ok, F.round((i2 * x1 - i1 * x2) / d, digits))
    return pairs.select(*keep, ex.alias("epicenter_x"), ey.alias("epicenter_y"))


def epicenter_influence(pts: DataFrame, weight: str = "mag", time_col: str = "record_ts",
                        size: str | int = "30 minutes") -> DataFrame:
    """How far each earthquake pulls the weighted centre of its window.

    Per window and non-null ``id``: its points and weight, the window's epicenter, the
    epicenter of the window's other points (null when none of them has a weight) and the
    planar distance between the two. Points are summed per earthquake first, so the window
    totals are taken over one row per earthquake.
    """
    w = positive_weight(F.col(weight))
    quakes = tumbling_aggregate(pts, ["id"], time_col, size, [
        F.count(F.lit(1)).alias("n"), F.count(w).alias("_weights"), F.coalesce(F.sum(w), F.lit(0.0)).alias("weight_sum"),
        F.coalesce(F.sum(w * F.col("x")), F.lit(0.0)).alias("_wx"),
        F.coalesce(F.sum(w * F.col("y")), F.lit(0.0)).alias("_wy")])
    totals = quakes.groupBy("window_start").agg(
        F.sum("_weights").alias("_all_weights"), F.sum("weight_sum").alias("_all_w"),
        F.sum("_wx").alias("_all_wx"), F.sum("_wy").alias("_all_wy"))
    both = quakes.where(F.col("id").isNotNull()).join(totals, "window_start")
    # Whether other weights remain is counted, as a difference of sums may miss zero.
    others = F.col("_all_weights") > F.col("_weights")
    out = both.select(
        "window_start", "id", "n", "weight_sum",
        F.try_divide("_all_wx", "_all_w").alias("epicenter_x"), F.try_divide("_all_wy", "_all_w").alias("epicenter_y"),
        *[F.when(others, F.try_divide(F.col(f"_all_w{c}") - F.col(f"_w{c}"), F.col("_all_w") - F.col("weight_sum")))
           .alias(f"without_{c}") for c in "xy"])
    return out.withColumn("shift", F.hypot(F.col("without_x") - F.col("epicenter_x"),
                                           F.col("without_y") - F.col("epicenter_y")))
