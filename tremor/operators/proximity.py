"""Grouping points on the globe that lie close together, without comparing all pairs.

Points are placed in space on a sphere and sorted into cubes whose diagonal is the linking distance. All points
of a cube are thus linked, however many they are, and neither the poles nor longitude 180 need any care.
What remains is whether two cubes near each other hold a linked pair. One point of each cube shows that for
most. Cubes that are still in different groups are cut into small cells: one point for each cell settles most of
them, and points are compared only in cells that leave it open.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators.components import connected_components
from tremor.session import checkpoint_root, new_work_dir

EARTH_KM = 6371.0
#: Small cells along the side of a cube.
FINE = 8
#: Cubes along the side of a block in which they meet.
BLOCK = 8
AXES = ("px", "py", "pz")
CUBE = ("cube_x", "cube_y", "cube_z")


def great_circle_km(a: str, b: str) -> Column:
    """Distance on the globe between two places, given as structs with ``x`` (longitude) and ``y`` (latitude) in degrees."""
    (x1, y1), (x2, y2) = [(F.radians(f"{p}.x"), F.radians(f"{p}.y")) for p in (a, b)]
    h = F.pow(F.sin((y2 - y1) / 2), 2) + F.cos(y1) * F.cos(y2) * F.pow(F.sin((x2 - x1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def _place(lon: Column, lat: Column) -> list[Column]:
    """Cartesian coordinates on a sphere of radius 1."""
    lon, lat = F.radians(lon), F.radians(lat)
    return [(F.cos(lat) * F.cos(lon)).alias("px"), (F.cos(lat) * F.sin(lon)).alias("py"), F.sin(lat).alias("pz")]


def _distance(a: str, b: str) -> Column:
    return F.sqrt(sum(((F.col(f"{a}_{axis}") - F.col(f"{b}_{axis}"))**2 for axis in AXES), F.lit(0.0)))


def _as(prefix: str, rows: DataFrame, *keep: str) -> DataFrame:
    """``rows`` under names that start with ``prefix``, except the columns ``keep``; ``number`` becomes the prefix itself."""
    return rows.select(*keep, *[F.col(c).alias(prefix if c == "number" else f"{prefix}_{c}") for c in rows.columns if c not in keep])


def _stored(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(spark, label)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _neighbours(cubes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of cubes at most two apart on each axis, once each, with the distance of their points.

    Cubes meet in blocks: each in its own, and as a neighbour in those that it is near to, which are few.
    """
    block = [f"block_{c}" for c in CUBE]
    own = cubes.select("*", *[F.floor(F.col(c) / BLOCK).alias(b) for b, c in zip(block, CUBE)])
    near = cubes
    for b, c in zip(block, CUBE):
        near = near.withColumn(b, F.explode(F.sequence(F.floor((F.col(c) - 2) / BLOCK), F.floor((F.col(c) + 2) / BLOCK))))
    pairs = _as("a", own, "window", *block).join(_as("b", near, "window", *block), ["window", *block]).where("a < b")
    for c in CUBE:
        pairs = pairs.where(F.abs(F.col(f"a_{c}") - F.col(f"b_{c}")) <= 2)
    return pairs.select("a", "b", _distance("a", "b").alias("distance"))


def _links_by_cells(spark: SparkSession, pairs: DataFrame, spots: DataFrame, reach: float, slack: float) -> DataFrame:
    """Those of the ``pairs`` of cubes that hold two points within ``reach`` of each other."""
    cells = spots.groupBy("number", "fine").agg(*[F.first(axis).alias(axis) for axis in AXES])
    facing = lambda cubes: cubes.join(_as("a", cells), "a").join(_as("b", cells), "b").withColumn("distance", _distance("a", "b"))
    nearest = facing(pairs).groupBy("a", "b").agg(F.min("distance").alias("nearest")).where(F.col("nearest") <= reach + slack).checkpoint()
    open_cells = (facing(nearest.where(F.col("nearest") > reach)).where(F.col("distance") <= reach + slack)
                  .select("a", "a_fine", "b", "b_fine"))
    spots = spots.distinct()
    compared = (open_cells.join(_as("a", spots), ["a", "a_fine"]).join(_as("b", spots), ["b", "b_fine"])
                .where(_distance("a", "b") <= reach))
    return nearest.where(F.col("nearest") <= reach).select("a", "b").unionByName(compared.select("a", "b"))


def linked_groups(spark: SparkSession, points: DataFrame, window: str, lon: str, lat: str, km: float) -> DataFrame:
    """``points`` with ``group``: equal for two points of one ``window`` that links join, directly or through others.

    Two points are linked when their great-circle distance is at most ``km``. A point without links has a group
    of its own. Longitudes may be given in any turn of the circle; points without a window or a place on the globe are left out.
    """
    checkpoint_root(spark)
    reach = 2 * math.sin(km / 2 / EARTH_KM)  # as a straight line through the sphere
    side = reach / math.sqrt(3) * (1 - 1e-9)
    slack = 2 * math.sqrt(3) * side / FINE  # two cells' points may be nearer by this than the points compared

    placed = points.where(F.col(window).isNotNull() & (F.abs(lon) < float("inf")) & F.col(lat).between(-90, 90)).select("*", *_place(F.col(lon), F.col(lat)))
    placed = _stored(spark, placed.select("*", *[F.floor(F.col(axis) / side).cast("int").alias(c) for axis, c in zip(AXES, CUBE)]), "placed-points")
    cubes = placed.groupBy(F.col(window).alias("window"), *CUBE).agg(*[F.first(axis).alias(axis) for axis in AXES])
    cubes = _stored(spark, cubes.withColumn("number", F.monotonically_increasing_id()), "cubes")

    pairs = _stored(spark, _neighbours(cubes), "cube-pairs")
    groups = connected_components(spark, pairs.where(F.col("distance") <= reach).select("a", "b"))
    groups = _stored(spark, cubes.select(F.col("window").alias("_window"), *CUBE, "number").join(groups.withColumnRenamed("node", "number"), "number", "left")
                     .withColumn("component", F.coalesce("component", "number")), "cube-groups")
    placed = placed.withColumn("_window", F.col(window)).join(groups, ["_window", *CUBE]).drop("_window", *CUBE)

    # Most cubes side by side are in one group by now; only the others are looked at more closely.
    group_of = groups.select("number", "component")
    apart = (pairs.where(F.col("distance") > reach).join(_as("a", group_of), "a").join(_as("b", group_of), "b")
             .where("a_component != b_component").select("a", "b", "a_component", "b_component"))
    fine = sum((F.pmod(F.floor(F.col(axis) / (side / FINE)), F.lit(2 * FINE)) * (2 * FINE)**i for i, axis in enumerate(AXES)), F.lit(0))
    links = _links_by_cells(spark, apart.select("a", "b"), placed.select("number", fine.alias("fine"), *AXES), reach, slack)
    links = links.join(apart, ["a", "b"]).select(F.col("a_component").alias("a"), F.col("b_component").alias("b"))
    joined = connected_components(spark, links).select(F.col("node").alias("component"), F.col("component").alias("group"))
    return (placed.join(joined, "component", "left").withColumn("group", F.coalesce("group", "component"))
            .drop("number", "component", *AXES))
