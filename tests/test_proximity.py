"""Groups of nearby points against a comparison of all pairs. All places are made up."""

import math
import random

from tests.builders import at
from tremor.operators.proximity import _neighbours, linked_groups


def distance(a, b):
    (x1, y1), (x2, y2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((y2 - y1) / 2)**2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2)**2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def expected(points, km):
    groups = {i: i for i in range(len(points))}
    for _ in points:
        groups = {i: min(groups[j] for j, q in enumerate(points) if q[0] == p[0] and distance(p[1:], q[1:]) <= km)
                  for i, p in enumerate(points)}
    return {frozenset(i for i in groups if groups[i] == g) for g in groups.values()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    random.seed(2)
    centres = [(179.9, 10.0), (-179.8, -60.0), (0.0, 89.9), (120.0, -89.5), (0.0, 0.0), (33.3, 45.0)]
    points = [(random.randint(0, 1), x + random.gauss(0, 2), max(-90.0, min(90.0, y + random.gauss(0, 1))))
              for x, y in centres for _ in range(45)]
    points += [(2, 10 + 0.8 * i, 0.0) for i in range(8)] + [(2, 10.0, 0.0)] * 3  # a chain, and repeated places
    points += [(3, 179.7, 5.0), (3, -179.7, 5.0), (3, 541.0, 5.0)]
    rows = [(i, *p) for i, p in enumerate(points)] + [(-1, 1, 5.0, 91.0), (-2, 1, None, 1.0), (-3, 1, float("nan"), 1.0), (-4, None, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "id int, part int, x double, y double")
    for km in (30.0, 100.0):
        found = {}
        for row in linked_groups(spark, frame, "part", "x", "y", km).collect():
            found.setdefault(row["group"], set()).add(row["id"])
        assert set(map(frozenset, found.values())) == expected(points, km)


def test_cubes_meet_once_also_across_blocks(spark):
    random.seed(5)
    cubes = sorted({(random.randint(0, 1), *(random.randint(-11, 11) for _ in range(3))) for _ in range(300)})
    frame = spark.createDataFrame([(i, *c, 0.0, 0.0, 0.0) for i, c in enumerate(cubes)],
                                  "number long, window int, cube_x int, cube_y int, cube_z int, px double, py double, pz double")
    near = [(i, j) for i, a in enumerate(cubes) for j, b in enumerate(cubes) if i < j and a[0] == b[0]
            and all(abs(p - q) <= 2 for p, q in zip(a[1:], b[1:]))]
    assert sorted((r.a, r.b) for r in _neighbours(frame).collect()) == near
