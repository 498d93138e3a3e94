"""Groups of near-duplicate vectors against a comparison of all pairs. All vectors are made up."""

import math

import numpy as np

from tremor.operators.components import connected_components
from tremor.llm.near_vectors import near_duplicate_vectors, passes_needed

SCHEMA = "vec_id long, embedding array<double>, n_links string"


def usable(row):
    return row[0] is not None and bool(row[1]) and all(x is not None and np.isfinite(x) for x in row[1]) and any(row[1])


def expected(rows, limit=0.95):
    ids = [row[0] for row in rows if usable(row)]
    unit = [np.array(row[1]) / np.abs(row[1]).max() for row in rows if usable(row)]
    unit = [v / np.linalg.norm(v) for v in unit]
    near = [[len(a) == len(b) and a @ b >= limit for b in unit] for a in unit]
    lowest = ids
    for _ in ids:
        lowest = [min(low for low, linked in zip(lowest, row) if linked) for row in near]
    linked = [(i, sum(row) - 1, low, i == low) for i, row, low in zip(ids, near, lowest)]
    return sorted(linked + [(row[0], 0, row[0], True) for row in rows if not usable(row)], key=str)


def found(spark, rows):
    return sorted(map(tuple, near_duplicate_vectors(spark, spark.createDataFrame(rows, SCHEMA)).collect()), key=str)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(3)
    rows = [(2**62 + i, v.tolist(), None) for i, v in enumerate(random.standard_normal((40, 8)))]
    centre = random.standard_normal(8)
    rows += [(100 + i, (centre + 0.25 * v).tolist(), None) for i, v in enumerate(random.standard_normal((60, 8)))]  # a loose group
    rows += [(200 + i, [math.cos(0.2 * i), math.sin(0.2 * i), 0.0], None) for i in range(12)]  # a chain without a common centre
    rows += [(300 + i, [1.0, 2.0, 3.0, 4.0], None) for i in range(5)] + [(310, [2e-200, 4e-200, 6e-200, 8e-200], None)]
    rows += [(400, None, None), (401, [], None), (402, [0.0, 0.0], None), (403, [1.0, None], None), (404, [1.0, float("nan")], None),
             (405, [float("inf"), 1.0], None), (406, [-1.0], None), (407, [1.0], None)]
    assert found(spark, rows) == expected(rows)


def test_no_rows_and_rows_without_an_id(spark):
    assert found(spark, []) == []
    assert found(spark, [(None, [1.0, 2.0], None)]) == [(None, 0, None, True)]


def test_more_vectors_need_more_passes():
    assert passes_needed(0, 0.95, 1e-3) == passes_needed(500, 0.95, 1e-3) == 1
    assert passes_needed(10**4, 0.95, 1e-3) < passes_needed(10**9, 0.95, 1e-3) < 100


def test_components_of_large_ids(spark):
    big = 2**62
    links = spark.createDataFrame([(big + i, big + i + 1) for i in range(6)], "a long, b long")
    assert {tuple(r) for r in connected_components(spark, links).collect()} == {(big + i, big) for i in range(1, 7)}
