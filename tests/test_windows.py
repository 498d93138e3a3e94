import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import at, flat_event, log_frame
from tests.compare import assert_same_rows
from tremor.jobs import log_analytics as la
from tremor.operators import aggregates as agg
from tremor.operators import events as ev
from tremor.operators.epicenters import epicenter_influence

LOG_QUERIES = ["mean_coordinates", "mean_coordinates_by_action", "mean_coordinates_by_event", "window_centroid",
               "window_epicenter", "window_epicenter_origin_time", "window_median_center", "window_distinct_events",
               "window_count_job", "window_counts_15min", "tumbling_counts_30min", "describe_results",
               "window_epicenter_wrapped", "epicenter_influence"]


@pytest.mark.parametrize("name", LOG_QUERIES)
def test_log_queries_match_duckdb(spark, odd_dir, name):
    assert_same_rows(getattr(la, name)(spark, odd_dir), getattr(la, name.upper() + "_SQL"), odd_dir)


def test_count_windows_5ms_by_2ms(spark):
    # One key, messages at 0, 1, 4 and 5 ms.
    log = log_frame(spark, [(0, i, at(ms=t), flat_event("q", 1.0, 1.0, action="create")) for i, t in
                            enumerate([0, 1, 4, 5])])
    out = agg.window_counts(ev.type_events(log), ["action"], "record_ts", "5 milliseconds", "2 milliseconds")
    got = sorted((int((r["window_start"] - at().replace(tzinfo=None)).total_seconds() * 1000), r["n"])
                 for r in out.collect())
    assert got == [(-4, 1), (-2, 2), (0, 3), (2, 2), (4, 2)]


def test_centroid_and_epicenter(spark):
    log = log_frame(spark, [(0, 0, at(1), flat_event("a", 10.0, 20.0, mag=1.0)),
                            (0, 1, at(2), flat_event("b", 20.0, 40.0, mag=3.0)),
                            (0, 2, at(3), flat_event("c", 179.0, 0.0, mag=None)),
                            (0, 3, at(4), flat_event("d", -179.0, 0.0, mag=0.0)),
                            (0, 4, at(3600), flat_event("e", 1.0, 1.0, mag=-1.0))])
    pts = ev.points(ev.type_events(log))
    rows = {r["window_start"]: r for r in agg.window_epicenter(pts).collect()}
    first, second = rows[at(0).replace(tzinfo=None)], rows[at(3600).replace(tzinfo=None)]
    assert first["n"] == 4 and first["weight_sum"] == 4.0
    assert (first["epicenter_x"], first["epicenter_y"]) == (17.5, 35.0)
    assert second["weight_sum"] == 0.0 and second["epicenter_x"] is None
    cent = agg.window_centroid(pts.where(F.col("id").isin("c", "d"))).first()
    assert cent["avg_x"] == 0.0  # planar mean across the antimeridian, as documented
    two = agg.window_centroid(pts.where(F.col("id").isin("a", "b"))).first()
    assert (two["avg_x"], two["avg_y"]) == (15.0, 30.0)


def test_equal_weights_give_the_centroid(spark, sf0001):
    pts = ev.points(ev.type_events(spark.read.parquet(f"{sf0001}/event_log.parquet"))).withColumn("mag", F.lit(2.0))
    a = {r["window_start"]: (r["epicenter_x"], r["epicenter_y"]) for r in agg.window_epicenter(pts).collect()}
    b = {r["window_start"]: (r["avg_x"], r["avg_y"]) for r in agg.window_centroid(pts).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k][0] - b[k][0]) < 1e-9 and abs(a[k][1] - b[k][1]) < 1e-9 for k in a)


def test_overall_mean_of_nothing(spark):
    empty = log_frame(spark, [(0, 0, at(0), "junk")])
    row = agg.mean_coordinates(ev.points(ev.type_events(empty))).first()
    assert (row["n"], row["avg_x"], row["avg_y"]) == (0, None, None)


def test_sliding_counts_2min(spark, sf0001):
    assert_same_rows(la.window_counts_2min(spark, sf0001), la.WINDOW_COUNTS_2MIN_SQL, sf0001)


def test_wrapped_longitude_crosses_the_antimeridian(spark):
    log = log_frame(spark, [(0, 0, at(1), flat_event("c", 179.0, 10.0, mag=1.0)),
                            (0, 1, at(2), flat_event("d", -179.0, 20.0, mag=1.0))])
    row = agg.window_epicenter_wrapped(ev.points(ev.type_events(log))).first()
    assert abs(abs(row["epicenter_x"]) - 180.0) < 1e-9 and row["epicenter_y"] == 15.0


def test_influence_of_single_quakes(spark):
    log = log_frame(spark, [(0, 0, at(1), flat_event("a", 0.0, 0.0, mag=1.0)),
                            (0, 1, at(2), flat_event("b", 6.0, 8.0, mag=1.0)),
                            (0, 2, at(3), flat_event("c", 50.0, 50.0, mag=None)),
                            (0, 3, at(3600), flat_event("a", 5.0, 5.0, mag=2.0))])
    rows = {(r["id"], r["n"], r["weight_sum"]): (r["epicenter_x"], r["without_x"], r["without_y"], r["shift"])
            for r in epicenter_influence(ev.points(ev.type_events(log))).collect()}
    assert rows == {("a", 1, 1.0): (3.0, 6.0, 8.0, 5.0), ("b", 1, 1.0): (3.0, 0.0, 0.0, 5.0),
                    ("c", 1, 0.0): (3.0, 3.0, 4.0, 0.0), ("a", 1, 2.0): (5.0, None, None, None)}
