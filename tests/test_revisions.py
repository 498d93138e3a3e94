import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tremor.jobs import delivery
from tremor.operators import events as ev
from tremor.operators.epicenters import pair_epicenters
DELIVERY_QUERIES = ["consumer_lag", "resume_from_group_position", "redelivered_records", "flag_late_records",
                    "flag_late_origin_time", "repair_late_windows"]


@pytest.mark.parametrize("name", DELIVERY_QUERIES)
def test_delivery_queries_match_duckdb(spark, odd_dir, name):
    assert_same_rows(getattr(delivery, name)(spark, odd_dir), getattr(delivery, name.upper() + "_SQL"), odd_dir)


def test_two_point_formula(spark):
    pairs = spark.createDataFrame([(1, 30.0, 60.0, 8.0, 31.0, 59.0, 9.0), (2, 1.0, 1.0, 3.0, 1.0, 1.0, 4.0),
                                   (3, None, 1.0, 3.0, 2.0, 1.0, 4.0)],
                                  "pair_id long, x1 double, y1 double, intensity1 double, "
                                  "x2 double, y2 double, intensity2 double")
    got = {r["pair_id"]: (r["epicenter_x"], r["epicenter_y"]) for r in pair_epicenters(pairs, ["pair_id"]).collect()}
    assert got == {1: (-48.083261, 15.556349), 2: (None, None), 3: (None, None)}


def test_small_offset_chunks_give_the_same_lateness(spark, odd_dir):
    from tremor.operators.lateness import late_rows
    records = ev.distinct_records(ev.as_text_records(spark.read.parquet(f"{odd_dir}/event_log.parquet")))
    a = late_rows(records, "record_ts", "record_ts")
    from tremor.operators import lateness
    marked = lateness.with_watermark_before(records, "record_ts", chunk=7)
    b = marked.where(F.col("record_ts") < F.col("watermark_ts")).select(
        "topic", "partition", "offset", "record_ts", "watermark_ts",
        (F.unix_micros("watermark_ts") - F.unix_micros("record_ts")).alias("behind_us"))
    rows_a, rows_b = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert rows_a == rows_b and len(rows_a) > 0


def test_positions_follow_the_latest_commit(spark):
    from tests.builders import at, flat_event, log_frame
    from tremor.operators import offsets as off
    # Made-up commit history: a rewound group, a cleared (null) latest commit, a retried commit.
    commits = spark.createDataFrame([
        ("g1", "quake_events", 0, 5, at(1)), ("g1", "quake_events", 0, 2, at(2)),
        ("g2", "quake_events", 0, 4, at(1)), ("g2", "quake_events", 0, None, at(3)),
        ("g3", "quake_events", 1, 0, at(1)), ("g3", "quake_events", 1, 0, at(1))],
        "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")
    log = log_frame(spark, [(0, i, at(i), flat_event(f"e{i}", 1.0, 1.0)) for i in range(6)])
    lag = {(r["group_id"], r["partition"]): (r["position"], r["end_offset"], r["lag"])
           for r in off.consumer_lag(commits, log).collect()}
    assert lag == {("g1", 0): (2, 6, 4), ("g2", 0): (0, 6, 6), ("g3", 1): (0, 0, 0)}
    records = ev.as_text_records(log)
    resumed = off.resume_from_position(records, commits, "g1")
    assert sorted(r["offset"] for r in resumed.collect()) == [2, 3, 4, 5]
    assert off.resume_from_position(records, commits, "nobody").count() == 6
