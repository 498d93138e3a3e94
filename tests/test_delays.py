import random

import pytest
from pyspark.sql import functions as F

from tests.builders import at, feed_frame, flat_event, log_frame, notification
from tests.compare import assert_same_rows
from tremor.jobs import delivery, feed
from tremor.operators import notifications as nt
from tremor.operators.percentiles import exact_percentiles, exact_percentiles_of_doubles


@pytest.mark.parametrize("module, name", [(delivery, "delivery_delay"), (feed, "replay_ingest")])
def test_jobs_match_duckdb(spark, odd_dir, sf0001, module, name):
    for folder in (odd_dir, sf0001):
        assert_same_rows(getattr(module, name)(spark, folder), getattr(module, name.upper() + "_SQL"), folder)


def test_percentiles_are_values_of_the_group(spark):
    rows = [("a", v) for v in [-5, 1, 1, 7]] + [(None, 3), ("b", None)] + [("c", v) for v in range(1, 101)]
    out = exact_percentiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", {"p50": 50, "p95": 95}, span=4)
    assert {tuple(r) for r in out.collect()} == {("a", 4, 1, 7, 7), (None, 1, 3, 3, 3), ("c", 100, 50, 95, 100)}


def test_percentiles_compute_each_value_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def value(number):
        computed.add(1)
        return number

    values = spark.range(100).select(F.lit("a").alias("k"), value.asNondeterministic()("id").alias("v"))
    assert [tuple(r) for r in exact_percentiles(values, ["k"], "v", {"p50": 50}).collect()] == [("a", 100, 49, 99)]
    assert computed.value == 100


def test_percentiles_of_doubles_hold_whatever_the_sketch_says(spark):
    random.seed(4)
    groups = {"ties": [0.0] * 900 + [-0.0, 5.5], "even": [-1e308, 1e308, 1.6e308, 1.7e308], "one": [2.5],
              "wide": [random.choice([-1, 1]) * 10 ** random.uniform(-300, 300) for _ in range(3001)]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("none", None)]
    frame = spark.createDataFrame(rows, "k string, v double")
    for accuracy in (10, 10_000):  # a coarse sketch misses; the counts make up for it
        out = exact_percentiles_of_doubles(frame, ["k"], "v", {"p95": 95}, accuracy)
        got = {r["k"]: (r["n"], r["median"], r["p95"], r["largest"]) for r in out.collect()}
        assert set(got) == set(groups)
        for k, values in groups.items():
            values, n = sorted(values), len(values)
            assert got[k] == (n, values[(n - 1) // 2] / 2 + values[n // 2] / 2, values[-(-95 * n // 100) - 1], values[-1])


def test_only_the_first_of_equal_missing_messages_is_appended(spark):
    # All messages are made up: one is in the log, one came twice, and one has no id.
    flat = nt.flatten(nt.validate(feed_frame(spark, [notification("in-log"), notification("lost"), notification("lost"),
                                                     notification(None)])), ["msg_id", "received_at"])
    time = notification()["data"]["properties"]["lastupdate"]
    log = log_frame(spark, [(0, 0, at(0), flat_event("in-log", 1.0, 1.0, last=time)), (0, 1, at(1), "junk")])
    missing = feed.missing_from_log(flat, log)
    assert sorted(r["msg_id"] for r in missing.collect()) == [2, 4]
    appended = log.select("value").unionByName(missing.select(missing["value"].cast("binary").alias("value")))
    assert feed.missing_from_log(flat, appended).count() == 0
