import datetime as dt

from pyspark.sql import functions as F

from tests.builders import at, flat_event, log_frame
from tests.compare import assert_same_rows, plan_text
from tremor.functions.times import parse_iso_time
from tremor.jobs import log_analytics as la
from tremor.operators import events as ev


def test_iso_times(spark):
    texts = ["2025-03-04T16:28:30.1Z", "2025-03-04 16:28:30", "2025-03-04T16:28:30+00:00", "2025-03-04",
             "n/a", "2025-03-04T16:28:30.123456Z", "2025-03-04T16:28:30-05:00", "2025-03-04T16:28Z",
             "2025-03-04T16:28:30.1234567Z", "", None, "2025-03-04\n"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_iso_time(F.col("s")))).collect()]
    base = int(dt.datetime(2025, 3, 4, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    hms = (16 * 3600 + 28 * 60 + 30) * 1_000_000
    assert got == [base + hms + 100_000, base + hms, base + hms, base, None, base + hms + 123_456,
                   base + hms + 5 * 3600 * 1_000_000, base + (16 * 3600 + 28 * 60) * 1_000_000, None, None, None, None]


def test_session_time_zone_does_not_matter(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2025-03-04 16:28:30",)], "s string")
        assert df.select(F.unix_micros(parse_iso_time(F.col("s")))).first()[0] == 1741105710000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_typed_fields_and_corrupt_records(spark):
    # Made-up log records: a normal event, numbers written as text, a copy, junk text and a tombstone.
    good = flat_event("e1", -70.5, -31.25, mag=1.5)
    texty = flat_event("e2", "-148.644", "63.029", mag="1.2", depth="13.1")
    records = [(0, 0, at(0), good), (0, 1, at(1), texty), (0, 1, at(1), texty), (0, 2, at(2), "hello"),
               (0, 3, at(3), None), (1, 0, at(4), "[1]"), (1, 1, at(5), {"id": "e3", "coordinates": "oops",
                                                                       "mag": True, "first_time": "n/a"})]
    log = log_frame(spark, records)
    typed = {r["offset"] + 10 * r["partition"]: r for r in ev.type_events(log).collect()}
    assert sorted(typed) == [0, 1, 11]
    assert typed[0]["x"] == -70.5 and typed[0]["y"] == -31.25 and typed[0]["mag"] == 1.5
    assert typed[1]["x"] == -148.644 and typed[1]["mag"] == 1.2 and typed[1]["depth"] == 13.1
    assert typed[11]["coordinates"] is None and typed[11]["mag"] is None and typed[11]["first_time"] is None
    bad = {(r["partition"], r["offset"]): r["reason"] for r in ev.corrupt_records(log).collect()}
    assert bad == {(0, 2): "malformed_json", (0, 3): "null_value", (1, 0): "malformed_json"}


def test_typed_plus_corrupt_is_every_record(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/event_log.parquet")
    distinct = log.select("topic", "partition", "offset").distinct().count()
    assert ev.type_events(log).count() + ev.corrupt_records(log).count() == distinct


def test_type_events_matches_duckdb(spark, sf0001):
    assert_same_rows(la.type_events(spark, sf0001), la.TYPE_EVENTS_SQL, sf0001)


def test_corrupt_records_match_duckdb(spark, odd_dir):
    assert_same_rows(la.corrupt_log_records(spark, odd_dir), la.CORRUPT_LOG_RECORDS_SQL, odd_dir)


def test_each_value_parsed_once(spark, sf0001):
    plan = plan_text(la.type_events(spark, sf0001), "simple")
    assert plan.count("parseJson") == 1


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(la.window_centroid(spark, sf0001))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_spread_scan_is_reused_by_deduplication(spark, sf0001):
    plan = plan_text(la.type_events(spark, sf0001), "simple")
    # Either the scan was spread by the record key (one exchange, reused by the
    # de-duplication) or it already had enough splits (one exchange for the de-duplication).
    assert plan.count("Exchange hashpartitioning") == 1
