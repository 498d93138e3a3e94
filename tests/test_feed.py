import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.builders import ABSENT, feed_frame, notification
from tests.compare import assert_same_rows, plan_text
from tremor.functions.text import shortest_number
from tremor.jobs import feed
from tremor.operators import notifications as nt
from tremor.sources import journal
from tremor.sources.tables import accept_repeated_keys


def _reasons(spark, payloads):
    v = nt.validate(feed_frame(spark, payloads))
    return [r["reason"] for r in v.orderBy("msg_id").select("reason").collect()]


def test_bad_and_borderline_messages(spark):
    # Made-up payloads: greetings from a test producer, junk, and variants of the sample message.
    with_unknown = notification()
    with_unknown["data"]["properties"]["felt_reports"] = "x" * 100
    one_coordinate = notification()
    one_coordinate["data"]["geometry"]["coordinates"] = [1.5]
    payloads = ["Hello world!", "", None, "[1]", "null", "{}", notification(mag=ABSENT), notification(mag="x"),
                notification(mag="3.1"), notification(mag=None), notification(flynn_region=ABSENT), with_unknown,
                one_coordinate, '{"action": "create", "data": {"type": ', notification()]
    assert _reasons(spark, payloads) == [
        "malformed_json", "malformed_json", "malformed_json", "malformed_json", "malformed_json",
        "missing_field", "missing_field", "bad_type", "bad_type", None, None, None, None, "malformed_json", None]


def test_flat_event_keeps_texts_and_nulls(spark):
    msg = notification(mag=None)
    msg["data"]["geometry"]["coordinates"] = [12.25, -3.5, -0.0]
    row = nt.flatten(nt.validate(feed_frame(spark, [msg])), ["msg_id"]).first()
    assert row["key"] == "20240105_0000042" and row["first_time"] == "2024-01-05T07:20:03.4Z"
    assert row["mag"] is None and row["depth"] == 7.5
    value = json.loads(row["value"])
    assert list(value) == ["action", "id", "auth", "geometry_type", "coordinates", "first_time", "last_update_time",
                           "evtype", "mag", "magtype", "lat", "lon", "depth"]
    assert value["mag"] is None and str(value["coordinates"][2]) == "-0.0"


def test_text_after_the_object_and_repeated_keys(spark):
    # Made-up texts: two objects in a row, a key given twice.
    good = json.dumps(notification())
    repeated = good.replace('"action"', '"action": "update", "action"', 1)
    payloads = [good + " xyz", good + good, good + ", " + good, good + "} xyz", good + "] xyz", good + ",1] xyz",
                " " + good + "\n", repeated]
    read = feed_frame(spark, payloads)
    accept_repeated_keys(spark)
    assert [r["reason"] for r in nt.validate(read).orderBy("msg_id").collect()] == ["malformed_json"] * 6 + [None, None]


def test_numbers_print_as_shortest_decimals(spark):
    numbers = [20.0, 0.0005, -12345678.0, 1.3, 1e-5, 1.5e16, 0.0, -2.5e-7, 123456789012.25]
    frame = spark.createDataFrame([(n,) for n in numbers], "n double")
    assert [r[0] for r in frame.select(shortest_number(F.col("n"))).collect()] == [repr(n) for n in numbers]


def test_second_run_adds_nothing(spark, sf0001, tmp_path):
    first = feed.ingest_feed(spark, sf0001, str(tmp_path)).count()
    assert first > 0 and feed.ingest_feed(spark, sf0001, str(tmp_path)).count() == first


def test_landed_files_are_read_whole(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "a.json").write_text(json.dumps(notification(), indent=2))
    files = feed.read_landed_files(spark, str(tmp_path))
    assert nt.validate(files, "content").select("reason").collect() == [(None,)]


def test_audit_lines(spark):
    lines = nt.describe(nt.validate(feed_frame(spark, [notification()]))).first()
    assert lines["agency_line"] == (">>>> create  event from ABC    , unid:20240105_0000042, "
                                    "T0:2024-01-05T07:20:03.4Z, Mag:4.6, Region: NORTHERN TESTING RIDGE")
    assert lines["catalog_line"] == (">>>> create  event, source_id: 5550123, src_cat: TEST-RT, "
                                     "T0:2024-01-05T07:20:03.4Z, Mag:4.6, Region: NORTHERN TESTING RIDGE")
    assert lines["geometry_line"] == ">>>> type: Point, coordinates: [141.37, -33.508, -7.5]"


def test_ingest_and_quarantine_partition_the_feed(spark, odd_dir):
    n = spark.read.parquet(f"{odd_dir}/feed_messages.parquet").count()
    good = feed.ingest_feed(spark, odd_dir).select("msg_id")
    bad = feed.rejected_notifications(spark, odd_dir).select("msg_id")
    both = good.unionByName(bad)
    assert both.count() == n and both.distinct().count() == n


def test_ingest_matches_duckdb(spark, odd_dir):
    assert_same_rows(feed.ingest_feed(spark, odd_dir), feed.INGEST_FEED_SQL, odd_dir)
    assert_same_rows(feed.rejected_notifications(spark, odd_dir), feed.REJECTED_NOTIFICATIONS_SQL, odd_dir)


def test_landed_files_match_duckdb(spark, odd_dir):
    assert_same_rows(feed.ingest_landed_files(spark, odd_dir), feed.INGEST_LANDED_FILES_SQL, odd_dir)


def test_roundtrip_law(spark, odd_dir):
    out = feed.event_roundtrip(spark, odd_dir)
    assert out.where(~F.col("equal")).count() == 0 and out.count() > 0


def test_epicenter_jobs_match_duckdb(spark, sf0001):
    assert_same_rows(feed.epicenter_job(spark, sf0001), feed.EPICENTER_JOB_SQL, sf0001)
    assert_same_rows(feed.replay_latest_epicenter(spark, sf0001), feed.REPLAY_LATEST_EPICENTER_SQL, sf0001)
    assert_same_rows(feed.find_lost_messages(spark, sf0001), feed.FIND_LOST_MESSAGES_SQL, sf0001)


def test_journal_restart_adds_each_message_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="journal-test-")
    src = os.path.join(work, "landing")
    rows = spark.read.parquet(f"{sf0001}/feed_messages.parquet")
    first = rows.where(F.col("msg_id") % 2 == 0)
    first.write.parquet(f"{src}/a")
    feed_stream = spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true")
    q = journal.write_journal(feed_stream.parquet(src), f"{work}/journal", f"{work}/ck")
    q.awaitTermination()
    rows.where(F.col("msg_id") % 2 == 1).write.parquet(f"{src}/b")
    q = journal.write_journal(feed_stream.parquet(src), f"{work}/journal", f"{work}/ck")
    q.awaitTermination()
    q = journal.write_journal(feed_stream.parquet(src), f"{work}/journal", f"{work}/ck")
    q.awaitTermination()
    back = journal.read_journal(spark, f"{work}/journal")
    assert back.count() == rows.count() and back.select("msg_id").distinct().count() == rows.count()


def test_replay_reads_only_dates_in_range(spark, sf0001):
    out = feed.replay_journal(spark, sf0001)
    assert "PartitionFilters: [isnotnull(received_date" in plan_text(out)
    assert_same_rows(out, feed.REPLAY_JOURNAL_SQL, sf0001)
    since, until = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc), dt.datetime(2025, 3, 12, tzinfo=dt.timezone.utc)
    assert all(since <= r["received_at"].replace(tzinfo=dt.timezone.utc) < until for r in out.collect())


def test_lost_messages(spark, tmp_path):
    from tests.builders import at, flat_event, land_log_file
    # Made-up feed and log: one message reached the log, one did not, one has no id.
    reached = notification("e1", lastupdate="2024-01-01T00:00:01.000000Z")
    missing = notification("e2", lastupdate="2024-01-01T00:00:02.000000Z")
    no_id = notification("e3")
    no_id["data"]["id"] = None
    base = tmp_path / "data"
    base.mkdir()
    feed_frame(spark, [reached, missing, no_id]).write.parquet(str(base / "feed_messages.parquet"))
    land_log_file(str(base / "event_log.parquet"),
                  [(0, 0, at(1), flat_event("e1", 1.0, 1.0, last="2024-01-01T00:00:01.000000Z")),
                   (0, 1, at(2), flat_event("e2", 1.0, 1.0, last="2024-01-01T00:00:02.5Z"))])
    lost = sorted(r["msg_id"] for r in feed.find_lost_messages(spark, str(base)).collect())
    assert lost == [2, 3]


def test_landed_file_noise(spark):
    # Made-up landed files: a byte-order mark with CRLF line ends, an empty file, a cut-short one.
    text = json.dumps(notification("e9"), indent=2)
    files = spark.createDataFrame([
        ("landing/a.json", "\ufeff" + text.replace("\n", "\r\n") + "\r\n"),
        ("landing/b.json", ""),
        ("landing/c.json", text[: len(text) // 2])], "path string, content string")
    validated = nt.validate(files.withColumn("content", nt.strip_landing_noise(F.col("content"))), "content")
    reasons = {r["path"]: r["reason"] for r in validated.select("path", "reason").collect()}
    assert reasons == {"landing/a.json": None, "landing/b.json": "malformed_json", "landing/c.json": "malformed_json"}
    flat = nt.flatten(validated, ["path"]).first()
    assert flat["key"] == "e9" and json.loads(flat["value"])["id"] == "e9"


def test_region_bulletin(spark, odd_dir, sf0001):
    # Made-up messages: quake "a" is updated, loses its region and grows; "b" and "c" tie; "d" names no region in text; "e" has no time.
    messages = [notification("a", mag=3.0, flynn_region=" Northern ridge\u00a0"), notification("b", mag=5.0, flynn_region="NORTHERN RIDGE"),
                notification("c", mag=5.0, flynn_region="northern ridge\n"), notification("d", mag=None, flynn_region=7),
                notification("e", time="soon"), notification("a", mag=5.5, flynn_region=" ", lastupdate="2024-01-06T00:00:00Z"),
                notification("a", mag=9.0, lastupdate="2024-01-01T00:00:00Z", flynn_region="elsewhere"), notification(None), "junk"]
    rows = feed.region_bulletin(nt.validate(feed_frame(spark, messages))).collect()
    assert sorted((str(r["day"]), r["region"] or "", r["n"], r["max_mag"], r["strongest_id"]) for r in rows) == [
        ("2024-01-05", "", 1, None, None), ("2024-01-05", "NORTHERN RIDGE", 3, 5.5, "a")]
    for folder in (odd_dir, sf0001):
        assert_same_rows(feed.daily_region_bulletin(spark, folder), feed.DAILY_REGION_BULLETIN_SQL, folder)
