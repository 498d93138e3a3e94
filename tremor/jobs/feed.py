"""Jobs over the raw feed: ingest into keyed records, quarantine, audit, journal and replay.

The ingest jobs journal every raw message first, then validate from the journal,
so a message is durable before anything can reject it.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.json_values import field, kind
from tremor.functions.times import parse_iso_time, utc_date
from tremor.jobs.duckdb_sql import RECORDS_CTE, iso_time, window_end, window_start
from tremor.operators import aggregates as agg
from tremor.operators import notifications as nt
from tremor.operators.events import is_finite, parse_object, text_of, typed_fields
from tremor.schemas import FLAT_FIELDS, NOTIFICATION_PATHS
from tremor.session import new_work_dir
from tremor.sources import journal
from tremor.sources.results import read_results, replace_rows
from tremor.sources.sinks import append_missing
from tremor.sources.tables import read_event_log, read_feed_messages, read_table, stream_feed_messages

HALF_HOUR_US = 1_800_000_000
FEED_CARRY = ["msg_id", "received_at", "payload"]
INGEST_COLUMNS = ["msg_id", "key", *FLAT_FIELDS, "value"]


def journal_feed(spark: SparkSession, base_dir: str, journal_dir: str | None = None) -> DataFrame:
    """Append every raw feed message to a journal partitioned by UTC receipt date, then read it back.

    The journal is written by a checkpointed stream: re-running it with the same
    folders adds only messages it has not yet written.
    """
    work = journal_dir or new_work_dir(spark, "journal")
    q = journal.write_journal(stream_feed_messages(spark, base_dir), f"{work}/journal", f"{work}/_checkpoint")
    q.awaitTermination()
    return journal.read_journal(spark, f"{work}/journal").select("msg_id", "received_at", "received_date", "payload")


JOURNAL_FEED_SQL = ("SELECT msg_id, received_at, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, "
                    "payload FROM feed_messages")

REPLAY_SINCE = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
REPLAY_UNTIL = dt.datetime(2025, 3, 12, tzinfo=dt.timezone.utc)


def replay_journal(spark: SparkSession, base_dir: str, since: dt.datetime = REPLAY_SINCE,
                   until: dt.datetime = REPLAY_UNTIL) -> DataFrame:
    """Journal rows received in ``[since, until)``; only the date partitions in range are read."""
    work = new_work_dir(spark, "journal")
    journal_feed(spark, base_dir, work)
    return journal.replay(spark, f"{work}/journal", since, until)


REPLAY_JOURNAL_SQL = ("SELECT msg_id, received_at, payload FROM feed_messages "
                      "WHERE received_at >= TIMESTAMPTZ '2025-03-10 00:00:00+00' "
                      "AND received_at < TIMESTAMPTZ '2025-03-12 00:00:00+00'")


def _validated_journal(spark: SparkSession, base_dir: str, work: str) -> DataFrame:
    journal_feed(spark, base_dir, work)
    return nt.validate(journal.read_journal(spark, f"{work}/journal"))


def ingest_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw feed messages to keyed flat event records, rejected ones to a quarantine.

    Steps: journal the raw payloads; validate them against the declared paths and
    kinds; write valid messages as records (``key`` = event id, ``value`` = the 13
    fields as JSON, plus the typed fields) and rejected ones with their reason.
    Returns the written records.
    """
    work = out_dir or new_work_dir(spark, "ingest-feed")
    validated = _validated_journal(spark, base_dir, work).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_missing(nt.flatten(validated, ["msg_id"]), f"{work}/records", ["msg_id"])
        append_missing(nt.rejected(validated, FEED_CARRY), f"{work}/quarantine", ["msg_id"])
    finally:
        validated.unpersist()
    return spark.read.parquet(f"{work}/records").select(*INGEST_COLUMNS)


def _kind_sql(path: str, kind: str) -> str:
    t = f"json_type(j, '{path}')"
    if kind == "text":
        return f"{t} IN ('VARCHAR', 'NULL')"
    if kind == "number":
        return f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
    return (f"({t} = 'NULL' OR ({t} = 'ARRAY' AND list_bool_and(list_transform("
            f"CAST(json_extract(j, '{path}') AS JSON[]), lambda e: json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) "
            f"IS NOT FALSE))")


def _reason_sql(text_expr: str) -> str:
    missing = " OR ".join(f"json_type(j, '{p}') IS NULL" for p, _ in NOTIFICATION_PATHS.values())
    bad = " OR ".join(f"NOT ({_kind_sql(p, k)})" for p, k in NOTIFICATION_PATHS.values())
    return f"""CASE WHEN j IS NULL THEN 'malformed_json'
            WHEN {missing} THEN 'missing_field'
            WHEN {bad} THEN 'bad_type' END"""


def validated_cte(source: str, carry: str) -> str:
    """CTEs ``validated`` and ``flat`` over ``source`` (a FROM clause yielding ``payload`` and ``carry``)."""
    return f"""
feed AS (
  SELECT {carry}, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(payload)
                   AND json_type(CAST(payload AS JSON)) = 'OBJECT' THEN CAST(payload AS JSON) END AS j
  FROM {source}
),
validated AS (
  SELECT *, {_reason_sql('payload')} AS reason FROM feed
),
flat AS (
  SELECT {carry}, j->>'$.data.id' AS key,
         j->>'$.action' AS action, j->>'$.data.id' AS id, j->>'$.data.properties.auth' AS auth,
         j->>'$.data.geometry.type' AS geometry_type,
         CAST(json_extract(j, '$.data.geometry.coordinates') AS DOUBLE[]) AS coordinates,
         j->>'$.data.properties.time' AS first_time, j->>'$.data.properties.lastupdate' AS last_update_time,
         j->>'$.data.properties.evtype' AS evtype, CAST(j->>'$.data.properties.mag' AS DOUBLE) AS mag,
         j->>'$.data.properties.magtype' AS magtype, CAST(j->>'$.data.properties.lat' AS DOUBLE) AS lat,
         CAST(j->>'$.data.properties.lon' AS DOUBLE) AS lon, CAST(j->>'$.data.properties.depth' AS DOUBLE) AS depth
  FROM validated WHERE reason IS NULL
)"""


# Validated feed messages: j is the parsed object or NULL, reason NULL when valid.
FEED_VALIDATED_CTE = validated_cte("feed_messages", "msg_id, received_at")


def rejected_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed messages that cannot become flat events, each with its payload and first matching reason."""
    validated = nt.validate(read_feed_messages(spark, base_dir))
    return nt.rejected(validated, FEED_CARRY)


REJECTED_NOTIFICATIONS_SQL = (f"WITH {FEED_VALIDATED_CTE} SELECT msg_id, received_at, payload, reason "
                              f"FROM validated WHERE reason IS NOT NULL")


def reject_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages set aside per rejection reason, for monitoring the feed."""
    return rejected_notifications(spark, base_dir).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


REJECT_REASON_COUNTS_SQL = (f"WITH {FEED_VALIDATED_CTE} SELECT reason, count(*) AS n FROM validated "
                            f"WHERE reason IS NOT NULL GROUP BY reason")


def ingest_landed_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest notifications landed one pretty-printed message per file.

    A leading byte-order mark and surrounding white space are ignored; empty and
    cut-short files are quarantined with their path and reason. Valid files become
    keyed records; returns the written records.
    """
    work = out_dir or new_work_dir(spark, "ingest-files")
    files = read_table(spark, base_dir, "notification_files")
    validated = nt.validate(files.withColumn("content", nt.strip_landing_noise(F.col("content"))), "content")
    validated = validated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_missing(nt.flatten(validated, ["path"]), f"{work}/records", ["path"])
        append_missing(nt.rejected(validated, ["path", "modified_at"]), f"{work}/quarantine", ["path"])
    finally:
        validated.unpersist()
    return spark.read.parquet(f"{work}/records").select("path", "key", *FLAT_FIELDS, "value")


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed notification files read whole, one row per file: ``path``, ``modified_at``, ``content``."""
    df = spark.read.text(landing_dir, wholetext=True, recursiveFileLookup=True)
    return df.select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("modified_at"),
                     F.col("value").alias("content"))


def describe_notifications(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit table with agency, catalog and geometry lines per valid feed message, written and returned."""
    work = out_dir or new_work_dir(spark, "audit")
    lines = nt.describe(nt.validate(read_feed_messages(spark, base_dir)))
    append_missing(lines, f"{work}/audit", ["msg_id"])
    return spark.read.parquet(f"{work}/audit")


def event_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each valid message, whether encoding its flat event and decoding it back loses nothing."""
    validated = nt.validate(read_feed_messages(spark, base_dir))
    path = new_work_dir(spark, "roundtrip")
    encoded = nt.flatten(validated, ["msg_id"])
    encoded.write.mode("overwrite").parquet(path)
    flat = spark.read.schema(encoded.schema).parquet(path)
    direct = flat.select(
        "msg_id", "value",
        *[F.col(c).alias(f"d_{c}") for c in FLAT_FIELDS if c not in ("first_time", "last_update_time")],
        parse_iso_time(F.col("first_time")).alias("d_first_time"),
        parse_iso_time(F.col("last_update_time")).alias("d_last_update_time"))
    decoded = direct.select("*", parse_object(F.col("value")).alias("v"))
    decoded = decoded.select("*", *typed_fields(F.col("v")))
    same = [F.col(f"d_{c}").eqNullSafe(F.col(c)) for c in FLAT_FIELDS]
    equal = F.col("v").isNotNull()
    for s in same:
        equal = equal & s
    return decoded.select("msg_id", equal.alias("equal"))


def find_lost_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid feed messages whose flat event never reached the log (matched on id and update time as text)."""
    validated = nt.validate(read_feed_messages(spark, base_dir)).where(F.col("reason").isNull())
    msgs = validated.select("msg_id", text_of(F.col("v"), "$.data.id").alias("id"),
                            text_of(F.col("v"), "$.data.properties.lastupdate").alias("last_update_time"))
    log = read_event_log(spark, base_dir)
    v = parse_object(F.col("value").cast("string"))
    seen = (log.select(v.alias("v")).where(F.col("v").isNotNull())
               .select(text_of(F.col("v"), "$.id").alias("id"),
                       text_of(F.col("v"), "$.last_update_time").alias("last_update_time"))
               .where(F.col("id").isNotNull() & F.col("last_update_time").isNotNull())
               .dropDuplicates(["id", "last_update_time"]))
    return msgs.join(seen, ["id", "last_update_time"], "left_anti").select("msg_id", "id", "last_update_time")


FIND_LOST_MESSAGES_SQL = f"""WITH {FEED_VALIDATED_CTE}, {RECORDS_CTE}
SELECT v.msg_id, v.j->>'$.data.id' AS id, v.j->>'$.data.properties.lastupdate' AS last_update_time
FROM validated v
WHERE v.reason IS NULL AND NOT EXISTS (
  SELECT 1 FROM objects o
  WHERE o.j->>'$.id' = v.j->>'$.data.id'
    AND o.j->>'$.last_update_time' = v.j->>'$.data.properties.lastupdate')"""


OUTAGE_SINCE = dt.datetime(2025, 3, 14, tzinfo=dt.timezone.utc)
OUTAGE_UNTIL = dt.datetime(2025, 3, 17, tzinfo=dt.timezone.utc)


def missing_from_log(flat: DataFrame, log: DataFrame) -> DataFrame:
    """Flat events whose id and update time, as exact text, no decodable record of ``log`` has.

    Null equals null. Of events that agree in both, only the first received is kept.
    """
    v = F.col("v")
    seen = (log.select(parse_object(F.col("value").cast("string")).alias("v")).where(v.isNotNull())
               .select(text_of(v, "$.id").alias("seen_id"), text_of(v, "$.last_update_time").alias("seen_time"))
               .distinct())
    same = F.col("id").eqNullSafe(F.col("seen_id")) & F.col("last_update_time").eqNullSafe(F.col("seen_time"))
    first = F.min_by(F.struct(*[c for c in flat.columns if c not in ("id", "last_update_time")]),
                     F.struct("received_at", "msg_id"))
    missing = flat.join(seen, same, "left_anti").groupBy("id", "last_update_time").agg(first.alias("first"))
    return missing.select("id", "last_update_time", "first.*").select(flat.columns)


def replay_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  since: dt.datetime = OUTAGE_SINCE, until: dt.datetime = OUTAGE_UNTIL) -> DataFrame:
    """Ingest a time range of the journal again after an outage, appending only what the log lacks.

    Only the journal dates in range are read. Running it again into the same folder
    appends nothing. Returns the appended records.
    """
    work = out_dir or new_work_dir(spark, "replay-ingest")
    journal_feed(spark, base_dir, work)
    flat = nt.flatten(nt.validate(journal.replay(spark, f"{work}/journal", since, until)), ["msg_id", "received_at"])
    missing = missing_from_log(flat, read_event_log(spark, base_dir))
    append_missing(missing.select(*INGEST_COLUMNS), f"{work}/records", ["msg_id"])
    return spark.read.parquet(f"{work}/records").select(*INGEST_COLUMNS)


REPLAY_INGEST_SQL = f"""WITH {FEED_VALIDATED_CTE}, {RECORDS_CTE},
candidates AS (
  SELECT *, row_number() OVER (PARTITION BY id, last_update_time ORDER BY received_at, msg_id) AS place
  FROM flat f
  WHERE received_at >= TIMESTAMPTZ '2025-03-14 00:00:00+00' AND received_at < TIMESTAMPTZ '2025-03-17 00:00:00+00'
    AND NOT EXISTS (SELECT 1 FROM objects o WHERE o.j->>'$.id' IS NOT DISTINCT FROM f.id
                    AND o.j->>'$.last_update_time' IS NOT DISTINCT FROM f.last_update_time)
)
SELECT msg_id, key, action, id, auth, geometry_type, coordinates, first_time, last_update_time, evtype, mag,
       magtype, lat, lon, depth,
       to_json(struct_pack(action, id, auth, geometry_type, coordinates, first_time, last_update_time, evtype,
                           mag, magtype, lat, lon, depth)) AS value
FROM candidates WHERE place = 1"""


def _feed_points(validated: DataFrame, carry: list[str]) -> DataFrame:
    flat = nt.flatten(validated, carry)
    pts = flat.withColumn("x", F.get("coordinates", 0)).withColumn("y", F.get("coordinates", 1))
    return pts.where(is_finite(F.col("x")) & is_finite(F.col("y")))


def epicenter_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """From raw feed messages, the magnitude-weighted epicenter of each 30-minute window of update time.

    Steps: validate, quarantine bad payloads with their reason, write keyed flat
    records, write one result record per window. Run again into the same folder, the job adds
    new messages and replaces the results of their windows. Returns the current results.
    """
    work = out_dir or new_work_dir(spark, "epicenter")
    validated = nt.validate(read_feed_messages(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_missing(nt.rejected(validated, FEED_CARRY), f"{work}/quarantine", ["msg_id"])
        append_missing(nt.flatten(validated, ["msg_id"]).select("msg_id", "key", "value"), f"{work}/records", ["msg_id"])
        pts = _feed_points(validated, ["msg_id"]).withColumn(
            "event_time", parse_iso_time(F.col("last_update_time"))).where(F.col("event_time").isNotNull())
        epicenters = replace_rows(agg.window_epicenter(pts, time_col="event_time"), f"{work}/results")
    finally:
        validated.unpersist()
    return read_results(spark, f"{work}/results", epicenters.schema)


EPICENTER_JOB_SQL = f"""WITH {FEED_VALIDATED_CTE},
pts AS (
  SELECT *, coordinates[1] AS x, coordinates[2] AS y, {iso_time('last_update_time')} AS event_time
  FROM flat WHERE isfinite(coordinates[1]) AND isfinite(coordinates[2])
)
SELECT {window_start('event_time', HALF_HOUR_US)} AS window_start, {window_end('event_time', HALF_HOUR_US)} AS window_end,
       count(*) AS n, coalesce(sum(CASE WHEN mag > 0 THEN mag END), 0.0) AS weight_sum,
       sum(CASE WHEN mag > 0 THEN mag * x END) / sum(CASE WHEN mag > 0 THEN mag END) AS epicenter_x,
       sum(CASE WHEN mag > 0 THEN mag * y END) / sum(CASE WHEN mag > 0 THEN mag END) AS epicenter_y
FROM pts WHERE event_time IS NOT NULL GROUP BY ALL"""


def replay_latest_epicenter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Once-per-earthquake epicenter per 30-minute origin-time window, in batch from the journal.

    Each quake is represented by its latest valid located message: greatest update
    time (unreadable lowest), then later receipt, then greater message number.
    """
    work = new_work_dir(spark, "replay-latest")
    journal_feed(spark, base_dir, work)
    validated = nt.validate(journal.replay(spark, f"{work}/journal"))
    pts = _feed_points(validated, ["msg_id", "received_at"]).where(F.col("id").isNotNull())
    order = F.struct(parse_iso_time(F.col("last_update_time")).alias("t"), F.col("received_at"), F.col("msg_id"))
    latest = pts.groupBy("id").agg(F.max_by(F.struct("x", "y", "mag", "first_time"), order).alias("r"))
    quakes = latest.select("r.*").withColumn("origin", parse_iso_time(F.col("first_time"))) \
                   .where(F.col("origin").isNotNull())
    return agg.window_epicenter(quakes, time_col="origin")


REPLAY_LATEST_EPICENTER_SQL = f"""WITH {FEED_VALIDATED_CTE},
pts AS (
  SELECT *, coordinates[1] AS x, coordinates[2] AS y FROM flat
  WHERE id IS NOT NULL AND isfinite(coordinates[1]) AND isfinite(coordinates[2])
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {iso_time('last_update_time')} DESC NULLS LAST,
                                received_at DESC, msg_id DESC) AS rn
  FROM pts
),
quakes AS (SELECT *, {iso_time('first_time')} AS origin FROM ranked WHERE rn = 1)
SELECT {window_start('origin', HALF_HOUR_US)} AS window_start, {window_end('origin', HALF_HOUR_US)} AS window_end,
       count(*) AS n, coalesce(sum(CASE WHEN mag > 0 THEN mag END), 0.0) AS weight_sum,
       sum(CASE WHEN mag > 0 THEN mag * x END) / sum(CASE WHEN mag > 0 THEN mag END) AS epicenter_x,
       sum(CASE WHEN mag > 0 THEN mag * y END) / sum(CASE WHEN mag > 0 THEN mag END) AS epicenter_y
FROM quakes WHERE origin IS NOT NULL GROUP BY ALL"""

INGEST_FEED_SQL = f"""WITH {FEED_VALIDATED_CTE}
SELECT msg_id, key, action, id, auth, geometry_type, coordinates, first_time, last_update_time, evtype, mag,
       magtype, lat, lon, depth,
       to_json(struct_pack(action, id, auth, geometry_type, coordinates, first_time, last_update_time, evtype,
                           mag, magtype, lat, lon, depth)) AS value
FROM flat"""

INGEST_LANDED_FILES_SQL = f"""WITH {validated_cte(
    "(SELECT path, modified_at, CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) "
    "ELSE content END AS payload FROM notification_files)", "path, modified_at")}
SELECT path, key, action, id, auth, geometry_type, coordinates, first_time, last_update_time, evtype, mag,
       magtype, lat, lon, depth,
       to_json(struct_pack(action, id, auth, geometry_type, coordinates, first_time, last_update_time, evtype,
                           mag, magtype, lat, lon, depth)) AS value
FROM flat"""


def region_bulletin(messages: DataFrame) -> DataFrame:
    """Per UTC day of origin and region: the number of earthquakes, and the strongest one with its magnitude.

    ``messages`` are validated feed messages. Each earthquake counts once, by its latest message; its region is the one that
    was named last. Case and surrounding white space of a region do not matter, and earthquakes without one share a row of their own.
    """
    text = lambda path: text_of(F.col("v"), path)
    name = field(F.col("v"), "$.data.properties.flynn_region")
    region = F.upper(F.regexp_replace(F.when(kind(name) == "STRING", text_of(name, "$")), r"(?U)^\s+|\s+\z", ""))
    latest = F.struct(parse_iso_time(text("$.data.properties.lastupdate")).alias("updated"), "received_at", "msg_id")
    quake = F.struct(parse_iso_time(text("$.data.properties.time")).alias("time"),
                     F.try_variant_get("v", "$.data.properties.mag", "double").alias("mag"))
    # Invalid messages lose their place in the order instead of being filtered: a filter would parse every payload twice.
    valid = F.col("reason").isNull() & text("$.data.id").isNotNull()
    rows = messages.select(text("$.data.id").alias("id"), F.when(valid, latest).alias("latest"), region.alias("region"), quake.alias("quake"))
    quakes = (rows.groupBy("id").agg(F.max_by("quake", "latest").alias("quake"),
                                     F.max_by("region", F.when(F.col("region") != "", F.col("latest"))).alias("region"))
              .where("quake.time IS NOT NULL"))
    strength = F.when(F.col("quake.mag").isNotNull(), F.struct(-F.col("quake.mag"), "id"))
    return (quakes.groupBy(utc_date(F.col("quake.time")).alias("day"), "region")
            .agg(F.count(F.lit(1)).alias("n"), F.max("quake.mag").alias("max_mag"), F.min_by("id", strength).alias("strongest_id")))


def daily_region_bulletin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bulletin from the raw feed: earthquakes per region and the strongest of each, counted once despite updates."""
    messages = read_feed_messages(spark, base_dir).repartition("msg_id")  # spreads the parsing over all tasks
    return region_bulletin(nt.validate(messages))


_UPDATED_SQL = iso_time("(j->>'$.data.properties.lastupdate')")
_WHITE_SQL = r"[\s\v\x{85}\p{Z}]+"

DAILY_REGION_BULLETIN_SQL = f"""WITH {FEED_VALIDATED_CTE},
named AS (
  SELECT j->>'$.data.id' AS id, {_UPDATED_SQL} AS updated, received_at, msg_id,
         {iso_time("(j->>'$.data.properties.time')")} AS time, CAST(j->>'$.data.properties.mag' AS DOUBLE) AS mag,
         nullif(upper(regexp_replace(CASE WHEN json_type(j, '$.data.properties.flynn_region') = 'VARCHAR'
                                     THEN j->>'$.data.properties.flynn_region' END, '^{_WHITE_SQL}|{_WHITE_SQL}$', '', 'g')), '') AS region
  FROM validated WHERE reason IS NULL AND j->>'$.data.id' IS NOT NULL
),
quakes AS (
  SELECT *, first_value(region IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_region
  FROM named WINDOW w AS (PARTITION BY id ORDER BY updated DESC NULLS LAST, received_at DESC, msg_id DESC)
  QUALIFY row_number() OVER w = 1
)
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, last_region AS region, count(*) AS n, max(mag) AS max_mag,
       (list(id ORDER BY mag DESC, id) FILTER (mag IS NOT NULL))[1] AS strongest_id
FROM quakes WHERE time IS NOT NULL GROUP BY ALL"""
