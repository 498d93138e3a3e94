"""Jobs about delivery on the log: consumer positions and lag, redeliveries, late records and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.times import parse_iso_time
from tremor.jobs.duckdb_sql import RECORDS_CTE, TYPED_CTE, iso_time, window_end, window_start
from tremor.jobs.feed import FEED_VALIDATED_CTE
from tremor.operators import aggregates as agg
from tremor.operators import events as ev
from tremor.operators import lateness as lt
from tremor.operators import notifications as nt
from tremor.operators import offsets as off
from tremor.operators.percentiles import exact_percentiles
from tremor.operators.revisions import redelivered_records as redeliveries
from tremor.session import new_work_dir
from tremor.sources.results import replace_rows
from tremor.sources.tables import read_event_log, read_feed_messages, read_table

HALF_HOUR_US = 1_800_000_000
RESUME_GROUP = "quake-means"


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each consumer group is behind the end of each log partition."""
    return off.consumer_lag(read_table(spark, base_dir, "consumer_offsets"), read_event_log(spark, base_dir))


_POSITIONS_CTE = """
ranked_commits AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC NULLS LAST) AS rn
  FROM consumer_offsets
),
positions AS (
  SELECT group_id, topic, "partition", coalesce(committed_offset, 0) AS position
  FROM ranked_commits WHERE rn = 1
)"""

CONSUMER_LAG_SQL = f"""WITH {_POSITIONS_CTE},
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM event_log GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.position, coalesce(e.end_offset, 0) AS end_offset,
       coalesce(e.end_offset, 0) - p.position AS lag
FROM positions p LEFT JOIN ends e USING (topic, "partition")"""


def resume_from_group_position(spark: SparkSession, base_dir: str, group: str = RESUME_GROUP) -> DataFrame:
    """Log records from where ``group`` last committed, as a restarted consumer reads them."""
    records = ev.distinct_records(ev.as_text_records(read_event_log(spark, base_dir)))
    out = off.resume_from_position(records, read_table(spark, base_dir, "consumer_offsets"), group)
    return out.select("topic", "partition", "offset", "key", "value", F.col("record_ts").alias("timestamp"))


RESUME_FROM_GROUP_POSITION_SQL = f"""WITH {RECORDS_CTE}, {_POSITIONS_CTE}
SELECT r.topic, r."partition", r."offset", r.key_text AS key, r.value_text AS value, r.record_ts AS timestamp
FROM records r LEFT JOIN (SELECT * FROM positions WHERE group_id = '{RESUME_GROUP}') p USING (topic, "partition")
WHERE r."offset" >= coalesce(p.position, 0)"""


def redelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records the producer delivered more than once (same key and value bytes at a later position)."""
    log = read_event_log(spark, base_dir)
    records = ev.distinct_records(log.select("topic", "partition", "offset", "key", "value"))
    decodable = records.where(ev.parse_object(F.col("value").cast("string")).isNotNull())
    return redeliveries(decodable)


REDELIVERED_RECORDS_SQL = f"""WITH {RECORDS_CTE},
msgs AS (
  SELECT o.topic, o."partition", o."offset", e."key" AS k, e."value" AS v
  FROM objects o JOIN (SELECT DISTINCT ON (topic, "partition", "offset") * FROM event_log) e
    USING (topic, "partition", "offset")
  WHERE e."key" IS NOT NULL
),
ranked AS (
  SELECT *, first_value("partition") OVER g AS first_partition, first_value("offset") OVER g AS first_offset,
         row_number() OVER g AS rn
  FROM msgs WINDOW g AS (PARTITION BY k, v ORDER BY topic, "partition", "offset")
)
SELECT topic, "partition", "offset", first_partition, first_offset FROM ranked WHERE rn > 1"""


def flag_late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that arrived behind a zero-delay watermark on record time, in offset order per partition."""
    records = ev.distinct_records(ev.as_text_records(read_event_log(spark, base_dir)))
    return lt.late_rows(records, "record_ts", "record_ts")


_LATE_CTE = f"""{RECORDS_CTE},
marked AS (
  SELECT *, max(record_ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ts
  FROM records
),
late AS (SELECT * FROM marked WHERE record_ts < watermark_ts)"""

FLAG_LATE_RECORDS_SQL = f"""WITH {_LATE_CTE}
SELECT topic, "partition", "offset", record_ts, watermark_ts,
       epoch_us(watermark_ts) - epoch_us(record_ts) AS behind_us
FROM late"""


def flag_late_origin_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that would be late if windows used origin time (first_time) with zero delay."""
    typed = ev.type_events(read_event_log(spark, base_dir)).where(F.col("first_time").isNotNull())
    return lt.late_rows(typed.select("topic", "partition", "offset", "first_time"), "first_time", "first_time")


FLAG_LATE_ORIGIN_TIME_SQL = f"""WITH {TYPED_CTE},
marked AS (
  SELECT *, max(first_time) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ts
  FROM typed WHERE first_time IS NOT NULL
)
SELECT topic, "partition", "offset", first_time, watermark_ts,
       epoch_us(watermark_ts) - epoch_us(first_time) AS behind_us
FROM marked WHERE first_time < watermark_ts"""


def window_means_with_late(log: DataFrame) -> DataFrame:
    """30-minute means over all points of every window, with the number of late points in each."""
    records = ev.distinct_records(ev.as_text_records(log))
    late = lt.late_rows(records, "record_ts", "record_ts").select("topic", "partition", "offset",
                                                                  F.lit(1).alias("_late"))
    pts = ev.points(ev.type_events(log)).join(late, ["topic", "partition", "offset"], "left")
    out = agg.tumbling_aggregate(pts, [], "record_ts", "30 minutes", [
        F.count(F.lit(1)).alias("n"), F.count("_late").alias("late_n"),
        F.avg("x").alias("avg_x"), F.avg("y").alias("avg_y")])
    return out.select("window_start", "window_end", "n", "late_n", "avg_x", "avg_y")


def repair_late_windows(spark: SparkSession, base_dir: str, result_table: str | None = None) -> DataFrame:
    """Recompute from a full replay the 30-minute means of windows holding late records.

    They replace the rows of these windows in ``result_table``, such as the one that the stream of the same means
    writes; its other windows stay as they are. Returns the corrected windows with their number of late points.
    """
    table = result_table or f"{new_work_dir(spark, 'window-means')}/results"
    return replace_rows(window_means_with_late(read_event_log(spark, base_dir)).where(F.col("late_n") > 0), table)


REPAIR_LATE_WINDOWS_SQL = f"""WITH {TYPED_CTE},
marked AS (
  SELECT *, max(record_ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ts
  FROM records
),
late AS (SELECT topic, "partition", "offset" FROM marked WHERE record_ts < watermark_ts),
flagged AS (
  SELECT pts.*, late."offset" IS NOT NULL AS is_late
  FROM pts LEFT JOIN late ON pts.topic = late.topic AND pts."partition" = late."partition"
                          AND pts."offset" = late."offset"
)
SELECT {window_start('record_ts', HALF_HOUR_US)} AS window_start, {window_end('record_ts', HALF_HOUR_US)} AS window_end,
       count(*) AS n, count(*) FILTER (WHERE is_late) AS late_n, avg(x) AS avg_x, avg(y) AS avg_y
FROM flagged GROUP BY ALL HAVING count(*) FILTER (WHERE is_late) > 0"""


def delivery_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age of notifications when they reach the listener (``feed``) and the log, per 30 minutes of arrival.

    Median, 95th percentile and maximum are exact; an update time after the arrival gives a negative delay.
    """
    feed = nt.flatten(nt.validate(read_feed_messages(spark, base_dir)), ["received_at"])
    log = ev.type_events(read_event_log(spark, base_dir))
    arrivals = feed.select(F.lit("feed").alias("stage"), F.col("received_at").alias("arrival"),
                           parse_iso_time(F.col("last_update_time")).alias("updated")).unionByName(
        log.select(F.lit("log").alias("stage"), F.col("record_ts").alias("arrival"),
                   F.col("last_update_time").alias("updated")))
    delays = agg.with_tumbling_window(arrivals, "arrival", HALF_HOUR_US).withColumn(
        "delay", F.unix_micros("arrival") - F.unix_micros("updated"))
    return exact_percentiles(delays, ["stage", "window_start", "window_end"], "delay",
                             {"p50_us": 50, "p95_us": 95}).withColumnRenamed("largest", "max_us")


DELIVERY_DELAY_SQL = f"""WITH {FEED_VALIDATED_CTE}, {TYPED_CTE},
arrivals AS (
  SELECT 'feed' AS stage, received_at AS arrival, {iso_time('last_update_time')} AS updated FROM flat
  UNION ALL SELECT 'log', record_ts, last_update_time FROM typed
)
SELECT stage, {window_start('arrival', HALF_HOUR_US)} AS window_start, {window_end('arrival', HALF_HOUR_US)} AS window_end,
       count(*) AS n, quantile_disc(epoch_us(arrival) - epoch_us(updated), 0.5) AS p50_us,
       quantile_disc(epoch_us(arrival) - epoch_us(updated), 0.95) AS p95_us,
       max(epoch_us(arrival) - epoch_us(updated)) AS max_us
FROM arrivals WHERE updated IS NOT NULL GROUP BY ALL"""
