"""Each earthquake's settled solution: one row when no update has come for a while, for readers of an append-only topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.functions.windows import duration_us, pane_index
from tremor.jobs.duckdb_sql import TYPED_CTE
from tremor.session import new_work_dir
from tremor.sources.sinks import read_batches, write_batch_idempotent
from tremor.sources.tables import stream_event_log
from tremor.streaming.steps import RECORD, Step, late_counts, run_steps

QUIET = "240 minutes"
_VERSION = ["last_update_time", "record_ts", "topic", "partition", "offset", "first_time", "mag", "depth", "x", "y"]
EPISODE = ("id string, episode_start timestamp, episode_end timestamp, n long, version struct<last_update_time: timestamp, "
           "record_ts: timestamp, topic: string, partition: int, offset: long, first_time: timestamp, mag: double, depth: double, "
           "x: double, y: double>, closed boolean")
SETTLED = ("id string, episode_start timestamp, episode_end timestamp, n long, topic string, partition int, offset long, "
           "first_time timestamp, last_update_time timestamp, mag double, depth double, x double, y double")


def join_episodes(parts: DataFrame, quiet_us: int) -> DataFrame:
    """Join parts of episodes of one id that lie less than ``quiet_us`` apart; each part has the columns of an episode."""
    by_start = Window.partitionBy("id").orderBy("episode_start", "episode_end")
    reached = F.max("episode_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("episode_start") - F.unix_micros(reached) >= quiet_us
    numbered = parts.withColumn("apart", apart.cast("int")).withColumn("episode", F.sum(F.coalesce("apart", F.lit(0))).over(by_start))
    return numbered.groupBy("id", "episode").agg(
        F.min("episode_start").alias("episode_start"), F.max("episode_end").alias("episode_end"), F.sum("n").alias("n"),
        F.max("version").alias("version")).drop("episode")


def run_settled_events(log: DataFrame, work: str, quiet: str = QUIET):
    """Write the episodes that each trigger of ``log`` closes to ``<work>/results``, and its late records to ``<work>/late``.

    An episode is a run of one id's records, each less than ``quiet`` after the one before. It closes once the clock is ``quiet``
    past its last record, and no later record joins it. Between triggers only a summary of each open episode is kept. Records are
    summed up per id and stretch of ``quiet`` first, which belong to one episode in any case, so a much-revised id is no burden.
    """
    quiet_us = duration_us(quiet)

    def step(now: Step) -> None:
        spark = now.batch.sparkSession
        write_batch_idempotent(late_counts(now, {"settled_events": (quiet_us, 1)}), f"{work}/late", now.batch_id)
        in_time = F.col("read_at").isNull() | (F.unix_micros("record_ts") + quiet_us > F.col("read_at"))
        parts = (now.new.where(F.col("id").isNotNull() & in_time).groupBy("id", pane_index(F.col("record_ts"), quiet_us).alias("stretch"))
                 .agg(F.min("record_ts").alias("episode_start"), F.max("record_ts").alias("episode_end"), F.count("*").alias("n"),
                      F.max(F.struct(*_VERSION)).alias("version")).drop("stretch"))
        if now.batch_id:
            before = spark.read.schema(EPISODE).parquet(f"{work}/episodes/batch_id={now.batch_id - 1}")
            parts = parts.unionByName(before.where(~F.col("closed")).drop("closed"))
        closed = F.coalesce(F.unix_micros("episode_end") + quiet_us <= F.lit(now.clock).cast("long"), F.lit(False))
        write_batch_idempotent(join_episodes(parts, quiet_us).withColumn("closed", closed), f"{work}/episodes", now.batch_id)
        settled = spark.read.schema(EPISODE).parquet(f"{work}/episodes/batch_id={now.batch_id}").where("closed")
        write_batch_idempotent(settled.select("*", "version.*").select(*[c.split()[0] for c in SETTLED.split(", ")]), f"{work}/results", now.batch_id)

    record = f"{RECORD}, first_time timestamp, last_update_time timestamp, depth double"
    return run_steps(log, work, quiet_us, step, record=record)


def stream_settled_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled solutions of earthquakes without an update for 240 minutes, from the event log read as a stream."""
    work = new_work_dir(spark, "settled-events")
    run_settled_events(stream_event_log(spark, base_dir), work)
    return read_batches(spark, f"{work}/results", SETTLED)


STREAM_SETTLED_EVENTS_SQL = f"""WITH {TYPED_CTE},
gaps AS (
  SELECT *, record_ts - lag(record_ts) OVER (PARTITION BY id ORDER BY record_ts) >= INTERVAL 240 MINUTE AS apart
  FROM typed WHERE id IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (apart) OVER (PARTITION BY id ORDER BY record_ts RANGE UNBOUNDED PRECEDING) AS episode FROM gaps
),
ranked AS (
  SELECT *, min(record_ts) OVER e AS episode_start, max(record_ts) OVER e AS episode_end, count(*) OVER e AS n,
         row_number() OVER (PARTITION BY id, episode ORDER BY last_update_time DESC NULLS LAST, record_ts DESC, topic DESC,
                            "partition" DESC, "offset" DESC) AS place
  FROM numbered WINDOW e AS (PARTITION BY id, episode)
)
SELECT id, episode_start, episode_end, n, topic, "partition", "offset", first_time, last_update_time, mag, depth, x, y
FROM ranked WHERE place = 1 AND episode_end + INTERVAL 240 MINUTE <= (SELECT max(record_ts) FROM typed)"""
