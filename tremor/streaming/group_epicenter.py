"""A consumer group that goes on from its committed position, publishes epicenters and commits how far it got."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.windows import duration_us
from tremor.jobs.delivery import _POSITIONS_CTE
from tremor.jobs.duckdb_sql import TYPED_CTE, window_end, window_start
from tremor.operators.aggregates import window_epicenter
from tremor.operators.events import points
from tremor.operators.offsets import group_positions
from tremor.session import new_work_dir
from tremor.sources.sinks import read_batches, write_batch_idempotent
from tremor.sources.tables import read_table, stream_event_log
from tremor.streaming.steps import Step, late_counts, run_steps

GROUP = "quake-epicenter"
EPICENTER = "window_start timestamp, window_end timestamp, n long, weight_sum double, epicenter_x double, epicenter_y double"
COMMIT = "group_id string, topic string, partition int, committed_offset long, committed_at timestamp"
POSITION = "topic string, partition int, position long"


def _start_positions(commits: DataFrame, group: str, path: str) -> DataFrame:
    """Where ``group`` starts, as written on its first start: later commits do not move what a trigger reads again."""
    spark = commits.sparkSession
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        positions = group_positions(commits.where(F.col("group_id") == group)).drop("group_id")
        positions.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(POSITION).parquet(path)


def run_group_epicenter(log: DataFrame, commits: DataFrame, group: str, work: str, size: str = "30 minutes",
                        publish: Callable[[DataFrame, int], None] | None = None,
                        commit: Callable[[DataFrame, int], None] | None = None):
    """Stream weighted epicenters of ``log`` (a stream of log records) from the position of ``group`` in ``commits``.

    For each trigger, closed windows go to ``publish`` and then the next offset of each partition to ``commit``, both with
    the number of the trigger. By default they are written to ``<work>/results`` and ``<work>/commits``. A stop in
    between repeats the trigger with the same rows and number, so a sink that replaces a trigger's rows
    holds each window once. Records that came after their window closed are counted in ``<work>/late``.
    """
    publish = publish or (lambda rows, number: write_batch_idempotent(rows, f"{work}/results", number))
    commit = commit or (lambda rows, number: write_batch_idempotent(rows, f"{work}/commits", number))
    starts = _start_positions(commits, group, f"{work}/start")
    size_us = duration_us(size)

    def step(now: Step) -> None:
        write_batch_idempotent(late_counts(now, {"group_epicenter": (size_us, size_us)}), f"{work}/late", now.batch_id)
        end = F.unix_micros("window_end")
        if now.clock is not None:
            # Windows that had closed before are left out, and late records with them.
            still_open = F.lit(True) if now.clock_before is None else end > now.clock_before
            rows = window_epicenter(points(now.kept.unionByName(now.new)), size=size)
            publish(rows.where(still_open & (end <= now.clock)), now.batch_id)
        reached = now.batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
        commit(reached.select(F.lit(group).alias("group_id"), "topic", "partition", "committed_offset",
                              F.current_timestamp().alias("committed_at")), now.batch_id)

    wanted = (log.join(starts, ["topic", "partition"], "left")
              .where(F.col("offset") >= F.coalesce("position", F.lit(0))).drop("position"))
    return run_steps(wanted, work, size_us, step)


def stream_group_epicenter(spark: SparkSession, base_dir: str, group: str = GROUP) -> DataFrame:
    """30-minute epicenters that ``group`` publishes when it goes on from its committed position."""
    work = new_work_dir(spark, "group-epicenter")
    run_group_epicenter(stream_event_log(spark, base_dir), read_table(spark, base_dir, "consumer_offsets"), group, work)
    return read_batches(spark, f"{work}/results", EPICENTER)


STREAM_GROUP_EPICENTER_SQL = f"""WITH {TYPED_CTE}, {_POSITIONS_CTE},
wanted AS (
  SELECT t.* FROM typed t LEFT JOIN (SELECT * FROM positions WHERE group_id = '{GROUP}') p USING (topic, "partition")
  WHERE t."offset" >= coalesce(p.position, 0)
),
epicenters AS (
  SELECT {window_start('record_ts', 1_800_000_000)} AS window_start, {window_end('record_ts', 1_800_000_000)} AS window_end,
         count(*) AS n, coalesce(sum(CASE WHEN mag > 0 THEN mag END), 0.0) AS weight_sum,
         sum(CASE WHEN mag > 0 THEN mag * x END) / sum(CASE WHEN mag > 0 THEN mag END) AS epicenter_x,
         sum(CASE WHEN mag > 0 THEN mag * y END) / sum(CASE WHEN mag > 0 THEN mag END) AS epicenter_y
  FROM wanted WHERE isfinite(x) AND isfinite(y)
  GROUP BY ALL
)
SELECT * FROM epicenters WHERE window_end <= (SELECT max(record_ts) FROM wanted)"""
