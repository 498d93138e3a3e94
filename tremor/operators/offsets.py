"""Consumer-group positions on the log: where a group resumes, and how far behind it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION_KEY = ["group_id", "topic", "partition"]


def group_positions(commits: DataFrame) -> DataFrame:
    """Position per (group, topic, partition): offset of the latest commit by time; null means earliest (0).

    Repeated identical commits collapse; the commit history is small (a few rows per
    partition and group), and ``max_by`` pre-aggregates it anyway.
    """
    latest = commits.groupBy(*POSITION_KEY).agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed"))
    return latest.select(*POSITION_KEY, F.coalesce("committed", F.lit(0)).cast("long").alias("position"))


def end_offsets(log: DataFrame) -> DataFrame:
    """Next offset to be written per (topic, partition): the largest offset plus one."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Per (group, topic, partition) with commits: position, end offset (0 for an empty partition) and lag."""
    pos = group_positions(commits)
    ends = end_offsets(log)
    joined = pos.join(ends, ["topic", "partition"], "left")
    end = F.coalesce("end_offset", F.lit(0)).cast("long")
    return joined.select("group_id", "topic", "partition", "position", end.alias("end_offset"),
                         (end - F.col("position")).alias("lag"))


def starting_offsets(commits: DataFrame, group: str) -> dict[int, int]:
    """``{partition: offset}`` for a Kafka source's ``startingOffsets`` (one row per partition)."""
    pos = group_positions(commits.where(F.col("group_id") == group))
    return {r["partition"]: r["position"] for r in pos.select("partition", "position").collect()}


def resume_from_position(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records at or after the group's position; partitions it never committed are read from the start.

    The positions table has one row per partition of the topic; adaptive execution
    broadcasts it after measuring it, so the log itself is never shuffled for the join.
    """
    pos = group_positions(commits.where(F.col("group_id") == group)).drop("group_id")
    joined = records.join(pos, ["topic", "partition"], "left")
    return joined.where(F.col("offset") >= F.coalesce("position", F.lit(0))).drop("position")
