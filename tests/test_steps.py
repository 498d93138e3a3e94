"""Streams cut into any triggers, stopped at any point and started again. All records are made up."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import at, feed_frame, flat_event, land_log_file, notification
from tests.compare import assert_same_rows
from tremor.jobs import feed
from tremor.sources.sinks import read_batches, write_batch_idempotent
from tremor.sources.tables import stream_event_log
from tremor.streaming import group_epicenter as ge
from tremor.streaming import settled_events as se

SIZE, SLIDE = 60, 5
COMMITS = "group_id string, topic string, partition int, committed_offset long, committed_at timestamp"
LATE = "job string, batch_id long, input_rows long, late long, dropped long"


def log_stream(spark, landing):
    return stream_event_log(spark, landing, None, 1)


def expected_windows(triggers):
    """Each record counts in its windows that end behind the clock it was read at."""
    windows, clock, late, dropped = {}, None, [], []
    for records in triggers:
        now_late = now_dropped = 0
        for number, eid, t, x in records:
            starts = range((t - SIZE) // SLIDE + 1, t // SLIDE + 1)
            inside = [k for k in starts if clock is None or k * SLIDE + SIZE > clock]
            now_late, now_dropped = now_late + (len(inside) < len(starts)), now_dropped + (not inside)
            for k in inside:
                windows.setdefault(eid, {}).setdefault(k, []).append((number, x))
        late.append(now_late)
        dropped.append(now_dropped)
        clock = max([t for _, _, t, _ in records] + ([] if clock is None else [clock]), default=clock)
    return windows, clock, late, dropped


def expected_runs(triggers):
    """Closed windows of one earthquake with the same records, joined with their neighbours; and late and dropped records."""
    windows, clock, late, dropped = expected_windows(triggers)
    runs = []
    for eid, found in windows.items():
        first = None
        for k in sorted(found):
            if found.get(k - 1) != found[k]:
                first = k
            if found.get(k + 1) != found[k] and k * SLIDE + SIZE <= clock:
                xs = [x for _, x in found[k]]
                runs.append((eid, first * SLIDE, k * SLIDE, k - first + 1, len(xs), round(sum(xs) / len(xs), 6)))
    return sorted(runs), late, dropped


def made_up_triggers(seed, n):
    random.seed(seed)
    number, triggers = 0, []
    for i in range(n):
        records = []
        for _ in range(random.choice([0, 1, 3, 12])):
            t = max(0, 40 * i + random.randint(-20, 40) - random.choice([0, 0, 0, 50, 90]))
            records.append((number, random.choice("aaab"), t, float(random.randint(-9, 9))))
            number += 1
        triggers.append(records)
    return triggers


def land(landing, i, records, extra=()):
    rows = [(0, n, at(t), flat_event(eid, x, 0.0)) for n, eid, t, x in records]
    path = f"{landing}/part-{i:03d}.parquet"
    land_log_file(path, rows + rows[:1] + list(extra))  # one record is read twice
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def expected_episodes(triggers, quiet):
    """Settled episodes ``(id, start, end, records, x of the latest)`` and dropped records, from one record at a time."""
    clock, open_, settled, dropped = None, [], [], []
    for records in triggers:
        dropped.append(0)
        for _, eid, t, x in sorted(records, key=lambda r: r[2]):
            if clock is not None and t + quiet <= clock:
                dropped[-1] += 1
                continue
            near = [e for e in open_ if e[0] == eid and e[1] - quiet < t < e[2] + quiet]
            open_ = [e for e in open_ if e not in near]
            times = [t for e in near for t in (e[1], e[2])] + [t]
            number = next(n for n, i, when, place in records if (i, when, place) == (eid, t, x))
            latest = max([e[4] for e in near] + [(t, number, x)])
            open_.append((eid, min(times), max(times), sum(e[3] for e in near) + 1, latest))
        clock = max([t for _, _, t, _ in records] + ([] if clock is None else [clock]))
        settled += [e for e in open_ if e[2] + quiet <= clock]
        open_ = [e for e in open_ if e[2] + quiet > clock]
    return sorted((*e[:4], e[4][2]) for e in settled), dropped


@pytest.mark.parametrize("seed", [3, 4])
def test_each_settled_episode_comes_once(spark, tmp_path, seed):
    triggers = [t for t in made_up_triggers(seed, 12) if t]
    os.makedirs(f"{tmp_path}/landing")
    for i, records in enumerate(triggers):
        land(f"{tmp_path}/landing", i, records)
        if i in (2, 3):  # stops and starts again
            se.run_settled_events(log_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/out", "30 seconds")
    se.run_settled_events(log_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/out", "30 seconds")
    episodes, dropped = expected_episodes(triggers, 30)
    zero = int(at().timestamp())
    found = read_batches(spark, f"{tmp_path}/out/results", se.SETTLED).select(
        "id", F.unix_seconds("episode_start") - zero, F.unix_seconds("episode_end") - zero, "n", "x")
    assert sorted(map(tuple, found.collect())) == episodes != []
    counts = spark.read.schema(LATE).parquet(f"{tmp_path}/out/late").orderBy("batch_id").collect()
    assert [r["dropped"] for r in counts] == dropped


def test_a_group_stopped_between_result_and_commit(spark, tmp_path):
    landing, work = f"{tmp_path}/landing", f"{tmp_path}/out"
    os.makedirs(landing)
    land(landing, 0, [(0, "before", 1, 50.0), (1, "a", 100, 10.0), (2, "b", 1900, 2.0)])
    land(landing, 1, [(3, "late", 200, 90.0), (4, "c", 2000, 4.0), (5, "d", 4000, 6.0)], [(1, 0, at(2100), flat_event("e", 6.0, 0.0))])
    commits = spark.createDataFrame([("g", "quake_events", 0, 1, at(5)), ("g", "quake_events", 0, 0, at(4)), ("other", "quake_events", 0, 5, at(9))], COMMITS)
    stops = []

    def commit(rows, number):
        if number == 1 and not stops:
            stops.append(number)
            raise RuntimeError("stopped for the test")
        write_batch_idempotent(rows, f"{work}/commits", number)

    run = lambda: ge.run_group_epicenter(log_stream(spark, landing), commits, "g", work, commit=commit)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    run()
    rows = read_batches(spark, f"{work}/results", ge.EPICENTER).orderBy("window_start").collect()
    assert [(r["window_start"].minute, r["n"], r["epicenter_x"]) for r in rows] == [(0, 1, 10.0), (30, 3, 4.0)]
    reached = read_batches(spark, f"{work}/commits", COMMITS).groupBy("partition").agg(F.max("committed_offset")).collect()
    assert sorted(map(tuple, reached)) == [(0, 6), (1, 1)] and stops
    assert [r["dropped"] for r in spark.read.schema(LATE).parquet(f"{work}/late").orderBy("batch_id").collect()] == [0, 1]


@pytest.mark.parametrize("query, statement", [
                                              (ge.stream_group_epicenter, ge.STREAM_GROUP_EPICENTER_SQL),
                                              (se.stream_settled_events, se.STREAM_SETTLED_EVENTS_SQL)])
def test_streams_match_their_statements(spark, sf0001, query, statement):
    assert_same_rows(query(spark, sf0001), statement, sf0001)


def test_a_job_run_again_replaces_its_results(spark, tmp_path):
    messages = [notification(f"q{i}", lastupdate=f"2024-01-01T0{i % 3}:00:00Z") for i in range(7)]
    for n in (4, 7, 7):
        feed_frame(spark, messages[:n]).write.mode("overwrite").parquet(f"{tmp_path}/feed_messages.parquet")
        out = feed.epicenter_job(spark, str(tmp_path), f"{tmp_path}/out")
        assert sum(r["n"] for r in out.collect()) == n and out.count() == 3
        assert spark.read.parquet(f"{tmp_path}/out/records").count() == n
