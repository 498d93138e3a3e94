"""Small hand-made inputs shaped like the real tables (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from tremor.schemas import FEED_MESSAGE_SCHEMA, LOG_RECORD_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float = 0, ms: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds, milliseconds=ms)


def flat_event(eid: str, x, y, mag=2.0, action="update", first="2024-01-01T00:00:00.0Z",
               last="2024-01-01T00:00:00.000000Z", **extra) -> dict:
    event = {"action": action, "id": eid, "auth": "XYZ", "geometry_type": "Point", "coordinates": [x, y, -10.0],
             "first_time": first, "last_update_time": last, "evtype": "uk", "mag": mag, "magtype": "ml",
             "lat": y, "lon": x, "depth": 10.0}
    event.update(extra)
    return event


def log_rows(records: list[tuple]) -> list[tuple]:
    """(partition, offset, timestamp, value) or (..., value, key) tuples to event-log rows."""
    rows = []
    for rec in records:
        partition, offset, ts, value = rec[:4]
        text = value if isinstance(value, str) or value is None else json.dumps(value)
        key = rec[4] if len(rec) > 4 else (json.loads(text).get("id") if text and text.startswith("{") else None)
        rows.append((key.encode() if key else None, text.encode() if text is not None else None,
                     "quake_events", partition, offset, ts, 0))
    return rows


def log_frame(spark, records: list[tuple]):
    return spark.createDataFrame(log_rows(records), LOG_RECORD_SCHEMA)


def notification(eid: str = "20240105_0000042", **props) -> dict:
    """A raw notification in the feed's format. The quake is made up: place, size, times and codes name no real event."""
    p = {"source_id": "5550123", "source_catalog": "TEST-RT", "lastupdate": "2024-01-05T07:41:12.250731Z",
         "time": "2024-01-05T07:20:03.4Z", "flynn_region": "NORTHERN TESTING RIDGE", "lat": -33.508,
         "lon": 141.37, "depth": 7.5, "evtype": "uk", "auth": "ABC", "mag": 4.6, "magtype": "mb", "unid": eid}
    p.update(props)
    p = {k: v for k, v in p.items() if v is not _ABSENT}
    return {"action": "create", "data": {"type": "Feature", "geometry": {"type": "Point",
            "coordinates": [141.37, -33.508, -7.5]}, "id": eid, "properties": p}}


class _Absent:
    pass


_ABSENT = _Absent()
ABSENT = _ABSENT


def feed_frame(spark, payloads: list):
    rows = [(i + 1, at(i), p if p is None or isinstance(p, str) else json.dumps(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_MESSAGE_SCHEMA)


def land_log_file(path: str, records: list[tuple]) -> None:
    """Write event-log rows as one Parquet file, as a landing process would."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    rows = log_rows(records)
    table = pa.table({
        "key": pa.array([r[0] for r in rows], pa.binary()),
        "value": pa.array([r[1] for r in rows], pa.binary()),
        "topic": pa.array([r[2] for r in rows], pa.string()),
        "partition": pa.array([r[3] for r in rows], pa.int32()),
        "offset": pa.array([r[4] for r in rows], pa.int64()),
        "timestamp": pa.array([r[5] for r in rows], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([r[6] for r in rows], pa.int32()),
    })
    pq.write_table(table, path)
