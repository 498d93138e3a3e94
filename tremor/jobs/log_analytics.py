"""Batch analyses of the event log: decoding, counts, centres and epicenters per window.

Every job reads ``event_log`` from ``base_dir``, decodes each distinct record once
and aggregates. Event time is the record timestamp unless the job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.jobs.duckdb_sql import RECORDS_CTE, TYPED_CTE, window_end, window_start
from tremor.operators import aggregates as agg
from tremor.operators import events as ev
from tremor.operators.epicenters import epicenter_influence as influence
from tremor.operators.geomedian import window_geometric_median as geometric_median
from tremor.schemas import TYPED_EVENT_COLUMNS
from tremor.sources.sinks import print_results
from tremor.sources.tables import read_event_log

HALF_HOUR_US = 1_800_000_000


def type_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed flat events of the log with longitude ``x`` and latitude ``y``; the input of every analysis."""
    return ev.type_events(read_event_log(spark, base_dir), wide=True).select(*TYPED_EVENT_COLUMNS)


TYPE_EVENTS_SQL = f"""WITH {TYPED_CTE}
SELECT topic, "partition", "offset", record_ts, action, id, auth, geometry_type, coordinates,
       first_time, last_update_time, evtype, mag, magtype, lat, lon, depth, x, y
FROM typed"""


def corrupt_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that cannot be decoded (tombstones, test-producer text), set aside with a reason."""
    return ev.corrupt_records(read_event_log(spark, base_dir))


CORRUPT_LOG_RECORDS_SQL = f"""WITH {RECORDS_CTE}
SELECT topic, "partition", "offset", key_text AS key, value_text AS value, record_ts AS timestamp,
       CASE WHEN value_text IS NULL THEN 'null_value' ELSE 'malformed_json' END AS reason
FROM records
WHERE value_text IS NULL OR NOT json_valid(value_text) OR json_type(CAST(value_text AS JSON)) <> 'OBJECT'
   OR NOT regexp_matches(value_text, '^[ \\t\\r\\n]*\\{{')"""


def log_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.points(ev.type_events(read_event_log(spark, base_dir)))


def mean_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall planar mean of all located messages; one row even with no data (n = 0, null means)."""
    return agg.mean_coordinates(log_points(spark, base_dir))


MEAN_COORDINATES_SQL = f"WITH {TYPED_CTE} SELECT count(*) AS n, avg(x) AS avg_x, avg(y) AS avg_y FROM pts"


def mean_coordinates_by_action(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean coordinates per action text (case and blanks kept, null its own key)."""
    return agg.mean_coordinates(log_points(spark, base_dir), ["action"])


MEAN_COORDINATES_BY_ACTION_SQL = (f"WITH {TYPED_CTE} SELECT action, count(*) AS n, avg(x) AS avg_x, "
                                  f"avg(y) AS avg_y FROM pts GROUP BY action")


def mean_coordinates_by_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean location of each earthquake over all its messages (no time window)."""
    pts = log_points(spark, base_dir).where(F.col("id").isNotNull())
    return agg.mean_coordinates(pts, ["id"])


MEAN_COORDINATES_BY_EVENT_SQL = (f"WITH {TYPED_CTE} SELECT id, count(*) AS n, avg(x) AS avg_x, "
                                 f"avg(y) AS avg_y FROM pts WHERE id IS NOT NULL GROUP BY id")


def window_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean coordinates of all messages in each 30-minute window of record time."""
    return agg.window_centroid(log_points(spark, base_dir))


WINDOW_CENTROID_SQL = f"""WITH {TYPED_CTE}
SELECT {window_start('record_ts', HALF_HOUR_US)} AS window_start, {window_end('record_ts', HALF_HOUR_US)} AS window_end,
       count(*) AS n, avg(x) AS avg_x, avg(y) AS avg_y
FROM pts GROUP BY ALL"""


def window_epicenter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Magnitude-weighted epicenter of all messages in each 30-minute window of record time."""
    return agg.window_epicenter(log_points(spark, base_dir))


def _epicenter_select(time_expr: str, source: str, where: str = "TRUE") -> str:
    return f"""SELECT {window_start(time_expr, HALF_HOUR_US)} AS window_start, {window_end(time_expr, HALF_HOUR_US)} AS window_end,
       count(*) AS n,
       coalesce(sum(CASE WHEN mag > 0 THEN mag END), 0.0) AS weight_sum,
       sum(CASE WHEN mag > 0 THEN mag * x END) / sum(CASE WHEN mag > 0 THEN mag END) AS epicenter_x,
       sum(CASE WHEN mag > 0 THEN mag * y END) / sum(CASE WHEN mag > 0 THEN mag END) AS epicenter_y
FROM {source} WHERE {where} GROUP BY ALL"""


WINDOW_EPICENTER_SQL = f"WITH {TYPED_CTE} " + _epicenter_select("record_ts", "pts")


def window_epicenter_origin_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted epicenter per 30-minute window of origin time: all revisions of a quake share a window."""
    pts = log_points(spark, base_dir).where(F.col("first_time").isNotNull())
    return agg.window_epicenter(pts, time_col="first_time")


WINDOW_EPICENTER_ORIGIN_TIME_SQL = (f"WITH {TYPED_CTE} "
                                    + _epicenter_select("first_time", "pts", "first_time IS NOT NULL"))


def window_median_center(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median longitude and latitude per 30-minute window, robust to outliers."""
    return agg.window_median_center(log_points(spark, base_dir))


WINDOW_MEDIAN_CENTER_SQL = f"""WITH {TYPED_CTE}
SELECT {window_start('record_ts', HALF_HOUR_US)} AS window_start, {window_end('record_ts', HALF_HOUR_US)} AS window_end,
       count(*) AS n, median(x) AS median_x, median(y) AS median_y
FROM pts GROUP BY ALL"""


def window_distinct_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and distinct earthquakes per 30-minute window: how much revisions inflate counts."""
    return agg.window_distinct_events(ev.type_events(read_event_log(spark, base_dir)))


WINDOW_DISTINCT_EVENTS_SQL = f"""WITH {TYPED_CTE}
SELECT {window_start('record_ts', HALF_HOUR_US)} AS window_start, {window_end('record_ts', HALF_HOUR_US)} AS window_end,
       count(*) AS n_records, count(DISTINCT id) AS n_events
FROM typed WHERE id IS NOT NULL GROUP BY ALL"""


def _counted_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct decodable records with every field as text, as the count jobs read them."""
    decoded = ev.decode_events_as_text(read_event_log(spark, base_dir))
    return ev.distinct_records(decoded.where(~F.col("corrupt")).select("topic", "partition", "offset",
                                                                     "record_ts", "action"))


def window_count_job(spark: SparkSession, base_dir: str, print_rows: bool = True) -> DataFrame:
    """Messages per action over 5 ms windows sliding by 2 ms; the tasks print the rows unless told not to."""
    out = agg.window_counts(_counted_records(spark, base_dir), ["action"], "record_ts",
                            "5 milliseconds", "2 milliseconds")
    if print_rows:
        print_results(out)
    return out


def window_counts_2min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per action over 2-minute windows sliding by 5 seconds (24 per message)."""
    return agg.window_counts(_counted_records(spark, base_dir), ["action"], "record_ts", "2 minutes", "5 seconds")


def window_counts_15min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per action over 15-minute windows sliding by 5 minutes (3 per message)."""
    return agg.window_counts(_counted_records(spark, base_dir), ["action"], "record_ts", "15 minutes", "5 minutes")


def tumbling_counts_30min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per action in 30-minute tumbling windows."""
    return agg.window_counts(_counted_records(spark, base_dir), ["action"], "record_ts", "30 minutes", None)


def _sliding_count_sql(size_us: int, slide_us: int) -> str:
    # Brute force: every window start k*slide with k*slide <= t < k*slide + size.
    return f"""WITH {RECORDS_CTE},
src AS (SELECT j->>'$.action' AS action, epoch_us(record_ts) AS t FROM objects),
ks AS (SELECT action, t, unnest(range((t - {size_us}) // {slide_us} + 1, t // {slide_us} + 1)) AS k FROM src)
SELECT action, make_timestamp(k * {slide_us}) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(k * {slide_us} + {size_us}) AT TIME ZONE 'UTC' AS window_end, count(*) AS n
FROM ks WHERE k * {slide_us} <= t AND t < k * {slide_us} + {size_us}
GROUP BY ALL"""


WINDOW_COUNT_JOB_SQL = _sliding_count_sql(5_000, 2_000)
WINDOW_COUNTS_2MIN_SQL = _sliding_count_sql(120_000_000, 5_000_000)
WINDOW_COUNTS_15MIN_SQL = _sliding_count_sql(900_000_000, 300_000_000)
TUMBLING_COUNTS_30MIN_SQL = _sliding_count_sql(HALF_HOUR_US, HALF_HOUR_US)



def window_geometric_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Robust epicenter per 30-minute window: the point of least total distance to its messages."""
    return geometric_median(log_points(spark, base_dir))


def describe_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable text for each 30-minute window mean of the log and for the overall mean."""
    return agg.describe_means(ev.type_events(read_event_log(spark, base_dir)))


def _mean_text_sql(s: str, n: str) -> str:
    q = f"((2 * abs({s}) + {n} * 1000) // ({n} * 2000))"
    return (f"(CASE WHEN {s} < 0 THEN '-' ELSE '' END || CAST({q} // 1000000 AS VARCHAR) || '.' || "
            f"lpad(CAST({q} % 1000000 AS VARCHAR), 6, '0'))")


DESCRIBE_RESULTS_SQL = f"""WITH {TYPED_CTE},
u AS (
  SELECT record_ts, isfinite(x) AND isfinite(y) AS is_point,
         CASE WHEN isfinite(x) AND isfinite(y) THEN CAST(round(x * 1000000000) AS HUGEINT) END AS xn,
         CASE WHEN isfinite(x) AND isfinite(y) THEN CAST(round(y * 1000000000) AS HUGEINT) END AS yn
  FROM typed
),
m AS (
  SELECT 'window' AS kind, {window_start('record_ts', HALF_HOUR_US)} AS window_start,
         {window_end('record_ts', HALF_HOUR_US)} AS window_end,
         count(*) FILTER (WHERE is_point) AS n, sum(xn) AS sx, sum(yn) AS sy
  FROM u GROUP BY ALL
  UNION ALL
  SELECT 'overall', NULL, NULL, count(*) FILTER (WHERE is_point), sum(xn), sum(yn) FROM u
)
SELECT kind, window_start, window_end,
       CASE WHEN n = 0 THEN 'No coordinates in the window'
            ELSE 'Average: (' || {_mean_text_sql('sx', 'n')} || ', ' || {_mean_text_sql('sy', 'n')} || ')' END AS text
FROM m"""


def window_epicenter_wrapped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Magnitude-weighted epicenter per 30-minute window with longitudes averaged on the circle,
    so a cluster of quakes straddling longitude 180 is placed near 180, not near 0."""
    return agg.window_epicenter_wrapped(log_points(spark, base_dir))


WINDOW_EPICENTER_WRAPPED_SQL = f"""WITH {TYPED_CTE},
w AS (SELECT *, CASE WHEN mag > 0 THEN mag END AS wt FROM pts)
SELECT {window_start('record_ts', HALF_HOUR_US)} AS window_start, {window_end('record_ts', HALF_HOUR_US)} AS window_end,
       count(*) AS n, coalesce(sum(wt), 0.0) AS weight_sum,
       CASE WHEN abs(sum(wt * sin(radians(x)))) + abs(sum(wt * cos(radians(x)))) > 0
            THEN degrees(atan2(sum(wt * sin(radians(x))), sum(wt * cos(radians(x))))) END AS epicenter_x,
       sum(wt * y) / sum(wt) AS epicenter_y
FROM w GROUP BY ALL"""


def epicenter_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each earthquake pulls the epicenter of its 30-minute window, and where it would lie without it."""
    return influence(log_points(spark, base_dir))


EPICENTER_INFLUENCE_SQL = f"""WITH {TYPED_CTE},
w AS (SELECT {window_start('record_ts', HALF_HOUR_US)} AS window_start, id, x, y, CASE WHEN mag > 0 THEN mag END AS wt FROM pts),
quakes AS (SELECT window_start, id, count(*) AS n, coalesce(sum(wt), 0.0) AS weight_sum FROM w WHERE id IS NOT NULL GROUP BY ALL),
whole AS (SELECT window_start, sum(wt * x) / sum(wt) AS epicenter_x, sum(wt * y) / sum(wt) AS epicenter_y FROM w GROUP BY ALL),
rest AS (
  SELECT q.window_start, q.id, sum(wt * x) / sum(wt) AS without_x, sum(wt * y) / sum(wt) AS without_y
  FROM quakes q JOIN w ON w.window_start = q.window_start AND w.id IS DISTINCT FROM q.id GROUP BY ALL
)
SELECT window_start, id, n, weight_sum, epicenter_x, epicenter_y, without_x, without_y,
       sqrt((without_x - epicenter_x) ** 2 + (without_y - epicenter_y) ** 2) AS shift
FROM quakes JOIN whole USING (window_start) LEFT JOIN rest USING (window_start, id)"""
