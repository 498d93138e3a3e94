"""DuckDB SQL building blocks for the statements that restate each job's result.

They restate the decoding rules independently of the Spark code: the same
record identity, JSON kinds, number and ISO-8601 time rules.
"""

# Text holding a decimal number, as the decoders accept it.
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
# ISO-8601 date with optional time and zone, as the decoders accept it.
ISO_RE = (r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]{1,6})?)?"
          r"(Z|[+-][0-9]{2}:?[0-9]{2})?)?")


def number(expr: str) -> str:
    """DuckDB expression: JSON value ``expr`` as DOUBLE when a number or decimal text."""
    return (f"(CASE WHEN json_type({expr}) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST({expr}->>'$' AS DOUBLE) "
            f"WHEN json_type({expr}) = 'VARCHAR' AND regexp_full_match({expr}->>'$', '{DECIMAL_RE}') "
            f"THEN CAST({expr}->>'$' AS DOUBLE) END)")


def iso_time(expr: str) -> str:
    """DuckDB expression: text ``expr`` as a UTC TIMESTAMPTZ, or NULL."""
    def part(i: int) -> str:
        return f"regexp_extract({expr}, '^{ISO_RE}$', {i})"

    zone = part(4)
    offset_min = (f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
                  f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
                  f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(right({zone}, 2) AS INTEGER)) END)")
    local = (f"CAST({part(1)} || ' ' || coalesce(nullif({part(2)}, ''), '00:00') || "
             f"coalesce(nullif({part(3)}, ''), ':00') AS TIMESTAMP)")
    return (f"(CASE WHEN regexp_full_match({expr}, '{ISO_RE}') THEN "
            f"({local} - to_minutes({offset_min})) AT TIME ZONE 'UTC' END)")


def window_start(ts: str, size_us: int) -> str:
    return f"(make_timestamp((epoch_us({ts}) // {size_us}) * {size_us}) AT TIME ZONE 'UTC')"


def window_end(ts: str, size_us: int) -> str:
    return f"(make_timestamp((epoch_us({ts}) // {size_us}) * {size_us} + {size_us}) AT TIME ZONE 'UTC')"


# Distinct log records with their value as text, and typed events of the decodable ones.
RECORDS_CTE = """
records AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", "timestamp" AS record_ts,
         decode("key") AS key_text, decode("value") AS value_text
  FROM event_log
),
objects AS (
  SELECT *, CAST(value_text AS JSON) AS j
  FROM records
  WHERE value_text IS NOT NULL AND json_valid(value_text)
    AND json_type(CAST(value_text AS JSON)) = 'OBJECT'
)"""

TYPED_CTE = RECORDS_CTE + f""",
typed0 AS (
  SELECT topic, "partition", "offset", record_ts,
         j->>'$.action' AS action, j->>'$.id' AS id, j->>'$.auth' AS auth,
         j->>'$.geometry_type' AS geometry_type,
         CASE WHEN json_type(j, '$.coordinates') = 'ARRAY' THEN
           list_transform(CAST(json_extract(j, '$.coordinates') AS JSON[]), lambda e: {number('e')})
         END AS coordinates,
         {iso_time("(j->>'$.first_time')")} AS first_time,
         {iso_time("(j->>'$.last_update_time')")} AS last_update_time,
         j->>'$.evtype' AS evtype,
         {number("json_extract(j, '$.mag')")} AS mag,
         j->>'$.magtype' AS magtype,
         {number("json_extract(j, '$.lat')")} AS lat,
         {number("json_extract(j, '$.lon')")} AS lon,
         {number("json_extract(j, '$.depth')")} AS depth
  FROM objects
),
typed AS (
  SELECT *, coordinates[1] AS x, coordinates[2] AS y FROM typed0
),
pts AS (
  SELECT * FROM typed WHERE isfinite(x) AND isfinite(y)
)"""
