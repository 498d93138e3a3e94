"""ISO-8601 time parsing that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, optional time (hours and minutes, optional seconds with up to six fractional
# digits) after "T" or a space, optional zone: Z or an offset such as +00:00 or +0530.
ISO_TIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
            r"(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]{1,6})?)?"
            r"(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z")


def parse_iso_time(text: Column) -> Column:
    """TIMESTAMP of an ISO-8601 date or date-time; no zone means UTC, a date alone is midnight.

    Anything else, including times with more than six fractional digits, is NULL.
    """
    ok = text.rlike(ISO_TIME)
    # Text of this form has its parts at fixed places, which takes far less time than matching it for each part.
    rest = F.substring(text, 17, 22)  # seconds and zone, either of which may be absent
    zoned = rest.contains("Z") | rest.contains("+") | rest.contains("-")
    canonical = F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00Z"))).otherwise(F.concat(
        F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 5),
        F.when(rest.startswith(":"), F.lit("")).otherwise(F.lit(":00")), rest,
        F.when(zoned, F.lit("")).otherwise(F.lit("Z"))))
    return F.when(ok, F.try_to_timestamp(canonical))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
