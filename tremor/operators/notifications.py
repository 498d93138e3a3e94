"""Raw notifications: validation with a reason, flattening to the 13 event fields, and encoding.

A notification is parsed once into a VARIANT; each of the 13 source fields is then
read by its declared JSON path and checked against its declared JSON kind
(``tremor.schemas.NOTIFICATION_PATHS``). Nothing is inferred from the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions import json_values as jv
from tremor.functions.text import shortest_number
from tremor.schemas import FLAT_FIELDS, NOTIFICATION_PATHS, NOTIFICATION_SCHEMA

MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"

_KIND_CHECK = {"text": jv.holds_text, "number": jv.holds_number, "numbers": jv.holds_numbers}


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def reject_reason(v: Column) -> Column:
    """First matching reason for a parsed payload ``v`` (NULL when not a JSON object), or NULL when valid.

    ``malformed_json``: not a JSON object. ``missing_field``: one of the 13 source keys is
    absent (an absent parent counts as absent). ``bad_type``: a present key holds the wrong
    JSON kind; JSON null is never wrong and numbers written as text are.
    """
    fields = {name: jv.field(v, path) for name, (path, _) in NOTIFICATION_PATHS.items()}
    missing = _any([f.isNull() for f in fields.values()])
    bad = _any([~_KIND_CHECK[NOTIFICATION_PATHS[name][1]](f) for name, f in fields.items()])
    return (F.when(v.isNull(), F.lit(MALFORMED_JSON))
             .when(missing, F.lit(MISSING_FIELD))
             .when(bad, F.lit(BAD_TYPE)))


def flat_fields(n: Column) -> list[Column]:
    """The 13 flat event fields of a notification read with the declared schema, texts exactly as given."""
    cols = []
    for name in FLAT_FIELDS:
        path, _ = NOTIFICATION_PATHS[name]
        c = n
        for part in path[2:].split("."):
            c = c.getField(part)
        cols.append(c.alias(name))
    return cols


def strip_landing_noise(text: Column) -> Column:
    """Drops a leading byte-order mark; JSON white space (CR, LF, tabs) is ignored by the parser."""
    return F.regexp_replace(text, "^\ufeff", "")


def validate(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``v`` (payload as VARIANT), ``reason`` (NULL when valid) and ``n``.

    ``n`` is the payload read with the declared nested schema, for valid messages
    only; numbers keep their exact value (including the sign of -0.0).
    """
    parsed = jv.computed_once(raw, "v", jv.parse_object(F.col(payload)))
    checked = jv.computed_once(parsed, "reason", reject_reason(F.col("v")))
    return checked.withColumn("n", F.when(F.col("reason").isNull(),
                                          F.from_json(F.col(payload), NOTIFICATION_SCHEMA)))


def encode_value(cols: list[str] | None = None) -> Column:
    """JSON object of the flat fields in log order, nulls written as null."""
    names = cols or FLAT_FIELDS
    return F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"})


def flatten(validated: DataFrame, carry: list[str]) -> DataFrame:
    """Valid messages as flat events: ``carry`` columns, ``key`` (the event id), 13 fields and ``value``."""
    valid = validated.where(F.col("reason").isNull()).select(*carry, "n")
    flat = jv.computed_once(valid, "event", F.col("n")).select(*carry, *flat_fields(F.col("event")))
    return flat.select(*carry, F.col("id").alias("key"), *FLAT_FIELDS, encode_value().alias("value"))


def rejected(validated: DataFrame, carry: list[str]) -> DataFrame:
    """Messages that cannot become flat events, with payload unchanged and one reason."""
    return validated.where(F.col("reason").isNotNull()).select(*carry, "reason")


def describe(validated: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """Three audit lines per valid message: agency, catalog and geometry.

    Action and agency are left-aligned in 7 characters and never cut; numbers print
    as the parsed JSON spells them, arrays as ``[a, b, c]``, absent or null values as
    ``None``; texts are kept with their white space.
    """
    v = F.col("v")

    def as_python_text(f: Column) -> Column:
        # How a value parsed from JSON prints in Python: integers as written, other
        # numbers as the shortest float form (20.0 stays 20.0), booleans capitalised.
        k = jv.kind(f)
        text = F.try_variant_get(f, "$", "string")
        return (F.when(f.isNull() | (k == F.lit("VOID")), F.lit("None"))
                 .when(k.rlike("^(TINYINT|SMALLINT|INT|BIGINT)$"), text)
                 .when(k.rlike(jv.NUMERIC_KIND), shortest_number(F.try_variant_get(f, "$", "double")))
                 .when(k == F.lit("BOOLEAN"), F.initcap(text))
                 .otherwise(text))

    def shown(path: str) -> Column:
        return as_python_text(jv.field(v, path))

    def padded(path: str) -> Column:
        s = shown(path)
        return F.when(F.length(s) >= 7, s).otherwise(F.rpad(s, 7, " "))

    coords = jv.field(v, "$.data.geometry.coordinates")
    items = F.transform(F.try_variant_get(coords, "$", "array<variant>"), as_python_text)
    coords_text = (F.when(coords.isNull() | F.is_variant_null(coords), F.lit("None"))
                    .otherwise(F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))))
    a, h = padded("$.action"), padded("$.data.properties.auth")
    u, t, m, r = (shown("$.data.properties.unid"), shown("$.data.properties.time"),
                  shown("$.data.properties.mag"), shown("$.data.properties.flynn_region"))
    s, c = shown("$.data.properties.source_id"), shown("$.data.properties.source_catalog")
    g = shown("$.data.geometry.type")
    valid = validated.where(F.col("reason").isNull())
    return valid.select(
        id_col,
        F.concat(F.lit(">>>> "), a, F.lit(" event from "), h, F.lit(", unid:"), u, F.lit(", T0:"), t,
                 F.lit(", Mag:"), m, F.lit(", Region: "), r).alias("agency_line"),
        F.concat(F.lit(">>>> "), a, F.lit(" event, source_id: "), s, F.lit(", src_cat: "), c,
                 F.lit(", T0:"), t, F.lit(", Mag:"), m, F.lit(", Region: "), r).alias("catalog_line"),
        F.concat(F.lit(">>>> type: "), g, F.lit(", coordinates: "), coords_text).alias("geometry_line"))
