"""Decoding the keyed event log into typed flat events, and setting aside what cannot be decoded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.json_values import computed_once, number_of, numbers_of, parse_object, text_of
from tremor.functions.times import parse_iso_time
from tremor.schemas import FLAT_FIELDS

RECORD_ID = ["topic", "partition", "offset"]


def as_text_records(log: DataFrame) -> DataFrame:
    """Log records with key and value decoded from UTF-8 bytes; null stays null."""
    return log.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): copies of one log record count once.

    Rows equal in those three columns are whole-row copies (re-reads of the same
    record), so any one of them represents the record. Redeliveries (the same
    message at a new offset) are distinct records and are kept.

    ``dropDuplicates`` on the three key columns (rather than ``distinct`` on the
    whole row) lets column pruning drop every decoded field a job does not use.

    On a stream the record timestamp joins the key: copies share it, and with a
    watermark on ``record_ts`` Spark can then drop the dedup state of old records.
    """
    if records.isStreaming:
        return records.dropDuplicates(RECORD_ID + ["record_ts"])
    return records.dropDuplicates(RECORD_ID)


def is_finite(c: Column) -> Column:
    """Non-null, not NaN and not infinite (NaN sorts above +inf in Spark)."""
    return F.abs(c) < F.lit(float("inf"))


def typed_fields(v: Column) -> list[Column]:
    coords = numbers_of(v, "$.coordinates")
    return [
        text_of(v, "$.action").alias("action"),
        text_of(v, "$.id").alias("id"),
        text_of(v, "$.auth").alias("auth"),
        text_of(v, "$.geometry_type").alias("geometry_type"),
        coords.alias("coordinates"),
        parse_iso_time(text_of(v, "$.first_time")).alias("first_time"),
        parse_iso_time(text_of(v, "$.last_update_time")).alias("last_update_time"),
        text_of(v, "$.evtype").alias("evtype"),
        number_of(v, "$.mag").alias("mag"),
        text_of(v, "$.magtype").alias("magtype"),
        number_of(v, "$.lat").alias("lat"),
        number_of(v, "$.lon").alias("lon"),
        number_of(v, "$.depth").alias("depth"),
    ]


def type_events(log: DataFrame, dedupe: bool = True, wide: bool = False) -> DataFrame:
    """Typed flat events, one per distinct decodable record (value is a JSON object).

    Absent fields are null and unknown ones ignored. Numbers come from JSON numbers
    or decimal text; coordinates only from an array; times from ISO-8601 text.
    ``x`` and ``y`` are the first two coordinates (longitude, latitude).

    Copies of a record are removed by its key. Jobs that keep most fields set ``wide``: records
    then move to their key before they are parsed, which spreads the parsing over all tasks.
    Others parse first, so that only the few fields they need are moved. Jobs for which a copy changes nothing,
    such as those that look for a latest record, leave copies in (``dedupe=False``) and save moving the records at all.
    """
    records = as_text_records(log)
    if dedupe and wide:
        records = records.repartition(*RECORD_ID)
    # The decodable flag is filtered after de-duplication: a filter on the parse
    # itself would be pushed below the projection and parse every value twice.
    value = parse_object(F.col("value"))
    parsed = records.withColumn("v", value) if dedupe else computed_once(records, "v", value)
    typed = parsed.select("topic", "partition", "offset", "record_ts", *typed_fields(F.col("v")),
                          F.col("v").isNotNull().alias("_decodable"))
    typed = typed.withColumn("x", F.get("coordinates", 0)).withColumn("y", F.get("coordinates", 1))
    if dedupe:
        typed = distinct_records(typed)
    return typed.where(F.col("_decodable")).drop("_decodable")


def decode_events_as_text(log: DataFrame) -> DataFrame:
    """All 13 fields as text with a corrupt-record marker, as a text-only consumer reads them.

    ``corrupt`` is true for a null value or one that is not a JSON object; such rows
    keep only their record columns.
    """
    records = as_text_records(log)
    v = parse_object(F.col("value"))
    parsed = records.select("topic", "partition", "offset", "record_ts", "key", "value", v.alias("v"))
    return parsed.select(
        "topic", "partition", "offset", "record_ts",
        *[F.try_variant_get("v", f"$.{name}", "string").alias(name) for name in FLAT_FIELDS],
        F.col("v").isNull().alias("corrupt"))


def corrupt_records(log: DataFrame) -> DataFrame:
    """Distinct records whose value is null (``null_value``) or not a JSON object (``malformed_json``)."""
    records = as_text_records(log)
    bad = records.where(parse_object(F.col("value")).isNull())
    bad = bad.select("topic", "partition", "offset", "key", "value",
                     F.col("record_ts").alias("timestamp"),
                     F.when(F.col("value").isNull(), F.lit("null_value"))
                      .otherwise(F.lit("malformed_json")).alias("reason"))
    return distinct_records(bad)


def points(typed: DataFrame) -> DataFrame:
    """Events with a usable location: finite x and y."""
    return typed.where(is_finite(F.col("x")) & is_finite(F.col("y")))
