"""Field lists and schemas of notifications, flat events and results."""

from pyspark.sql import types as T

# The 13 fields of a flat event, in the order they are written on the log.
FLAT_FIELDS = ["action", "id", "auth", "geometry_type", "coordinates", "first_time",
               "last_update_time", "evtype", "mag", "magtype", "lat", "lon", "depth"]

# JSON path of each flat field inside a raw notification, and the JSON kind it must hold.
NOTIFICATION_PATHS = {
    "action": ("$.action", "text"),
    "id": ("$.data.id", "text"),
    "auth": ("$.data.properties.auth", "text"),
    "geometry_type": ("$.data.geometry.type", "text"),
    "coordinates": ("$.data.geometry.coordinates", "numbers"),
    "first_time": ("$.data.properties.time", "text"),
    "last_update_time": ("$.data.properties.lastupdate", "text"),
    "evtype": ("$.data.properties.evtype", "text"),
    "mag": ("$.data.properties.mag", "number"),
    "magtype": ("$.data.properties.magtype", "text"),
    "lat": ("$.data.properties.lat", "number"),
    "lon": ("$.data.properties.lon", "number"),
    "depth": ("$.data.properties.depth", "number"),
}

# Raw notification, declared once and never inferred (used to read landed JSON files).
NOTIFICATION_SCHEMA = T.StructType([
    T.StructField("action", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.ArrayType(T.DoubleType())),
        ])),
        T.StructField("id", T.StringType()),
        T.StructField("properties", T.StructType([
            T.StructField("source_id", T.StringType()),
            T.StructField("source_catalog", T.StringType()),
            T.StructField("lastupdate", T.StringType()),
            T.StructField("time", T.StringType()),
            T.StructField("flynn_region", T.StringType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("depth", T.DoubleType()),
            T.StructField("evtype", T.StringType()),
            T.StructField("auth", T.StringType()),
            T.StructField("mag", T.DoubleType()),
            T.StructField("magtype", T.StringType()),
            T.StructField("unid", T.StringType()),
        ])),
    ])),
])

# Records as Spark's Kafka source delivers them.
LOG_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FEED_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Typed event, the input of every analysis.
TYPED_EVENT_COLUMNS = ["topic", "partition", "offset", "record_ts", "action", "id", "auth",
                       "geometry_type", "coordinates", "first_time", "last_update_time", "evtype",
                       "mag", "magtype", "lat", "lon", "depth", "x", "y"]

# A result record of the mean job: window id and mean coordinates, optionally with bounds.
RESULT_VALUE_SCHEMA = T.StructType([
    T.StructField("window_id", T.StringType()),
    T.StructField("avg_x", T.DoubleType()),
    T.StructField("avg_y", T.DoubleType()),
    T.StructField("first_start", T.TimestampType()),
    T.StructField("last_start", T.TimestampType()),
])
