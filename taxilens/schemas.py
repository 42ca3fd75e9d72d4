"""Declared schemas of the inputs and of the typed trip table.

Reading with a declared schema skips inference passes over the feeds and
matches columns by name, so a feed that lacks a column yields nulls for it.
"""

from pyspark.sql import types as T

TRIP_TEXT_COLUMNS = ("pickup_datetime", "dropoff_datetime")

# The seventeen trip columns in feed order, with the type each has in the feed.
RAW_TRIP_FIELDS = [
    ("vendor_id", T.StringType()),
    ("pickup_datetime", T.StringType()),
    ("dropoff_datetime", T.StringType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("rate_code", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.StringType()),
    ("fare_amount", T.DoubleType()),
    ("surcharge", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]

RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS])

TRIP_SCHEMA = T.StructType([
    T.StructField(n, T.TimestampType() if n in TRIP_TEXT_COLUMNS else t, True)
    for n, t in RAW_TRIP_FIELDS
])

TRIP_COLUMNS = [n for n, _ in RAW_TRIP_FIELDS]

MONEY_COLUMNS = ("fare_amount", "surcharge", "tip_amount", "tolls_amount", "total_amount")

VENDOR_COLUMNS = ("vendor_id", "name", "address", "city", "state", "zip", "country",
                  "contact", "current")
VENDOR_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in VENDOR_COLUMNS])

PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_type", T.StringType(), True),
    T.StructField("payment_lookup", T.StringType(), True),
])

LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line_text", T.StringType(), False),
])

# The record schema of Spark's Kafka source; the file transport uses it too.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

TOPIC_RECORD_COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]
