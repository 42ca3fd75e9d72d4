"""Integer message topics: decoding, deduplication and consumer audits.

A topic record carries the record schema of Spark's Kafka source. A record
is identified by (topic, partition, offset); redelivered copies are
identical, so deduplication keeps any one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.payload import encode_payload, payload_reason, payload_value
from taxilens.operators.running import FILE, ROW, newest_before
from taxilens.schemas import TOPIC_RECORD_COLUMNS

RECORD_ID = ("topic", "partition", "offset")


def decode_records(records: DataFrame) -> DataFrame:
    """Every record with its decoded payload, a validity flag and the reason it is invalid."""
    reason = payload_reason("value")
    return records.select("topic", "partition", "offset",
                          payload_value("value").alias("payload"),
                          reason.isNull().alias("valid"), reason.alias("reason"))


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per record identity, all seven columns.

    The shuffle is on the record identity, which is spread evenly; copies
    of a record collapse map-side first.
    """
    return records.dropDuplicates(list(RECORD_ID)).select(*TOPIC_RECORD_COLUMNS)


def topic_value_counts(records: DataFrame) -> DataFrame:
    """How often each valid payload occurs per topic, each record counted once."""
    decoded = decode_records(dedup_records(records))
    return (decoded.where("valid").groupBy("topic", "payload")
            .agg(F.count(F.lit(1)).alias("n")))


def topic_value_summary(records: DataFrame) -> DataFrame:
    """Per topic: distinct records, valid and invalid counts, payload range and mean."""
    decoded = decode_records(dedup_records(records))
    return (decoded.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("valid"), True)).alias("valid"),
                 F.min("payload").alias("min_payload"), F.max("payload").alias("max_payload"),
                 F.avg("payload").alias("mean_payload"))
            .select("topic", "records", "valid", (F.col("records") - F.col("valid")).alias("invalid"),
                    "min_payload", "max_payload", "mean_payload"))


def topic_partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, offset range, gaps, redeliveries and time span.

    Two aggregations: first per record identity (collapsing copies), then
    per partition over the distinct records.
    """
    per_record = (records.groupBy(*RECORD_ID)
                  .agg(F.count(F.lit(1)).alias("copies_n"), F.min("timestamp").alias("t0"),
                       F.max("timestamp").alias("t1")))
    agg = (per_record.groupBy("topic", "partition")
           .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
                F.max("offset").alias("max_offset"), F.sum("copies_n").alias("rows"),
                F.min("t0").alias("first_ts"), F.max("t1").alias("last_ts")))
    return agg.select("topic", "partition", "records", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                      (F.col("rows") - F.col("records")).alias("copies"), "first_ts", "last_ts")


def publishable_values(records: DataFrame) -> DataFrame:
    """Valid payloads of every delivered record (copies included), the integers to publish."""
    return decode_records(records).where("valid").select("payload")


def to_topic_records(numbers: DataFrame, topic: str, column: str = "payload") -> DataFrame:
    """Unkeyed records whose value is the UTF-8 decimal text of each integer."""
    return numbers.select(F.lit(None).cast("binary").alias("key"), encode_payload(column).alias("value"),
                          F.lit(topic).alias("topic"))


def late_records(records: DataFrame, lateness_seconds: int = 600) -> DataFrame:
    """Records more than ``lateness_seconds`` behind the newest one of their topic that was delivered before.

    ``records`` carry their place in the stored topic (``with_arrival``), which is the
    order of delivery over all partitions of a topic. Of redelivered copies the first
    counts. Output: every distinct record with ``newest_before``, ``lag_seconds`` and ``late``.
    """
    first = records.groupBy(*RECORD_ID).agg(F.min(F.struct(FILE, ROW, "timestamp")).alias("_first")).select(*RECORD_ID, "_first.*")
    seen = newest_before(first, "timestamp", ("topic",))
    lag = F.unix_micros("newest_before") - F.unix_micros("timestamp")
    return seen.select("topic", "partition", "offset", "timestamp", "newest_before",
                       (lag / F.lit(1_000_000)).alias("lag_seconds"),
                       F.coalesce(lag > F.lit(lateness_seconds * 1_000_000), F.lit(False)).alias("late"))


_DECODE = """CASE WHEN value IS NULL THEN 'null_value'
     WHEN NOT utf8_ok THEN 'not_utf8'
     WHEN NOT regexp_matches(txt, '^[0-9]+$') THEN 'not_integer'
     WHEN length(ltrim(txt, '0')) = 0 OR length(ltrim(txt, '0')) > 3 THEN 'out_of_range'
     WHEN starts_with(txt, '0') THEN 'not_canonical' END"""

_DECODED = f"""r AS (SELECT *, try(decode(value)) IS NOT NULL AS utf8_ok, try(decode(value)) AS txt FROM topic_records),
d AS (SELECT topic, "partition", "offset", {_DECODE} AS reason, txt FROM r),
decoded AS (SELECT topic, "partition", "offset",
                   CASE WHEN reason IS NULL THEN CAST(txt AS INTEGER) END AS payload,
                   reason IS NULL AS valid, reason FROM d)"""

TOPIC_DECODE_VALIDATE_SQL = f"""WITH {_DECODED}
SELECT * FROM decoded"""

_DEDUPED = f"""r AS (SELECT DISTINCT ON (topic, "partition", "offset") *,
                     try(decode(value)) IS NOT NULL AS utf8_ok, try(decode(value)) AS txt FROM topic_records),
d AS (SELECT topic, "partition", "offset", {_DECODE} AS reason, txt FROM r),
decoded AS (SELECT topic, "partition", "offset",
                   CASE WHEN reason IS NULL THEN CAST(txt AS INTEGER) END AS payload,
                   reason IS NULL AS valid, reason FROM d)"""

TOPIC_VALUE_COUNTS_SQL = f"""WITH {_DEDUPED}
SELECT topic, payload, count(*) AS n FROM decoded WHERE valid GROUP BY 1, 2"""

TOPIC_VALUE_SUMMARY_SQL = f"""WITH {_DEDUPED}
SELECT topic, count(*) AS records, count(*) FILTER (WHERE valid) AS valid,
       count(*) - count(*) FILTER (WHERE valid) AS invalid,
       min(payload) AS min_payload, max(payload) AS max_payload, avg(payload) AS mean_payload
FROM decoded GROUP BY topic"""

TOPIC_DEDUP_RECORDS_SQL = """SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition",
       "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", timestampType FROM topic_records"""

TOPIC_PARTITION_OFFSETS_SQL = """SELECT topic, "partition", count(DISTINCT "offset") AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS copies,
       make_timestamp(epoch_us(min("timestamp"))) AS first_ts, make_timestamp(epoch_us(max("timestamp"))) AS last_ts
FROM topic_records GROUP BY 1, 2"""

TOPIC_PUBLISH_VALUES_SQL = f"""WITH {_DECODED}
SELECT NULL::BLOB AS key, encode(CAST(payload AS VARCHAR)) AS value, 'int-feed-out' AS topic
FROM decoded WHERE valid"""

TOPIC_LATE_RECORDS_SQL = """WITH n AS (SELECT *, row_number() OVER () AS place FROM topic_records),
r AS (SELECT topic, "partition", "offset", min(place) AS place, make_timestamp(epoch_us(arg_min("timestamp", place))) AS ts
      FROM n GROUP BY 1, 2, 3),
w AS (SELECT *, max(ts) OVER (PARTITION BY topic ORDER BY place
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM r)
SELECT topic, "partition", "offset", ts AS "timestamp", newest_before,
       (epoch_us(newest_before) - epoch_us(ts)) / 1000000 AS lag_seconds,
       coalesce(epoch_us(newest_before) - epoch_us(ts) > 600000000, false) AS late
FROM w"""
