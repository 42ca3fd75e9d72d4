"""Streaming jobs over integer topics: drain, publish and per-minute counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxilens.functions.payload import payload_reason, payload_value
from taxilens.plans.topics import RECORD_ID, to_topic_records
from taxilens.schemas import TOPIC_RECORD_COLUMNS
from taxilens.streaming.runner import run
from taxilens.streaming.sources import use_rocksdb_state
from taxilens.streaming.upsert import claim, upsert_writer


def drain(stream: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
          trigger: dict | None = None) -> StreamingQuery:
    """Append every record whole to the sink until the available records are consumed.

    ``availableNow`` processes what is there at start and stops; the file
    sink's commit log together with the checkpoint makes a restart add exactly
    the records that arrived since, and a fresh checkpoint replays all.
    """
    writer = (stream.select(*TOPIC_RECORD_COLUMNS).writeStream.format(fmt)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run(writer, sink, trigger)


def record_line() -> Column:
    """A record with its metadata as one line of text; bytes print as in Python."""
    def printed(name: str) -> Column:
        code = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda k: F.hex(F.substring(name, k, F.lit(1))))
        named = {"": "", "09": "\\t", "0A": "\\n", "0D": "\\r", "27": "\\'", "5C": "\\\\"}
        named |= {f"{b:02X}": chr(b) for b in range(0x20, 0x7F) if b not in (0x27, 0x5C)}
        table = F.create_map(*[F.lit(x) for pair in named.items() for x in pair])
        text = F.array_join(F.transform(code, lambda h: F.coalesce(F.try_element_at(table, h), F.concat(F.lit("\\x"), F.lower(h)))), "")
        return F.when(F.col(name).isNull(), "null").otherwise(F.concat(F.lit("b'"), text, F.lit("'")))

    millis = F.floor(F.unix_micros("timestamp") / 1000).cast("string")
    parts = [("topic", F.col("topic")), ("partition", F.col("partition")), ("offset", F.col("offset")), ("timestamp", millis),
             ("timestampType", F.col("timestampType")), ("key", printed("key")), ("value", printed("value"))]
    return F.concat_ws(" ", *[F.concat(F.lit(f"{k}="), v.cast("string")) for k, v in parts])


def record_log(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every record as a line to a text log; a restart adds only what arrived since."""
    lines = stream.select(record_line().alias("line"))
    return run(lines.writeStream.format("text").option("checkpointLocation", checkpoint).outputMode("append"), path, trigger)


def publish(numbers: DataFrame, topic: str, *, transport: str = "file", servers: str | None = None,
            sink: str | None = None, checkpoint: str, column: str = "payload",
            trigger: dict | None = None) -> StreamingQuery:
    """Publish integers from a stream as unkeyed UTF-8 decimal text records."""
    records = to_topic_records(numbers, topic, column)
    writer = records.writeStream.option("checkpointLocation", checkpoint)
    if transport == "kafka":
        return run(writer.format("kafka").option("kafka.bootstrap.servers", servers), trigger=trigger)
    return run(writer.format("parquet"), sink, trigger)


def minute_counts(stream: DataFrame, result: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Count and sum of valid distinct payloads per topic and UTC minute, late records included.

    Redelivered copies are dropped by identity in a stateful deduplication
    (RocksDB state), then a windowed aggregation without a watermark keeps
    every minute open, so a record arriving hours late still lands in its
    own minute. Updated minutes are upserted into the result table.
    """
    use_rocksdb_state(stream.sparkSession)
    claim(stream.sparkSession, result, checkpoint)
    valid = (stream.dropDuplicates(list(RECORD_ID))
             .where(payload_reason("value").isNull())
             .select("topic", "timestamp", payload_value("value").alias("payload")))
    counts = (valid.groupBy("topic", F.window("timestamp", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("payload").cast("bigint").alias("payload_sum"))
              .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n", "payload_sum"))
    return run(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
               .foreachBatch(upsert_writer(result, ["topic", "window_start"])), trigger=trigger)


# --- DuckDB statements of the final results (used by the tests) ---

TOPIC_DRAIN_SQL = """SELECT key, value, topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
       timestampType FROM topic_records WHERE topic IN ('int-feed', 'int-feed-replay')"""

TOPIC_MINUTE_COUNTS_SQL = """WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "timestamp", value,
         try(decode(value)) AS txt FROM topic_records),
v AS (SELECT topic, make_timestamp(epoch_us("timestamp")) AS ts, CAST(txt AS INTEGER) AS payload FROM r
      WHERE value IS NOT NULL AND txt IS NOT NULL AND regexp_matches(txt, '^[0-9]+$')
        AND length(ltrim(txt, '0')) BETWEEN 1 AND 3 AND NOT starts_with(txt, '0'))
SELECT topic, date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS n, CAST(sum(payload) AS BIGINT) AS payload_sum
FROM v GROUP BY 1, 2, 3"""
