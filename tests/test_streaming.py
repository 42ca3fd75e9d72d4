"""Streaming jobs on the file transport: restarts, late records and copies."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from taxilens.operators.running import newest_before, with_arrival
from taxilens.plans.topics import dedup_records, late_records
from taxilens.schemas import RAW_TRIP_SCHEMA, TOPIC_RECORD_SCHEMA, TRIP_COLUMNS
from taxilens.streaming import topics


def _records(spark, rows):
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def _rec(offset, value, minute=0, topic="int-feed", partition=0):
    ts = dt.datetime(2024, 3, 4, 10, minute, 30)
    return (None, bytearray(str(value).encode()), topic, partition, offset, ts, 0)


def _raw(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in TRIP_COLUMNS) for r in rows], RAW_TRIP_SCHEMA)


def test_publish_encodes_decimal_text(spark, scratch):
    src = f"{scratch}/nums"
    spark.createDataFrame([(42,), (7,), (999,)], "payload int").write.parquet(src)
    stream = spark.readStream.schema("payload int").parquet(src)
    topics.publish(stream, "out", transport="file", sink=f"{scratch}/pub", checkpoint=f"{scratch}/cp")
    got = sorted(bytes(r["value"]) for r in spark.read.parquet(f"{scratch}/pub").collect())
    assert got == [b"42", b"7", b"999"]
    back = spark.read.parquet(f"{scratch}/pub").select(F.col("value").cast("string").cast("int"))
    assert sorted(r[0] for r in back.collect()) == [7, 42, 999]


def test_batch_dedup_keeps_one_copy(spark):
    recs = _records(spark, [_rec(0, 5), _rec(0, 5), _rec(1, 5), _rec(1, 5, partition=1)])
    assert dedup_records(recs).count() == 3


def test_late_records_compare_with_the_whole_topic(spark, scratch):
    import random
    rng = random.Random(3)
    rows, newest, want, start = [], {}, {}, dt.datetime(2024, 3, 4)
    for at in range(600):
        topic, part = rng.choice(["int-feed", "other"]), rng.randrange(3)
        time = start + dt.timedelta(seconds=at * 20 - (7200 if rng.random() < 0.05 else 0))
        rows.append((None, bytearray(b"1"), topic, part, at, time, 0))
        before = newest.get(topic)
        want[at] = (before is not None and (before - time).total_seconds() > 600, before)
        newest[topic] = max(time, before or time)
    _records(spark, [*rows, rows[5]]).coalesce(1).write.parquet(f"{scratch}/topic")
    records = with_arrival(spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{scratch}/topic"))
    got = {r["offset"]: (r["late"], r["newest_before"]) for r in late_records(records, 600).collect()}
    assert got == want


def test_running_maximum_over_blocks_and_files(spark, scratch):
    for name, first in (("a", 0), ("b", 50)):
        spark.createDataFrame([(k, (k * 37) % 101) for k in range(first, first + 50)], "k int, v int").coalesce(1).write.parquet(f"{scratch}/in/{name}")
    rows = newest_before(with_arrival(spark.read.parquet(f"{scratch}/in/a", f"{scratch}/in/b")), "v", block_rows=7)
    values = [(k * 37) % 101 for k in range(100)]
    assert {r["k"]: r["newest_before"] for r in rows.collect()} == {k: max(values[:k], default=None) for k in range(100)}
