"""Late records by keyed state: brute force, many batches, and a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taxilens import jobs
from taxilens.streaming import lateness


def brute_force(rows, keys=("topic",), seconds=600):
    newest, seen, out = {}, set(), set()
    for r in sorted(rows, key=lambda r: r["delivery_no"]):
        record = r["topic"], r["partition"], r["offset"]
        if record in seen:
            continue
        seen.add(record)
        key = tuple(r[k] for k in keys)
        before = newest.get(key)
        out.add((*record, before, before is not None and (before - r["timestamp"]).total_seconds() > seconds))
        newest[key] = r["timestamp"] if before is None else max(before, r["timestamp"])
    return out


def flags(table):
    rows = table.collect()
    out = {(r["topic"], r["partition"], r["offset"], r["newest_before"], r["late"]) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flags_equal_brute_force(spark, data_root, folder):
    want = brute_force(spark.read.parquet(f"{data_root}/{folder}/topic_delivery_log.parquet").collect())
    got = flags(jobs.topic_late_deliveries(spark, f"{data_root}/{folder}"))
    assert got == want and any(late for *_, late in got)


def test_flags_do_not_depend_on_batches_or_restarts(spark, data_root, scratch):
    log = spark.read.parquet(f"{data_root}/sf0.001/topic_delivery_log.parquet")
    cuts = log.approxQuantile("delivery_no", [0.3, 0.6, 0.8], 0)
    keys = ("topic", "partition")

    def arrive(low, high):
        log.where((F.col("delivery_no") > low) & (F.col("delivery_no") <= high)).coalesce(1).write.mode("append").parquet(f"{scratch}/log")

    def read():
        stream = lateness.read_delivery_stream(spark, f"{scratch}/log", max_files_per_trigger=1)
        lateness.late_deliveries(stream, f"{scratch}/late", f"{scratch}/checkpoint", keys=keys)

    arrive(-1, cuts[0])
    arrive(cuts[0], cuts[1])
    read()
    arrive(cuts[1], cuts[2])
    arrive(cuts[2], float("inf"))
    read()  # goes on from the checkpoint
    read()  # nothing new
    assert flags(spark.read.parquet(f"{scratch}/late")) == brute_force(log.collect(), keys)
