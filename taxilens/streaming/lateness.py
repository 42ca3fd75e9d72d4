"""Late records of a topic in the order of their delivery, with keyed state kept by the engine."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from taxilens.streaming.runner import run
from taxilens.streaming.sources import use_rocksdb_state

DELIVERY_SCHEMA = "delivery_no bigint, topic string, partition int, offset bigint, timestamp timestamp"
NOTHING_YET = -(1 << 62)  # before any record time
LATENESS_SCHEMA = "delivery_no bigint, topic string, partition int, offset bigint, at bigint, newest bigint"
FLAG_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, newest_before timestamp, late boolean"


class NewestBefore(StatefulProcessor):
    """Adds to each record the newest record time delivered before it.

    The state of a key is that time, and the highest offset delivered of each partition: a record
    whose offset is not above it is a redelivered copy and drops out.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", "at bigint")
        self.offsets = handle.getMapState("offsets", "topic string, partition int", "offset bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(rows)).sort_values("delivery_no", ignore_index=True)
        fresh = np.zeros(len(frame), bool)
        for place, own in frame.groupby(["topic", "partition"]).groups.items():
            known = (str(place[0]), int(place[1]))
            last = self.offsets.getValue(known)[0] if self.offsets.containsKey(known) else -1
            highest = np.maximum.accumulate(np.append(last, frame["offset"].to_numpy()[own]))
            fresh[own] = highest[1:] > highest[:-1]
            self.offsets.updateValue(known, (int(highest[-1]),))
        frame = frame[fresh]
        if len(frame):
            start = self.newest.get()[0] if self.newest.exists() else NOTHING_YET
            newest = np.maximum.accumulate(np.append(start, frame["at"].to_numpy()))
            self.newest.update((int(newest[-1]),))
            yield frame.assign(newest=newest[:-1])[[c.split()[0] for c in LATENESS_SCHEMA.split(", ")]]

    def close(self) -> None:
        pass


def read_delivery_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A consumer's delivery log arriving as files, older files first."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def late_deliveries(deliveries: DataFrame, table: str, checkpoint: str, lateness_seconds: int = 600,
                    keys: Sequence[str] = ("topic",), trigger: dict | None = None) -> StreamingQuery:
    """Append every record once, with ``newest_before`` and whether it is ``late``.

    A record is late if it is more than ``lateness_seconds`` behind the newest record time delivered before it
    within ``keys``. The flags do not depend on how the log is cut into batches, as long as
    batches follow each other in order of delivery. One task handles a key's records of a batch, so
    limit the files of a batch, and take ``("topic", "partition")`` as keys where a topic is too busy for one task.
    """
    use_rocksdb_state(deliveries.sparkSession)
    rows = deliveries.select("delivery_no", "topic", "partition", "offset", F.unix_micros("timestamp").alias("at"))
    seen = rows.groupBy(*keys).transformWithStateInPandas(NewestBefore(), LATENESS_SCHEMA, "Append", "None")
    newest = F.when(F.col("newest") > NOTHING_YET, F.col("newest"))
    flagged = seen.select("topic", "partition", "offset", F.timestamp_micros("at").alias("timestamp"), F.timestamp_micros(newest).alias("newest_before"),
                          F.coalesce(newest - F.col("at") > lateness_seconds * 1_000_000, F.lit(False)).alias("late"))
    return run(flagged.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append"), table, trigger)
