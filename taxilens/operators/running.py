"""Running maxima over rows in the order they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE, ROW = "_file", "_row"
BLOCK_ROWS = 65_536


def with_arrival(rows: DataFrame) -> DataFrame:
    """Add each row's place in its feed: the file (older ones first) and the row in it.

    Works on tables read from files, also as a stream.
    """
    return rows.select("*", F.struct("_metadata.file_modification_time", "_metadata.file_path").alias(FILE),
                       F.col("_metadata.row_index").alias(ROW))


def newest_before(rows: DataFrame, time: str, keys: tuple[str, ...] = (), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``newest_before``: the latest ``time`` of all rows that arrived before, within ``keys``.

    ``rows`` carry their arrival (``with_arrival``). A first pass takes the
    maximum of each block of successive rows, a window runs over these few maxima, and
    another one inside each block, so no task orders all rows.
    """
    blocked = rows.withColumn("_block", F.floor(F.col(ROW) / block_rows))
    block = [*keys, FILE, "_block"]
    before = Window.partitionBy(*keys).orderBy(FILE, "_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (blocked.groupBy(*block).agg(F.max(time).alias("_latest"))
               .select(*block, F.max("_latest").over(before).alias("_earlier")))
    inside = Window.partitionBy(*block).orderBy(ROW).rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.withColumn("_inside", F.max(time).over(inside)).join(earlier, block)
            .withColumn("newest_before", F.greatest("_inside", "_earlier")).drop("_inside", "_earlier", "_block"))
