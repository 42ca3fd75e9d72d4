"""Exact quantiles without funnelling a column through one task.

Spark's exact ``percentile`` aggregate merges every distinct value of a
column into a single buffer, which does not scale to columns of unbounded
cardinality. This operator selects exact order statistics in a distributed
way:

1. Count each distinct value (one shuffle, combined map-side, so a value
   shared by a third of the rows costs one entry per task).
2. Range-partition the distinct values into ``buckets`` contiguous ranges
   (Spark samples the split points; each partition is one range).
3. Count rows per range; only these ``buckets`` totals reach the Spark driver.
4. For each wanted rank, find its range, then take running sums inside
   that range only (a window partitioned by range) to find the exact value.

Quantiles interpolate linearly between the two closest ranks, as NumPy,
pandas and DuckDB's ``quantile_cont`` do. NaN counts as missing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form (column_name, v) of the non-null, non-NaN values of the columns."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("v"))
        for c in columns
    ])
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull())


def exact_order_statistics(df: DataFrame, columns: Sequence[str],
                           probs: Sequence[float],
                           buckets: int | None = None) -> dict[str, dict]:
    """Per column: its count n and the exact quantile at each probability.

    Returns ``{column: {"n": n, "q": {prob: value or None}}}``; only
    bounded-size results are brought to the Spark driver. Without ``buckets`` the
    range partitioning uses the session's shuffle partition count, and
    adaptive execution may merge neighbouring ranges of small data (merged
    ranges are still contiguous, so they remain valid buckets).
    """
    spark = df.sparkSession
    freq = (numeric_values(df, columns)
            .groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c")))
    ranged = (freq.repartitionByRange("column_name", "v") if buckets is None
              else freq.repartitionByRange(buckets, "column_name", "v"))
    bucketed = (ranged
                .withColumn("b", F.spark_partition_id())
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        totals = bucketed.groupBy("column_name", "b").agg(F.sum("c").alias("t")).collect()
        per_col: dict[str, list[tuple[int, int]]] = {c: [] for c in columns}
        for r in totals:
            per_col[r["column_name"]].append((r["b"], r["t"]))
        result: dict[str, dict] = {}
        wanted = []  # (column_name, bucket, rank within bucket, global rank)
        for c in columns:
            rows = sorted(per_col[c])
            n = sum(t for _, t in rows)
            result[c] = {"n": n, "q": {}, "ranks": {}}
            if n == 0:
                continue
            starts, acc = [], 0
            for b, t in rows:
                starts.append((b, acc, t))
                acc += t
            for p in probs:
                pos = p * (n - 1)
                lo, hi = math.floor(pos), math.ceil(pos)
                result[c]["ranks"][p] = (pos, lo, hi)
                for r in {lo, hi}:
                    for b, start, t in starts:
                        if start <= r < start + t:
                            wanted.append((c, b, r - start, r))
                            break
        values: dict[tuple[str, int], float] = {}
        if wanted:
            # At most two ranks per column and probability: a proven-small broadcast.
            targets = spark.createDataFrame(
                wanted, "column_name string, b int, local_rank long, rank long")
            w = (Window.partitionBy("column_name", "b").orderBy("v")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
            needed = bucketed.join(F.broadcast(targets.select("column_name", "b").distinct()),
                                   ["column_name", "b"], "left_semi")
            ranked = needed.withColumn("upto", F.sum("c").over(w))
            hits = (ranked.join(F.broadcast(targets), ["column_name", "b"])
                    .where((F.col("local_rank") >= F.col("upto") - F.col("c"))
                           & (F.col("local_rank") < F.col("upto")))
                    .select("column_name", "rank", "v").collect())
            values = {(h["column_name"], h["rank"]): h["v"] for h in hits}
        for c in columns:
            for p, (pos, lo, hi) in result[c].pop("ranks").items():
                a, b = values[(c, lo)], values[(c, hi)]
                result[c]["q"][p] = a if lo == hi else a + (b - a) * (pos - lo)
        for c in columns:
            result[c].pop("ranks", None)
            for p in probs:
                result[c]["q"].setdefault(p, None)
        return result
    finally:
        bucketed.unpersist()


def exact_quantiles(df: DataFrame, columns: Sequence[str],
                    probs: Sequence[float] = (0.25, 0.5, 0.75),
                    buckets: int | None = None) -> DataFrame:
    """Exact interpolated quantiles as rows (column_name, prob, value)."""
    stats = exact_order_statistics(df, columns, probs, buckets)
    rows = [(c, float(p), stats[c]["q"][p]) for c in columns for p in probs]
    return df.sparkSession.createDataFrame(rows, "column_name string, prob double, value double")


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error at most n / accuracy) in one pass.

    ``percentile_approx`` keeps a bounded sketch per column and merges the
    sketches map-side, so the cost does not depend on the column's cardinality.
    """
    probs = [float(p) for p in probs]
    aggs = [F.percentile_approx(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")),
                                probs, accuracy).alias(f"q{i}")
            for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("prob"),
                 F.col(f"q{i}")[j].alias("value"))
        for i, c in enumerate(columns) for j, p in enumerate(probs)
    ])
    return one.select(F.inline(rows))


def group_medians(counts: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """Exact median of a whole-number column per group: ``keys``, ``n`` and ``median``, the mean of the two middle values for an even ``n``.

    ``counts`` has one row per group and value, with how often it occurs in ``n``. It is read twice, so it should be a written table.
    Totals for ranges of ``width`` values tell in which range a group's middle lies, and only these ranges
    are put in order. So no task sorts all values of a large group.
    """
    ranged = counts.withColumn("range", F.floor(F.col(value) / width))
    ordered = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*keys, "range").agg(F.sum("n").alias("own")).select(
        *keys, "range", "own", F.coalesce(F.sum("own").over(ordered), F.lit(0)).alias("before"), F.sum("own").over(Window.partitionBy(*keys)).alias("total"))
    middle = totals.where("before <= total div 2 and before + own > (total - 1) div 2").select(*keys, "range", "before", "total")
    inside = Window.partitionBy(*keys, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.join(middle, [*keys, "range"]).withColumn("upto", F.col("before") + F.sum("n").over(inside))
    hits = F.expr("int((total - 1) div 2 between upto - n and upto - 1) + int(total div 2 between upto - n and upto - 1)")
    return placed.groupBy(*keys).agg(F.first("total").alias("n"), (F.sum(F.col(value) * hits) / 2).alias("median"))
