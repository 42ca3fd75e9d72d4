"""Descriptive statistics, Tukey fences, histograms and density curves.

Each statistic is computed by Spark over the whole input. Only one-row
parameters (counts, extremes, quartiles, fences) reach the Spark driver, where they
become literals of the next plan: a literal fence or bin edge can be pushed
into a columnar scan, which a joined one-row table cannot.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.operators.quantiles import exact_order_statistics

DESCRIBE_COLUMNS = "column_name string, n bigint, mean double, std double, min double, " \
                   "q1 double, median double, q3 double, max double"


def _clean(c: str):
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))


def moments(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Count, mean, sample deviation, min and max per column in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        v = _clean(c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: {"n": row[f"n{i}"], "mean": row[f"m{i}"],
                "std": row[f"s{i}"] if row[f"n{i}"] and row[f"n{i}"] > 1 else None,
                "min": row[f"lo{i}"], "max": row[f"hi{i}"]}
            for i, c in enumerate(columns)}


def describe(df: DataFrame, columns: Sequence[str], places: int = 3) -> DataFrame:
    """Per column: n, mean, sample std, min, interpolated quartiles, max.

    Doubles are rounded half to even to ``places`` decimals, as pandas'
    ``describe().round()`` does.
    """
    m = moments(df, columns)
    q = exact_order_statistics(df, columns, (0.25, 0.5, 0.75))
    rows = [(c, m[c]["n"], m[c]["mean"], m[c]["std"], m[c]["min"],
             q[c]["q"][0.25], q[c]["q"][0.5], q[c]["q"][0.75], m[c]["max"])
            for c in columns]
    out = df.sparkSession.createDataFrame(rows, DESCRIBE_COLUMNS)
    return out.select("column_name", "n", *[
        F.bround(c, places).alias(c) for c in ("mean", "std", "min", "q1", "median", "q3", "max")
    ])


def tukey_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict[str, dict]:
    """q1, q3, iqr and the fences q1 - k*iqr, q3 + k*iqr per column (None if no values)."""
    q = exact_order_statistics(df, columns, (0.25, 0.75))
    out = {}
    for c in columns:
        q1, q3 = q[c]["q"][0.25], q[c]["q"][0.75]
        if q1 is None:
            out[c] = {"q1": None, "q3": None, "iqr": None, "lower": None, "upper": None}
        else:
            iqr = q3 - q1
            out[c] = {"q1": q1, "q3": q3, "iqr": iqr, "lower": q1 - k * iqr, "upper": q3 + k * iqr}
    return out


def fences_table(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """The fences as rows (column_name, q1, q3, iqr, lower, upper)."""
    f = tukey_fences(df, columns, k)
    rows = [(c, f[c]["q1"], f[c]["q3"], f[c]["iqr"], f[c]["lower"], f[c]["upper"]) for c in columns]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, q1 double, q3 double, iqr double, lower double, upper double")


def inside_fences(fences: dict[str, dict]):
    """Predicate: every column lies within its fences, ends included.

    Null and NaN fail the test, so rows missing a value drop out.
    """
    cond = F.lit(True)
    for c, f in fences.items():
        if f["lower"] is None:
            return F.lit(False)
        col = F.col(c)
        cond = cond & col.isNotNull() & ~F.isnan(col) & col.between(F.lit(f["lower"]), F.lit(f["upper"]))
    return cond


def iqr_filter(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Rows inside every column's Tukey fences, fences taken once from the whole input."""
    return df.where(inside_fences(tukey_fences(df, columns, k)))


def size_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after, rows_removed."""
    nb, na = before.count(), after.count()
    return before.sparkSession.createDataFrame(
        [(nb, na, nb - na)], "rows_before bigint, rows_after bigint, rows_removed bigint")


def histogram_bins(n: int, lo: float, hi: float, q1: float, q3: float, max_bins: int = 50) -> int:
    """Freedman-Diaconis bin count: width 2*IQR*n^(-1/3), at most ``max_bins``.

    With a zero IQR the count is floor(sqrt(n)); it is always at least 1.
    """
    span = hi - lo
    iqr = q3 - q1
    if iqr == 0:
        bins = math.floor(math.sqrt(n))
    else:
        width = 2 * iqr * n ** (-1 / 3)
        bins = min(max_bins, math.ceil(span / width))
    return max(1, bins)


def histogram(df: DataFrame, column: str, max_bins: int = 50) -> DataFrame:
    """Equal-width histogram scaled to unit area: (bin, lo, hi, n, density).

    Bin b covers [lo, hi); the last bin also holds the maximum. Empty bins
    are emitted. A constant column gives one bin with lo = hi and null density.
    """
    spark = df.sparkSession
    schema = "bin int, lo double, hi double, n bigint, density double"
    values = df.select(_clean(column).alias("v")).where(F.col("v").isNotNull())
    st = exact_order_statistics(values, ["v"], (0.25, 0.75))["v"]
    n = st["n"]
    if n == 0:
        return spark.createDataFrame([], schema)
    ext = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = ext["lo"], ext["hi"]
    if hi == lo:
        return spark.createDataFrame([(1, lo, hi, n, None)], schema)
    bins = histogram_bins(n, lo, hi, st["q"][0.25], st["q"][0.75], max_bins)
    step = (hi - lo) / bins

    def edge(b):
        return F.when(b >= bins, F.lit(hi)).otherwise(F.lit(lo) + b.cast("double") * F.lit(step))

    raw = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(step)).cast("int") + 1, F.lit(bins))
    v = F.col("v")
    # Correct float rounding at the edges so that bin b is exactly [lo_b, hi_b).
    fixed = (F.when((raw > 1) & (v < edge(raw - 1)), raw - 1)
             .when((raw < bins) & (v >= edge(raw)), raw + 1)
             .otherwise(raw))
    counts = values.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    return (grid.join(counts, "bin", "left")
            .select(b, edge(b - 1).alias("lo"), edge(b).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .withColumn("density", F.col("n") / (F.lit(n) * (F.col("hi") - F.col("lo"))))
            .orderBy("bin"))


def kernel_density(df: DataFrame, column: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density at ``points`` grid points: (i, x, density).

    Bandwidth h = sample std * n^(-1/5); the grid runs from min - 3h to
    max + 3h, both ends included. Values are first counted per distinct value
    (combined map-side), then each distinct value adds to every grid point, which
    combines map-side too.
    No rows when n < 2 or h = 0.
    """
    spark = df.sparkSession
    schema = "i int, x double, density double"
    values = df.select(_clean(column).alias("v")).where(F.col("v").isNotNull())
    m = moments(values, ["v"])["v"]
    n, std = m["n"], m["std"]
    if n is None or n < 2 or not std:
        return spark.createDataFrame([], schema)
    h = std * n ** (-1 / 5)
    start, stop = m["min"] - 3 * h, m["max"] + 3 * h
    step = (stop - start) / (points - 1)
    xs = [start + i * step for i in range(points)]
    xs[-1] = stop
    freq = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    grid = F.array(*[F.struct(F.lit(i + 1).alias("i"), F.lit(x).alias("x")) for i, x in enumerate(xs)])
    kernel = F.col("c") * F.exp(-F.pow((F.col("x") - F.col("v")) / F.lit(h), 2) / 2)
    return (freq.select("v", "c", F.inline(grid)).groupBy("i", "x")
            .agg((F.sum(kernel) / F.lit(n * h * math.sqrt(2 * math.pi))).alias("density")).orderBy("i"))
