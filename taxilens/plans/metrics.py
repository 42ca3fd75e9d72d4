"""Statistics of the trips' numeric measures and their outlier filter."""

from __future__ import annotations

from pyspark.sql import DataFrame

from taxilens.operators import stats
from taxilens.operators.quantiles import approx_quantiles, exact_quantiles
from taxilens.plans.oracle_sql import TRIPS_CTE

DESCRIBED_MEASURES = ("passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount")
FENCED_MEASURES = ("trip_distance", "total_amount")
QUANTILE_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)


def describe_trip_metrics(trips: DataFrame) -> DataFrame:
    return stats.describe(trips, DESCRIBED_MEASURES, places=3)


def trip_metric_quantiles(trips: DataFrame, probs=QUANTILE_PROBS) -> DataFrame:
    return exact_quantiles(trips, FENCED_MEASURES, probs)


def approx_trip_metric_quantiles(trips: DataFrame, probs=QUANTILE_PROBS,
                                 accuracy: int = 100_000) -> DataFrame:
    return approx_quantiles(trips, FENCED_MEASURES, probs, accuracy)


def trip_metric_fences(trips: DataFrame, k: float = 1.5) -> DataFrame:
    return stats.fences_table(trips, FENCED_MEASURES, k)


def trip_outlier_filter(trips: DataFrame, k: float = 1.5) -> DataFrame:
    """Trips whose distance and total both lie inside their fences; repeats stay."""
    return stats.iqr_filter(trips, FENCED_MEASURES, k)


def trip_distance_histogram(trips: DataFrame, k: float = 1.5) -> DataFrame:
    return stats.histogram(trip_outlier_filter(trips, k), "trip_distance")


def trip_distance_density(trips: DataFrame, k: float = 1.5) -> DataFrame:
    return stats.kernel_density(trip_outlier_filter(trips, k), "trip_distance")


_CLEAN = f"""{TRIPS_CTE},
cl AS (SELECT CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS d,
              CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS a FROM trips),
f AS (SELECT quantile_cont(d, 0.25) AS d1, quantile_cont(d, 0.75) AS d3,
             quantile_cont(a, 0.25) AS a1, quantile_cont(a, 0.75) AS a3 FROM cl),
kept AS (SELECT t.* FROM trips t, f
         WHERE t.trip_distance BETWEEN d1 - 1.5 * (d3 - d1) AND d3 + 1.5 * (d3 - d1)
           AND t.total_amount BETWEEN a1 - 1.5 * (a3 - a1) AND a3 + 1.5 * (a3 - a1)
           AND NOT isnan(t.trip_distance) AND NOT isnan(t.total_amount))"""

TRIP_METRIC_FENCES_SQL = f"""WITH {_CLEAN}
SELECT 'trip_distance' AS column_name, d1 AS q1, d3 AS q3, d3 - d1 AS iqr,
       d1 - 1.5 * (d3 - d1) AS lower, d3 + 1.5 * (d3 - d1) AS upper FROM f
UNION ALL
SELECT 'total_amount', a1, a3, a3 - a1, a1 - 1.5 * (a3 - a1), a3 + 1.5 * (a3 - a1) FROM f"""

TRIP_METRIC_QUANTILES_SQL = f"""WITH {_CLEAN},
q AS (SELECT [0.01, 0.25, 0.5, 0.75, 0.99]::DOUBLE[] AS ps,
             quantile_cont(d, [0.01, 0.25, 0.5, 0.75, 0.99]) AS qd,
             quantile_cont(a, [0.01, 0.25, 0.5, 0.75, 0.99]) AS qa FROM cl)
SELECT 'trip_distance' AS column_name, unnest(ps) AS prob, unnest(qd) AS value FROM q
UNION ALL
SELECT 'total_amount', unnest(ps), unnest(qa) FROM q"""

TRIP_OUTLIER_FILTER_SQL = f"""WITH {_CLEAN}
SELECT * FROM kept"""

TRIP_OUTLIER_AUDIT_SQL = f"""WITH {_CLEAN}
SELECT (SELECT count(*) FROM trips) AS rows_before, (SELECT count(*) FROM kept) AS rows_after,
       (SELECT count(*) FROM trips) - (SELECT count(*) FROM kept) AS rows_removed"""

DESCRIBE_TRIP_METRICS_SQL = f"""WITH {TRIPS_CTE},
long AS (
  SELECT unnest(['passenger_count', 'trip_distance', 'fare_amount', 'tip_amount', 'total_amount']) AS column_name,
         unnest([CAST(passenger_count AS DOUBLE), trip_distance, fare_amount, tip_amount, total_amount]) AS v
  FROM trips),
cl AS (SELECT column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM long)
SELECT column_name, count(v) AS n, round_even(avg(v), 3) AS mean, round_even(stddev_samp(v), 3) AS std,
       round_even(min(v), 3) AS min, round_even(quantile_cont(v, 0.25), 3) AS q1,
       round_even(quantile_cont(v, 0.5), 3) AS median, round_even(quantile_cont(v, 0.75), 3) AS q3,
       round_even(max(v), 3) AS max
FROM cl GROUP BY column_name"""

TRIP_DISTANCE_DENSITY_SQL = f"""WITH {_CLEAN},
v AS (SELECT trip_distance AS v FROM kept),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT n, sd * pow(n, -0.2) AS h, lo, hi FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT i, (lo - 3 * h) + (i - 1) * ((hi + 3 * h) - (lo - 3 * h)) / 99 AS x, h, n
      FROM b, range(1, 101) t(i))
SELECT CAST(i AS INTEGER) AS i, x, sum(exp(-pow((x - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY i, x, h, n"""

TRIP_DISTANCE_HISTOGRAM_SQL = f"""WITH {_CLEAN},
hv AS (SELECT trip_distance AS v FROM kept WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance)),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.75) AS q3 FROM hv),
hp AS (SELECT n, lo, hi,
             CAST(greatest(1, CASE WHEN q3 - q1 = 0 THEN floor(sqrt(n))
                  ELSE least(50, ceil((hi - lo) / (2 * (q3 - q1) * pow(n, -1 / 3)))) END) AS BIGINT) AS bins
      FROM s WHERE n > 0),
e AS (SELECT *, (hi - lo) / bins AS step FROM hp),
r AS (SELECT v.v, e.*, least(CAST(floor((v.v - lo) / step) AS BIGINT) + 1, bins) AS raw FROM hv v, e WHERE hi > lo),
fixed AS (SELECT CASE WHEN raw > 1 AND v < (CASE WHEN raw - 1 >= bins THEN hi ELSE lo + (raw - 1) * step END) THEN raw - 1
                  WHEN raw < bins AND v >= (CASE WHEN raw >= bins THEN hi ELSE lo + raw * step END) THEN raw + 1
                  ELSE raw END AS bin FROM r),
c AS (SELECT bin, count(*) AS k FROM fixed GROUP BY bin),
g AS (SELECT b AS bin, CASE WHEN b - 1 >= bins THEN hi ELSE lo + (b - 1) * step END AS blo,
             CASE WHEN b >= bins THEN hi ELSE lo + b * step END AS bhi, n FROM e, range(1, e.bins + 1) t(b)
      WHERE hi > lo)
SELECT CAST(g.bin AS INTEGER) AS bin, blo AS lo, bhi AS hi, coalesce(c.k, 0) AS n,
       coalesce(c.k, 0) / (g.n * (bhi - blo)) AS density
FROM g LEFT JOIN c ON g.bin = c.bin
UNION ALL
SELECT 1, lo, hi, n, NULL FROM hp WHERE hi = lo"""
