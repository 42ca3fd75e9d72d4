"""Map statistics over the year's points: summary, fences, cleaning, box, grid."""

from __future__ import annotations

from pyspark.sql import DataFrame

from taxilens.operators import spatial, stats
from taxilens.operators.quantiles import approx_quantiles
from taxilens.plans.oracle_sql import TRIPS_CTE

POINT_COLUMNS = ("latitude", "longitude")


def location_summary_stats(points: DataFrame) -> DataFrame:
    """Descriptive statistics of latitude and longitude, rounded half to even to 3 places."""
    return stats.describe(points, POINT_COLUMNS, places=3)


def location_iqr_fences(points: DataFrame, k: float = 1.5) -> DataFrame:
    """Tukey fences per coordinate, unrounded."""
    return stats.fences_table(points, POINT_COLUMNS, k)


def location_outlier_filter(points: DataFrame, k: float = 1.5) -> DataFrame:
    """Points inside both coordinates' fences, fences taken from the unfiltered points."""
    return stats.iqr_filter(points, POINT_COLUMNS, k)


def location_bounding_box(cleaned: DataFrame) -> DataFrame:
    return spatial.bounding_box(cleaned)


def location_density_grid(cleaned: DataFrame, nx: int = 100, ny: int = 173) -> DataFrame:
    """Counts per occupied cell of a grid over the cleaned points' bounding box."""
    box = spatial.bounding_box(cleaned).first().asDict()
    return spatial.density_grid(cleaned, box, nx, ny)


def approx_location_quartiles(points: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the coordinates, for point sets too large to sort."""
    return approx_quantiles(points, POINT_COLUMNS, (0.25, 0.5, 0.75), accuracy)


_YEAR_POINTS = f"""{TRIPS_CTE},
y AS (SELECT * FROM trips WHERE year(dropoff_datetime) = 2010),
pts AS (SELECT dropoff_latitude AS latitude, dropoff_longitude AS longitude FROM y
        UNION SELECT pickup_latitude, pickup_longitude FROM y),
cl AS (SELECT CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
              CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude FROM pts),
f AS (SELECT quantile_cont(latitude, 0.25) AS a1, quantile_cont(latitude, 0.75) AS a3,
             quantile_cont(longitude, 0.25) AS o1, quantile_cont(longitude, 0.75) AS o3 FROM cl),
kept AS (SELECT p.latitude, p.longitude FROM pts p, f
         WHERE p.latitude BETWEEN a1 - 1.5 * (a3 - a1) AND a3 + 1.5 * (a3 - a1)
           AND p.longitude BETWEEN o1 - 1.5 * (o3 - o1) AND o3 + 1.5 * (o3 - o1)
           AND NOT isnan(p.latitude) AND NOT isnan(p.longitude))"""

LOCATION_IQR_FENCES_SQL = f"""WITH {_YEAR_POINTS}
SELECT 'latitude' AS column_name, a1 AS q1, a3 AS q3, a3 - a1 AS iqr,
       a1 - 1.5 * (a3 - a1) AS lower, a3 + 1.5 * (a3 - a1) AS upper FROM f
UNION ALL
SELECT 'longitude', o1, o3, o3 - o1, o1 - 1.5 * (o3 - o1), o3 + 1.5 * (o3 - o1) FROM f"""

LOCATION_OUTLIER_FILTER_SQL = f"""WITH {_YEAR_POINTS}
SELECT latitude, longitude FROM kept"""

LOCATION_CLEANING_AUDIT_SQL = f"""WITH {_YEAR_POINTS}
SELECT (SELECT count(*) FROM pts) AS rows_before, (SELECT count(*) FROM kept) AS rows_after,
       (SELECT count(*) FROM pts) - (SELECT count(*) FROM kept) AS rows_removed"""

LOCATION_BOUNDING_BOX_SQL = f"""WITH {_YEAR_POINTS}
SELECT min(longitude) AS min_lon, max(longitude) AS max_lon,
       min(latitude) AS min_lat, max(latitude) AS max_lat FROM kept"""

LOCATION_DENSITY_GRID_SQL = f"""WITH {_YEAR_POINTS},
b AS (SELECT min(longitude) AS x0, max(longitude) AS x1, min(latitude) AS y0, max(latitude) AS y1 FROM kept),
c AS (SELECT CAST(CASE WHEN x1 = x0 THEN 1 ELSE least(floor(100 * (longitude - x0) / (x1 - x0)) + 1, 100) END AS INTEGER) AS ix,
             CAST(CASE WHEN y1 = y0 THEN 1 ELSE least(floor(173 * (latitude - y0) / (y1 - y0)) + 1, 173) END AS INTEGER) AS iy
      FROM kept, b)
SELECT ix, iy, any_value(x0) + (ix - 0.5) * (any_value(x1) - any_value(x0)) / 100 AS center_lon,
       any_value(y0) + (iy - 0.5) * (any_value(y1) - any_value(y0)) / 173 AS center_lat, count(*) AS n
FROM c, b GROUP BY ix, iy"""

LOCATION_SUMMARY_STATS_SQL = f"""WITH {_YEAR_POINTS}
SELECT 'latitude' AS column_name, count(latitude) AS n, round_even(avg(latitude), 3) AS mean,
       round_even(stddev_samp(latitude), 3) AS std, round_even(min(latitude), 3) AS min,
       round_even(quantile_cont(latitude, 0.25), 3) AS q1, round_even(quantile_cont(latitude, 0.5), 3) AS median,
       round_even(quantile_cont(latitude, 0.75), 3) AS q3, round_even(max(latitude), 3) AS max FROM cl
UNION ALL
SELECT 'longitude', count(longitude), round_even(avg(longitude), 3), round_even(stddev_samp(longitude), 3),
       round_even(min(longitude), 3), round_even(quantile_cont(longitude, 0.25), 3),
       round_even(quantile_cont(longitude, 0.5), 3), round_even(quantile_cont(longitude, 0.75), 3),
       round_even(max(longitude), 3) FROM cl"""
