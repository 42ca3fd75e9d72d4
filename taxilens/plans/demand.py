"""Forecast how many trips start in each hour, a week ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.plans.oracle_sql import TRIPS_CTE

WEEK_HOURS = 168


def hourly_demand_forecast(trips: DataFrame, year: int = 2012, weeks: int = 8) -> DataFrame:
    """Per UTC hour of a year: trips that start in it, those of the same hour a week before, and the forecast.

    The forecast is the mean of the same hour of the week over the ``weeks`` before, so it is known a week ahead. One
    week alone is as noisy as the hour to forecast; a mean keeps the weekly pattern and loses most of the noise.

    Trips are added up by hour first. Each hour's count is then handed to the hours that need it, which are few, so no window runs over the whole period.
    """
    first, end = (F.unix_seconds(F.lit(f"{y}-01-01 00:00:00").cast("timestamp")) for y in (year, year + 1))
    earliest = F.timestamp_seconds(first - weeks * WEEK_HOURS * 3600)
    rows = trips.where((F.col("pickup_datetime") >= earliest) & (F.col("pickup_datetime") < F.timestamp_seconds(end)))
    counts = rows.groupBy(F.floor(F.unix_seconds("pickup_datetime") / 3600).alias("hour")).agg(F.count("*").alias("n"))
    known = counts.select("n", F.posexplode(F.sequence(F.col("hour"), F.col("hour") + weeks * WEEK_HOURS, F.lit(WEEK_HOURS).cast("bigint"))).alias("week", "hour"))
    added = known.groupBy("hour").agg(*[F.sum(F.when(F.expr(which), F.col("n"))).alias(name) for name, which in
                                        (("trips", "week = 0"), ("week_before", "week = 1"), ("earlier", "week > 0"))])
    hours = trips.sparkSession.range(1).select(F.explode(F.sequence(F.floor(first / 3600), F.floor(end / 3600) - 1)).alias("hour"))
    return hours.join(added, "hour", "left").select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("trips", "week_before")],
                                                    (F.coalesce("earlier", F.lit(0)) / weeks).alias("forecast"))


# --- DuckDB statement of the result (used by the tests) ---

HOURLY_DEMAND_FORECAST_SQL = f"""WITH {TRIPS_CTE},
h AS (SELECT unnest(generate_series(TIMESTAMP '2011-11-06', TIMESTAMP '2012-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start),
c AS (SELECT hour_start, count(pickup_datetime) AS n FROM h LEFT JOIN trips ON date_trunc('hour', pickup_datetime) = hour_start GROUP BY 1)
SELECT a.hour_start, any_value(a.n) AS trips, sum(b.n) FILTER (b.hour_start = a.hour_start - INTERVAL 7 DAYS)::BIGINT AS week_before, sum(b.n) / 8 AS forecast
FROM c a JOIN c b ON b.hour_start < a.hour_start AND b.hour_start >= a.hour_start - INTERVAL 56 DAYS
                 AND hour(b.hour_start) = hour(a.hour_start) AND dayofweek(b.hour_start) = dayofweek(a.hour_start)
WHERE a.hour_start >= TIMESTAMP '2012-01-01' GROUP BY 1"""
