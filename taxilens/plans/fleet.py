"""The fleet at work: taxis under way at each minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.plans.oracle_sql import TRIPS_CTE
from taxilens.session import materialize

MINUTE = 60_000_000
DAY_MINUTES = 1440


def next_minute(time: str) -> Column:
    """Number of the first whole minute since 1970 that is not before a time."""
    return F.expr(f"(unix_micros({time}) + pmod(-unix_micros({time}), {MINUTE}L)) div {MINUTE}L")


def taxis_under_way(trips: DataFrame) -> DataFrame:
    """Trips under way at each whole UTC minute: started at or before it, and ended after it.

    Trips that lack a time or last more than 24 hours are left out.

    A sweep over starts and ends instead of a join of minutes with trips: changes are added up for each minute, then for each day.
    The days' running total, over one row for each day, is where each day starts from.
    A trip's start and end lie on the same or successive days, so other days need no rows.
    """
    micros = F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")
    rows = trips.where((micros > 0) & (micros <= DAY_MINUTES * MINUTE)).select(next_minute("pickup_datetime").alias("start"), next_minute("dropoff_datetime").alias("end"))
    both = [F.struct(F.col(c).alias("at"), F.lit(change).alias("change")) for c, change in (("start", 1), ("end", -1))]
    events = rows.where("start < end").select(F.inline(F.array(*both)))
    changes = materialize(events.groupBy("at").agg(F.sum("change").alias("change")).withColumn("day", F.floor(F.col("at") / DAY_MINUTES)), "minute-changes")

    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("day").agg(F.sum("change").alias("change")).select("day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    minutes = days.select("day", "before", F.explode(F.sequence(F.col("day") * DAY_MINUTES, (F.col("day") + 1) * DAY_MINUTES - 1)).alias("at"))
    so_far = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    level = minutes.join(changes.drop("day"), "at", "left").select("at", (F.col("before") + F.coalesce(so_far, F.lit(0))).alias("under_way"))
    return level.where("under_way > 0").select(F.timestamp_seconds(F.col("at") * 60).alias("minute"), "under_way")


# --- DuckDB statement of the result (used by the tests) ---

TAXIS_UNDER_WAY_SQL = f"""WITH {TRIPS_CTE},
m AS (SELECT unnest(generate_series(date_trunc('minute', pickup_datetime + INTERVAL 59999999 MICROSECONDS),
                                    dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 MINUTE)) AS minute
      FROM trips WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOURS)
SELECT minute, count(*) AS under_way FROM m GROUP BY 1"""
