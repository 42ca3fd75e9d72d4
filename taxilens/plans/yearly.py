"""The core questions answered for every year side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.timestamps import duration_seconds
from taxilens.plans.analyses import payment_class_trips, top_vendors_by_year

SATURDAY, SUNDAY = 7, 1


def yearly_trip_answers(trips: DataFrame, vendors: DataFrame, payment: DataFrame, max_passengers: int = 2, label: str = "Cash") -> DataFrame:
    """One row per drop-off year: trips, mean distance, top vendor, cash and tipped trips, weekend minutes and distinct points.

    Each answer follows the rule of the analysis of the whole period. All but three come from one aggregation; the
    vendor, cash and point answers reduce to one row a year before they are joined.
    """
    dated = trips.where("dropoff_datetime is not null").withColumn("year", F.year("dropoff_datetime"))
    minutes = duration_seconds("pickup_datetime", "dropoff_datetime") / 60

    def on(day: int):
        return F.round(F.avg(F.when(F.dayofweek("dropoff_datetime") == day, minutes)), 2)

    basic = dated.groupBy("year").agg(
        F.count("*").alias("trips"), F.round(F.avg(F.when(F.col("passenger_count") <= max_passengers, F.col("trip_distance"))), 3).alias("mean_distance"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"), on(SATURDAY).alias("saturday_minutes"), on(SUNDAY).alias("sunday_minutes"))
    top = top_vendors_by_year(trips, vendors, k=1).select("year", F.col("vendor_id").alias("top_vendor_id"), F.col("name").alias("top_vendor_name"))
    cash = payment_class_trips(dated, payment, label).groupBy("year").agg(F.count("*").alias("cash_trips"))
    both = F.array(*[F.struct(F.col(f"{kind}_latitude").alias("latitude"), F.col(f"{kind}_longitude").alias("longitude")) for kind in ("dropoff", "pickup")])
    points = dated.select("year", F.inline(both)).distinct().groupBy("year").agg(F.count("*").alias("points"))
    joined = reduce(lambda a, b: a.join(b, "year", "left"), [top, cash, points], basic)
    return joined.select("year", "trips", "mean_distance", "top_vendor_id", "top_vendor_name", F.coalesce("cash_trips", F.lit(0)).alias("cash_trips"),
                         "tipped_trips", "saturday_minutes", "sunday_minutes", "points")
