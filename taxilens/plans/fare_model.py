"""Estimate a trip's fare from its distance, time and places with boosted regression trees.

Money columns and the payment type are never features. Fares and distances enter on a
logarithmic scale that keeps their sign, so that refunds and junk values do not
dominate; an estimate is turned back into dollars. Training uses drop-off years before the
test year, of which a random sample of bounded size is enough; every trip of the test year is
estimated, and medians are exact.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.geo import great_circle_miles
from taxilens.functions.timestamps import duration_seconds
from taxilens.operators.quantiles import exact_quantiles
from taxilens.session import materialize

MISSING = -1e6


def signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def fare_features(trips: DataFrame) -> DataFrame:
    """``year``, ``fare`` and ``features`` of trips with a drop-off and a fare; missing values lie far below all others."""
    points = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
    values = {"distance": signed_log(F.col("trip_distance")), "seconds": signed_log(duration_seconds("pickup_datetime", "dropoff_datetime").cast("double")),
              "straight": great_circle_miles(*points), "hour": F.hour("pickup_datetime"), "weekday": F.dayofweek("pickup_datetime"),
              "passengers": F.col("passenger_count"), "rate": F.col("rate_code"), **{c: F.col(c) for c in points}}
    filled = [F.coalesce(F.nanvl(v.cast("double"), F.lit(MISSING)), F.lit(MISSING)).alias(n) for n, v in values.items()]
    rows = trips.where("dropoff_datetime is not null and fare_amount is not null").select(
        F.year("dropoff_datetime").alias("year"), F.col("fare_amount").alias("fare"), signed_log(F.col("fare_amount")).alias("label"), *filled)
    return VectorAssembler(inputCols=list(values), outputCol="features").transform(rows).select("year", "fare", "label", "features")


def fare_estimator(trips: DataFrame, test_year: int = 2012, fit_rows: int = 200_000, trees: int = 12) -> DataFrame:
    """Fit on at most about ``fit_rows`` earlier trips and test on a whole year: (test_rows, baseline_error, model_error).

    Errors are medians of the distance from the fare: for the median fare of all earlier trips, and for the estimate.
    """
    rows = fare_features(trips)
    earlier = rows.where(F.col("year") < test_year)
    usual = exact_quantiles(earlier, ["fare"], [0.5]).first()["value"]
    share = min(1.0, fit_rows / max(earlier.count(), 1))
    training = materialize(earlier.sample(share, seed=5) if share < 1 else earlier, "fare-training")
    model = GBTRegressor(maxIter=trees, maxDepth=5, stepSize=0.3, subsamplingRate=0.5, seed=5).fit(training)
    tested = model.transform(rows.where(F.col("year") == test_year))
    dollars = F.signum("prediction") * F.expm1(F.abs("prediction"))
    errors = materialize(tested.select(F.abs(F.col("fare") - F.lit(usual)).alias("baseline_error"), F.abs(F.col("fare") - dollars).alias("model_error")), "fare-errors")
    medians = exact_quantiles(errors, ["baseline_error", "model_error"], [0.5])
    return errors.agg(F.count("*").alias("test_rows")).crossJoin(medians.groupBy().agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in ("baseline_error", "model_error")]))
