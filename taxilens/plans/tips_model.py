"""Whether a trip is tipped: a logistic model trained with Spark MLlib.

Features: payment class (from the payment lookup, unmapped codes as their
own class), raw vendor code, passenger count, distance, fare, and pickup
hour and weekday. Tip and total amounts are never features. Training uses
drop-off years before the test year, of which a random sample of bounded size is
enough; all of the test year's trips are scored and the area under the ROC curve is
reported. Numbers enter on a logarithmic scale, so that junk values do not dominate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.session import materialize


CATEGORICAL = ("payment_class", "vendor_code", "pickup_hour", "pickup_weekday")
NUMERIC = ("passenger_count", "trip_distance", "fare_amount")


def tip_features(trips: DataFrame, payment: DataFrame) -> DataFrame:
    """Labelled feature rows of trips with a drop-off time and a tip amount."""
    classes = payment.groupBy("payment_type").agg(F.min("payment_lookup").alias("payment_class"))
    base = (trips.where(F.col("dropoff_datetime").isNotNull() & F.col("tip_amount").isNotNull())
            .join(classes, "payment_type", "left"))
    return base.select(
        F.year("dropoff_datetime").alias("year"),
        (F.col("tip_amount") > 0).cast("double").alias("label"),
        F.coalesce(F.concat(F.lit("class:"), F.col("payment_class")), F.lit("(unmapped)")).alias("payment_class"),
        F.coalesce(F.concat(F.lit("vendor:"), F.col("vendor_id")), F.lit("(null)")).alias("vendor_code"),
        F.coalesce(F.hour("pickup_datetime").cast("string"), F.lit("(none)")).alias("pickup_hour"),
        F.coalesce(F.dayofweek("pickup_datetime").cast("string"), F.lit("(none)")).alias("pickup_weekday"),
        *[(F.signum(c) * F.log1p(F.abs(c))).alias(c) for c in NUMERIC])


def tip_pipeline() -> Pipeline:
    """Index and one-hot the categories, impute missing numbers, fit a logistic model.

    One indexer handles all categorical columns in a single pass; the
    logistic model standardises features internally.
    """
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    imputer = Imputer(inputCols=list(NUMERIC), outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    features = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + [f"{c}_f" for c in NUMERIC],
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, imputer, features, model])


def tip_given_classifier(trips: DataFrame, payment: DataFrame, test_year: int = 2012,
                         fit_rows: int = 2_000_000) -> DataFrame:
    """Fit on at most about ``fit_rows`` trips before ``test_year``, score that whole year: (test_rows, positives, auc)."""
    rows = tip_features(trips, payment)
    earlier = rows.where(F.col("year") < test_year)
    share = min(1.0, fit_rows / max(earlier.count(), 1))
    train = materialize(earlier.sample(share, seed=3) if share < 1 else earlier, "tip-training")
    scored = materialize(tip_pipeline().fit(train).transform(rows.where(F.col("year") == test_year))
                         .select("label", "rawPrediction"), "tip-scores")
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC", numBins=0).evaluate(scored)
    return scored.agg(F.count(F.lit(1)).alias("test_rows"), F.coalesce(F.sum("label").cast("bigint"), F.lit(0)).alias("positives"),
                      F.lit(float(auc)).alias("auc"))
