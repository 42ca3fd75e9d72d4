"""Data-quality checks: unknown codes, duplicates, inconsistent amounts, parse failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.geo import great_circle_miles
from taxilens.functions.money import as_cents, exact_sum
from taxilens.functions.timestamps import duration_seconds, parse_instant
from taxilens.operators.lookup import known_keys
from taxilens.operators.spatial import inside_area
from taxilens.plans.oracle_sql import PAYMENT_CTE, TRIPS_CTE, parse_sql
from taxilens.plans.points import CITY_LAT, CITY_LON
from taxilens.schemas import MONEY_COLUMNS, TRIP_COLUMNS, TRIP_TEXT_COLUMNS


def unknown_vendor_ids(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Vendor codes (null included) that no lookup row carries, with trips and revenue."""
    known = known_keys(vendors, "vendor_id", "known")
    return (trips.select("vendor_id", "total_amount").join(known, "vendor_id", "left")
            .where(F.col("known").isNull())
            .groupBy("vendor_id").agg(F.count(F.lit(1)).alias("trips"),
                                      exact_sum("total_amount").alias("revenue")))


def unmapped_payment_codes(trips: DataFrame, payment: DataFrame) -> DataFrame:
    """Raw payment codes (null included) the lookup does not map, with trip counts."""
    known = known_keys(payment, "payment_type", "known")
    return (trips.select("payment_type").join(known, "payment_type", "left")
            .where(F.col("known").isNull())
            .groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips")))


def vendors_without_trips(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Distinct lookup (vendor_id, name) pairs whose code no trip uses.

    The trips' codes are reduced to distinct values first (combined
    map-side), so a dominant code costs one entry per task.
    """
    used = trips.select("vendor_id").where(F.col("vendor_id").isNotNull()).distinct()
    return (vendors.select("vendor_id", "name").distinct()
            .join(used, "vendor_id", "left_anti"))


def vendor_lookup_duplicates(vendors: DataFrame) -> DataFrame:
    """Vendor codes on two or more lookup rows, with how many of those rows differ."""
    per_row = vendors.groupBy(*vendors.columns).agg(F.count(F.lit(1)).alias("c"))
    return (per_row.groupBy("vendor_id")
            .agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2)
            .select("vendor_id", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint")))


def amount_consistency_check(trips: DataFrame) -> DataFrame:
    """Trips whose total equals the sum of its parts to the cent, differs, or is incomplete."""
    parts = as_cents("fare_amount") + as_cents("surcharge") + as_cents("tip_amount") + as_cents("tolls_amount")
    incomplete = F.lit(False)
    for c in MONEY_COLUMNS:
        incomplete = incomplete | F.col(c).isNull()
    diff = F.abs(as_cents("total_amount") - parts)
    status = (F.when(incomplete, F.lit("incomplete"))
              .when(diff == 0, F.lit("consistent")).otherwise(F.lit("mismatch")))
    return (trips.select(status.alias("status"), F.when(~incomplete, diff).alias("d"))
            .groupBy("status").agg(F.count(F.lit(1)).alias("trips"),
                                   F.sum("d").cast("double").alias("abs_diff")))


def negative_duration_trips(trips: DataFrame) -> DataFrame:
    """Trips whose drop-off precedes the pickup, with the error in whole seconds."""
    return (trips.where(F.col("dropoff_datetime") < F.col("pickup_datetime"))
            .select("vendor_id", "pickup_datetime", "dropoff_datetime",
                    duration_seconds("pickup_datetime", "dropoff_datetime").alias("duration_seconds")))


def timestamp_parse_failures(raw: DataFrame) -> DataFrame:
    """Raw timestamp texts (null included) that the parse rule turns into null, with counts."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text"))
                      for c in TRIP_TEXT_COLUMNS])
    return (raw.select(F.inline(pairs))
            .where(parse_instant(F.col("raw_text")).isNull())
            .groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("n")))


def trip_exact_dedup(raw: DataFrame) -> DataFrame:
    """One copy of every distinct raw trip record, nulls equal to nulls.

    Copies are collapsed by a hash aggregation combined map-side, so a
    record repeated many times costs one entry per task before the shuffle.
    """
    return raw.select(*TRIP_COLUMNS).distinct()


def validation_reasons(trips: DataFrame, vendors: DataFrame, payment: DataFrame) -> DataFrame:
    """Every trip with the first rule it breaks, or a null reason when clean.

    Rules in order: no_pickup_time, no_dropoff_time, dropoff_before_pickup,
    unknown_vendor (exact code match), unmapped_payment (exact code match).
    """
    vk = known_keys(vendors, "vendor_id", "_vendor_known")
    pk = known_keys(payment, "payment_type", "_payment_known")
    flagged = trips.join(vk, "vendor_id", "left").join(pk, "payment_type", "left")
    reason = (F.when(F.col("pickup_datetime").isNull(), F.lit("no_pickup_time"))
              .when(F.col("dropoff_datetime").isNull(), F.lit("no_dropoff_time"))
              .when(F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit("dropoff_before_pickup"))
              .when(F.col("_vendor_known").isNull(), F.lit("unknown_vendor"))
              .when(F.col("_payment_known").isNull(), F.lit("unmapped_payment")))
    return flagged.select(*TRIP_COLUMNS, reason.alias("reason"))


def write_validated(checked: DataFrame, root: str) -> tuple[str, str]:
    """Write clean and rejected trips in one pass: (trip table path, quarantine table path).

    The rows are written once, partitioned by outcome, so the checks run a
    single time instead of once per table; each outcome's folder is a table
    of its own (clean trips carry a null reason).
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(root)
    return f"{root}/outcome=clean", f"{root}/outcome=quarantine"


def trips_enriched(trips: DataFrame, vendors: DataFrame, payment: DataFrame) -> DataFrame:
    """Trips with vendor name and payment class, from distinct lookup rows; unknown codes kept."""
    names = vendors.select("vendor_id", F.col("name").alias("vendor_name")).distinct()
    classes = payment.select("payment_type", F.col("payment_lookup").alias("payment_class")).distinct()
    return (trips.join(names, "vendor_id", "left").join(classes, "payment_type", "left")
            .select("vendor_id", "vendor_name", "pickup_datetime", "dropoff_datetime", "passenger_count",
                    "trip_distance", "payment_type", "payment_class", "tip_amount", "total_amount"))


def with_straight_line(trips: DataFrame) -> DataFrame:
    """Trips with a metered distance and both points in the city grid, and the ``straight_miles`` between these."""
    inside = [inside_area(F.col(f"{kind}_latitude"), F.col(f"{kind}_longitude"), CITY_LAT, CITY_LON) for kind in ("pickup", "dropoff")]
    known = F.col("trip_distance").isNotNull() & ~F.isnan("trip_distance")
    return trips.where(known & inside[0] & inside[1]).withColumn(
        "straight_miles", great_circle_miles("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"))


def metered_too_short(slack_miles: float = 0.1) -> Column:
    """Whether a trip was metered more than ``slack_miles`` shorter than the straight line."""
    return F.col("straight_miles") - F.col("trip_distance") > F.lit(slack_miles)


def metered_distance_check(measured: DataFrame) -> DataFrame:
    """Per vendor code: measured trips, those metered too short, their share, and the miles they lack."""
    short = metered_too_short()
    lacking = F.when(short, F.col("straight_miles") - F.col("trip_distance")).otherwise(0.0)
    return measured.groupBy("vendor_id").agg(F.count("*").alias("checked"), F.count_if(short).alias("short_trips"), F.sum(lacking).alias("missing_miles")).select(
        "vendor_id", "checked", "short_trips", (F.col("short_trips") / F.col("checked")).alias("short_share"), "missing_miles")


UNKNOWN_VENDOR_IDS_SQL = """SELECT t.vendor_id, count(*) AS trips,
       CAST(sum(CAST(t.total_amount AS DECIMAL(20,2))) AS DOUBLE) AS revenue
FROM taxi_trips t WHERE t.vendor_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM vendor_lookup v WHERE v.vendor_id = t.vendor_id)
GROUP BY t.vendor_id"""

UNMAPPED_PAYMENT_CODES_SQL = f"""WITH {PAYMENT_CTE}
SELECT t.payment_type, count(*) AS trips
FROM taxi_trips t WHERE t.payment_type IS NULL
   OR NOT EXISTS (SELECT 1 FROM payment p WHERE p.payment_type = t.payment_type)
GROUP BY t.payment_type"""

VENDORS_WITHOUT_TRIPS_SQL = """SELECT DISTINCT v.vendor_id, v.name FROM vendor_lookup v
WHERE v.vendor_id IS NULL OR NOT EXISTS (SELECT 1 FROM taxi_trips t WHERE t.vendor_id = v.vendor_id)"""

VENDOR_LOOKUP_DUPLICATES_SQL = """WITH r AS (
  SELECT vendor_id, count(*) AS c FROM vendor_lookup
  GROUP BY vendor_id, name, address, city, state, zip, country, contact, "current")
SELECT vendor_id, sum(c)::BIGINT AS rows, count(*) AS distinct_rows FROM r
GROUP BY vendor_id HAVING sum(c) >= 2"""

AMOUNT_CONSISTENCY_CHECK_SQL = """WITH s AS (
  SELECT CASE WHEN fare_amount IS NULL OR surcharge IS NULL OR tip_amount IS NULL OR tolls_amount IS NULL
                   OR total_amount IS NULL THEN 'incomplete'
              WHEN CAST(total_amount AS DECIMAL(20,2)) = CAST(fare_amount AS DECIMAL(20,2))
                   + CAST(surcharge AS DECIMAL(20,2)) + CAST(tip_amount AS DECIMAL(20,2))
                   + CAST(tolls_amount AS DECIMAL(20,2)) THEN 'consistent' ELSE 'mismatch' END AS status,
         abs(CAST(total_amount AS DECIMAL(20,2)) - (CAST(fare_amount AS DECIMAL(20,2))
             + CAST(surcharge AS DECIMAL(20,2)) + CAST(tip_amount AS DECIMAL(20,2))
             + CAST(tolls_amount AS DECIMAL(20,2)))) AS d
  FROM taxi_trips)
SELECT status, count(*) AS trips, CAST(sum(d) AS DOUBLE) AS abs_diff FROM s GROUP BY status"""

NEGATIVE_DURATION_TRIPS_SQL = f"""WITH {TRIPS_CTE}
SELECT vendor_id, pickup_datetime, dropoff_datetime,
       CAST(floor(epoch_us(dropoff_datetime) / 1e6) AS BIGINT)
         - CAST(floor(epoch_us(pickup_datetime) / 1e6) AS BIGINT) AS duration_seconds
FROM trips WHERE dropoff_datetime < pickup_datetime"""

TIMESTAMP_PARSE_FAILURES_SQL = f"""SELECT 'pickup_datetime' AS column_name, pickup_datetime AS raw_text, count(*) AS n
FROM taxi_trips WHERE ({parse_sql('pickup_datetime')}) IS NULL GROUP BY 2
UNION ALL
SELECT 'dropoff_datetime', dropoff_datetime, count(*)
FROM taxi_trips WHERE ({parse_sql('dropoff_datetime')}) IS NULL GROUP BY 2"""

TRIP_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM taxi_trips"

TRIP_VALIDATION_QUARANTINE_SQL = f"""WITH {TRIPS_CTE}, {PAYMENT_CTE}
SELECT t.*, CASE WHEN pickup_datetime IS NULL THEN 'no_pickup_time'
                 WHEN dropoff_datetime IS NULL THEN 'no_dropoff_time'
                 WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup'
                 WHEN vendor_id IS NULL OR NOT EXISTS (SELECT 1 FROM vendor_lookup v WHERE v.vendor_id = t.vendor_id)
                   THEN 'unknown_vendor'
                 WHEN payment_type IS NULL OR NOT EXISTS (SELECT 1 FROM payment p WHERE p.payment_type = t.payment_type)
                   THEN 'unmapped_payment' END AS reason
FROM trips t"""

TRIPS_ENRICHED_SQL = f"""WITH {TRIPS_CTE}, {PAYMENT_CTE},
v AS (SELECT DISTINCT vendor_id, name FROM vendor_lookup),
p AS (SELECT DISTINCT payment_type, payment_lookup FROM payment)
SELECT t.vendor_id, v.name AS vendor_name, t.pickup_datetime, t.dropoff_datetime, t.passenger_count,
       t.trip_distance, t.payment_type, p.payment_lookup AS payment_class, t.tip_amount, t.total_amount
FROM trips t LEFT JOIN v ON t.vendor_id = v.vendor_id LEFT JOIN p ON t.payment_type = p.payment_type"""

METERED_DISTANCE_CHECK_SQL = """WITH t AS (
  SELECT vendor_id, trip_distance, radians(pickup_latitude) AS a, radians(dropoff_latitude) AS b,
         radians(dropoff_longitude - pickup_longitude) AS turn FROM taxi_trips
  WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND pickup_latitude >= 40.5 AND pickup_latitude < 41.0 AND pickup_longitude >= -74.3 AND pickup_longitude < -73.7
    AND dropoff_latitude >= 40.5 AND dropoff_latitude < 41.0 AND dropoff_longitude >= -74.3 AND dropoff_longitude < -73.7),
m AS (SELECT vendor_id, 2 * 3958.8 * asin(sqrt(pow(sin((b - a) / 2), 2) + cos(a) * cos(b) * pow(sin(turn / 2), 2))) - trip_distance AS lacking FROM t)
SELECT vendor_id, count(*) AS checked, count(*) FILTER (lacking > 0.1) AS short_trips,
       count(*) FILTER (lacking > 0.1) / count(*) AS short_share, coalesce(sum(lacking) FILTER (lacking > 0.1), 0) AS missing_miles
FROM m GROUP BY 1"""
