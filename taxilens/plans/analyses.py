"""The six core analyses of the trip data.

Every calendar rule uses the drop-off time in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.money import as_cents, exact_sum
from taxilens.functions.timestamps import duration_seconds, month_start, year_range_filter
from taxilens.plans.oracle_sql import PAYMENT_CTE, TRIPS_CTE
from taxilens.plans.trips import drop_off_years

_EPOCH = dt.datetime(1970, 1, 1)


# A question in SQL over the loaded tables.
TRIPS_BY_VENDOR_AND_CLASS = """SELECT v.name, p.payment_lookup, COUNT(*) AS trips, SUM(t.passenger_count) AS passengers
FROM trip t LEFT JOIN vendor v ON t.vendor_id = v.vendor_id LEFT JOIN payment p ON t.payment_type = p.payment_type
WHERE t.dropoff_datetime >= TIMESTAMP '2012-01-01 00:00:00'
GROUP BY v.name, p.payment_lookup"""


def mean_trip_distance(trips: DataFrame, max_passengers: int = 2) -> DataFrame:
    """Mean distance of trips with at most ``max_passengers`` passengers, to 3 places.

    Zero passengers qualify, a null count does not; no qualifying distance
    gives one row holding null.
    """
    return (trips.where(F.col("passenger_count") <= F.lit(max_passengers))
            .agg(F.round(F.avg("trip_distance"), 3).alias("mean_trip_distance")))


def vendor_revenue(trips: DataFrame, vendors: DataFrame, extra_keys: tuple = ()) -> DataFrame:
    """Exact revenue per (extra keys, vendor_id, name) after a left lookup join.

    The lookup joins before aggregating, so a repeated lookup row doubles its
    vendor's sum and an unknown vendor keeps a null name.
    """
    names = vendors.select("vendor_id", "name")
    joined = trips.select(*extra_keys, "vendor_id", "total_amount").join(names, "vendor_id", "left")
    return (joined.groupBy(*extra_keys, "vendor_id", "name")
            .agg(F.sum(as_cents("total_amount")).alias("revenue")))


def _millions(revenue):
    return F.round(revenue / F.lit(1_000_000), 3).cast("double")


def top_vendors_by_revenue(trips: DataFrame, vendors: DataFrame, k: int = 3) -> DataFrame:
    """The k vendors with the largest revenue, amounts in millions to 3 places.

    Ranked on the exact unrounded sum, ties by vendor_id then name; the top-k
    runs as a bounded per-partition selection, not a full sort.
    """
    ranked = (vendor_revenue(trips, vendors)
              .orderBy(F.col("revenue").desc_nulls_last(), F.col("vendor_id").asc(),
                       F.col("name").asc())
              .limit(k))
    return ranked.select("name", "vendor_id", _millions(F.col("revenue")).alias("amount"))


def top_vendors_by_year(trips: DataFrame, vendors: DataFrame, k: int = 3) -> DataFrame:
    """The k largest vendors by revenue within each UTC drop-off year."""
    with_year = (trips.where(F.col("dropoff_datetime").isNotNull())
                 .withColumn("year", F.year("dropoff_datetime")))
    agg = vendor_revenue(with_year, vendors, extra_keys=("year",))
    w = Window.partitionBy("year").orderBy(F.col("revenue").desc_nulls_last(),
                                           F.col("vendor_id").asc(), F.col("name").asc())
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("year").cast("int"), F.col("rank").cast("int"), "name", "vendor_id",
                    _millions(F.col("revenue")).alias("amount")))


def month_labels(month):
    """The four text labels of a month: 'Mar-2010', '2010-03', 'Mar', '03'."""
    return [F.date_format(month, "MMM-yyyy").alias("month_year"),
            F.date_format(month, "yyyy-MM").alias("my_idx"),
            F.date_format(month, "MMM").alias("month"),
            F.date_format(month, "MM").alias("m_idx")]


def tip_rate_by_payment_class(trips: DataFrame, payment: DataFrame) -> DataFrame:
    """Per payment class: trips, tipped trips, tipped share and mean tip as a percent of fare.

    The mean tip percentage covers trips with a positive fare and a known tip.
    """
    cls = payment_class_trips(trips.select("payment_type", "tip_amount", "fare_amount"), payment)
    pct = F.when((F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull(),
                 F.lit(100.0) * F.col("tip_amount") / F.col("fare_amount"))
    return (cls.groupBy("payment_lookup")
            .agg(F.count(F.lit(1)).alias("trips"), F.count(F.when(F.col("tip_amount") > 0, True)).alias("tipped"),
                 F.avg(pct).alias("mean_tip_pct"))
            .select("payment_lookup", "trips", "tipped", (F.col("tipped") / F.col("trips")).alias("tipped_share"),
                    "mean_tip_pct"))


def payment_class_trips(trips: DataFrame, payment: DataFrame, label: str | None = None) -> DataFrame:
    """Trips inner-joined to the payment lookup on the exact raw code.

    Unmapped codes drop out and a repeated mapping multiplies its trips.
    With ``label``, only that class's codes join.
    """
    codes = payment.select("payment_type", "payment_lookup")
    if label is not None:
        codes = codes.where(F.col("payment_lookup") == F.lit(label))
    return trips.join(codes, "payment_type", "inner")


def monthly_cash_trips(trips: DataFrame, payment: DataFrame, label: str = "Cash") -> DataFrame:
    """Trip count and revenue per drop-off month for one payment class, in time order.

    Trips with a null drop-off form one group with count 0 and their revenue.
    Grouping is on the month's first day, and labels are formatted after the
    aggregation, once per month.
    """
    cls = payment_class_trips(trips.select("payment_type", "dropoff_datetime", "total_amount"),
                              payment, label)
    agg = (cls.groupBy(month_start("dropoff_datetime").alias("m"))
           .agg(F.count("dropoff_datetime").alias("qty_trip"),
                exact_sum("total_amount").alias("amount")))
    return (agg.select("qty_trip", "amount", *month_labels(F.col("m")))
            .orderBy(F.col("my_idx").asc_nulls_first()))


def monthly_trips_by_payment_class(trips: DataFrame, payment: DataFrame) -> DataFrame:
    """Trips and revenue per payment class and drop-off month ('yyyy-MM')."""
    cls = payment_class_trips(trips.select("payment_type", "dropoff_datetime", "total_amount"),
                              payment)
    agg = (cls.groupBy("payment_lookup", month_start("dropoff_datetime").alias("m"))
           .agg(F.count("dropoff_datetime").alias("qty_trip"),
                exact_sum("total_amount").alias("amount")))
    return agg.select("payment_lookup", F.date_format("m", "yyyy-MM").alias("my_idx"),
                      "qty_trip", "amount")


def trailing_months_window(trips: DataFrame, months: int = 3, full_last_day: bool = False):
    """[start, end] of the last ``months`` calendar months present in the data.

    Anchored on the latest drop-off of all trips. The start is 00:00 UTC of
    the first day of the month ``months - 1`` before the latest month. By
    default the end is exactly 00:00:00 of that month's last day, inclusive;
    with ``full_last_day`` it is the first instant of the next month,
    exclusive. Returns epoch microseconds (start, end, end_inclusive), or
    None without drop-offs.
    """
    m = month_start(F.max("dropoff_datetime"))
    row = trips.agg(
        F.unix_micros(F.add_months(m, -(months - 1)).cast("timestamp")).alias("start"),
        F.unix_micros(F.last_day(F.max("dropoff_datetime")).cast("timestamp")).alias("last_day"),
        F.unix_micros(F.add_months(m, 1).cast("timestamp")).alias("next_month"),
    ).first()
    if row["start"] is None:
        return None
    if full_last_day:
        return row["start"], row["next_month"], False
    return row["start"], row["last_day"], True


def daily_tipped_trips(trips: DataFrame, months: int = 3, full_last_day: bool = False) -> DataFrame:
    """Tipped trips (tip > 0) per UTC drop-off day over the trailing calendar months."""
    window = trailing_months_window(trips, months, full_last_day)
    schema = "month_year string, my_idx string, tips bigint"
    if window is None:
        return trips.sparkSession.createDataFrame([], schema)
    start, end, inclusive = window
    first_year = (_EPOCH + dt.timedelta(microseconds=start)).year
    last_year = (_EPOCH + dt.timedelta(microseconds=end)).year
    trips = drop_off_years(trips, first_year, last_year)
    ts = F.col("dropoff_datetime")
    lo = F.timestamp_micros(F.lit(start))
    hi = F.timestamp_micros(F.lit(end))
    in_window = (ts >= lo) & ((ts <= hi) if inclusive else (ts < hi))
    agg = (trips.where(in_window & (F.col("tip_amount") > 0))
           .groupBy(F.to_date(ts).alias("d")).agg(F.count(F.lit(1)).alias("tips")))
    return (agg.select(F.date_format("d", "dd-MMM-yyyy").alias("month_year"),
                       F.date_format("d", "yyyy-MM-dd").alias("my_idx"), "tips")
            .orderBy("my_idx"))


def weekday_durations(trips: DataFrame, days: tuple[int, ...] | None = None) -> DataFrame:
    """Mean duration per UTC drop-off weekday (1 Sunday .. 7 Saturday).

    Durations are whole epoch seconds of drop-off minus pickup, each end
    truncated first; negative durations count, null ones are skipped.
    """
    dow = F.dayofweek("dropoff_datetime")
    base = trips.where(F.col("dropoff_datetime").isNotNull())
    if days is not None:
        base = base.where(dow.isin(list(days)))
    d = duration_seconds("pickup_datetime", "dropoff_datetime")
    return (base.select(dow.alias("day_num"), F.date_format("dropoff_datetime", "EEEE").alias("day_week"),
                        d.alias("d"))
            .groupBy("day_num", "day_week")
            .agg(F.count("d").alias("trips"), F.avg("d").alias("delta_seconds"),
                 F.round(F.avg(F.col("d") / 60), 2).alias("delta_minutes")))


def weekend_trip_duration(trips: DataFrame, days: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Mean duration of trips ending on Saturday and on Sunday, seconds and minutes."""
    return weekday_durations(trips, days).select("delta_seconds", "delta_minutes", "day_week")


def trip_duration_by_weekday(trips: DataFrame) -> DataFrame:
    """Mean duration for every drop-off weekday present."""
    return (weekday_durations(trips)
            .select(F.col("day_num").cast("int"), "day_week", "trips", "delta_seconds",
                    "delta_minutes"))


def yearly_trip_locations(trips: DataFrame, year: int = 2010) -> DataFrame:
    """Distinct pickup and drop-off points of trips whose drop-off fell in ``year``.

    Both points of a trip come from one scan (an array of two points,
    inlined), and the set is deduplicated with a map-side combined
    aggregation, so a hot point costs one entry per task before the shuffle.
    Null coordinates are values too.
    """
    pts = F.array(
        F.struct(F.col("dropoff_latitude").alias("latitude"), F.col("dropoff_longitude").alias("longitude")),
        F.struct(F.col("pickup_latitude").alias("latitude"), F.col("pickup_longitude").alias("longitude")),
    )
    return (drop_off_years(trips, year, year).where(year_range_filter("dropoff_datetime", year))
            .select(F.inline(pts)).distinct())


# --- DuckDB statements of what these analyses return (used by the tests) ---

MEAN_TRIP_DISTANCE_SQL = f"""WITH {TRIPS_CTE}
SELECT round(avg(trip_distance), 3) AS mean_trip_distance FROM trips WHERE passenger_count <= 2"""

TOP_VENDORS_BY_REVENUE_SQL = f"""WITH {TRIPS_CTE},
agg AS (
  SELECT t.vendor_id, v.name, sum(CAST(t.total_amount AS DECIMAL(20,2))) AS revenue
  FROM trips t LEFT JOIN vendor_lookup v ON t.vendor_id = v.vendor_id
  GROUP BY t.vendor_id, v.name)
SELECT name, vendor_id, CAST(round(revenue / 1000000, 3) AS DOUBLE) AS amount
FROM agg ORDER BY revenue DESC NULLS LAST, vendor_id ASC NULLS FIRST, name ASC NULLS FIRST LIMIT 3"""

TOP_VENDORS_BY_YEAR_SQL = f"""WITH {TRIPS_CTE},
agg AS (
  SELECT CAST(year(t.dropoff_datetime) AS INTEGER) AS year, t.vendor_id, v.name,
         sum(CAST(t.total_amount AS DECIMAL(20,2))) AS revenue
  FROM trips t LEFT JOIN vendor_lookup v ON t.vendor_id = v.vendor_id
  WHERE t.dropoff_datetime IS NOT NULL
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST,
         vendor_id ASC NULLS FIRST, name ASC NULLS FIRST) AS rank FROM agg)
SELECT year, CAST(rank AS INTEGER) AS rank, name, vendor_id,
       CAST(round(revenue / 1000000, 3) AS DOUBLE) AS amount
FROM ranked WHERE rank <= 3"""

MONTHLY_CASH_TRIPS_SQL = f"""WITH {TRIPS_CTE}, {PAYMENT_CTE},
agg AS (
  SELECT CAST(date_trunc('month', t.dropoff_datetime) AS DATE) AS m,
         count(t.dropoff_datetime) AS qty_trip,
         CAST(sum(CAST(t.total_amount AS DECIMAL(20,2))) AS DOUBLE) AS amount
  FROM trips t JOIN payment p ON t.payment_type = p.payment_type
  WHERE p.payment_lookup = 'Cash'
  GROUP BY 1)
SELECT qty_trip, amount, strftime(m, '%b-%Y') AS month_year, strftime(m, '%Y-%m') AS my_idx,
       strftime(m, '%b') AS month, strftime(m, '%m') AS m_idx
FROM agg ORDER BY my_idx NULLS FIRST"""

MONTHLY_TRIPS_BY_PAYMENT_CLASS_SQL = f"""WITH {TRIPS_CTE}, {PAYMENT_CTE}
SELECT p.payment_lookup, strftime(t.dropoff_datetime, '%Y-%m') AS my_idx,
       count(t.dropoff_datetime) AS qty_trip,
       CAST(sum(CAST(t.total_amount AS DECIMAL(20,2))) AS DOUBLE) AS amount
FROM trips t JOIN payment p ON t.payment_type = p.payment_type
GROUP BY 1, 2"""

TIP_RATE_BY_PAYMENT_CLASS_SQL = f"""WITH {TRIPS_CTE}, {PAYMENT_CTE}
SELECT p.payment_lookup, count(*) AS trips, count(*) FILTER (WHERE t.tip_amount > 0) AS tipped,
       count(*) FILTER (WHERE t.tip_amount > 0) / count(*) AS tipped_share,
       avg(CASE WHEN t.fare_amount > 0 AND t.tip_amount IS NOT NULL THEN 100.0 * t.tip_amount / t.fare_amount END)
         AS mean_tip_pct
FROM trips t JOIN payment p ON t.payment_type = p.payment_type GROUP BY 1"""

DAILY_TIPPED_TRIPS_SQL = f"""WITH {TRIPS_CTE},
bounds AS (
  SELECT date_trunc('month', max(dropoff_datetime)) - INTERVAL 2 MONTH AS lo,
         CAST(last_day(max(dropoff_datetime)) AS TIMESTAMP) AS hi FROM trips)
SELECT strftime(CAST(t.dropoff_datetime AS DATE), '%d-%b-%Y') AS month_year,
       strftime(CAST(t.dropoff_datetime AS DATE), '%Y-%m-%d') AS my_idx, count(*) AS tips
FROM trips t, bounds b
WHERE t.dropoff_datetime >= b.lo AND t.dropoff_datetime <= b.hi AND t.tip_amount > 0
GROUP BY 1, 2 ORDER BY my_idx"""

WEEKEND_TRIP_DURATION_SQL = f"""WITH {TRIPS_CTE},
d AS (
  SELECT strftime(dropoff_datetime, '%A') AS day_week,
         CAST(floor(epoch_us(dropoff_datetime) / 1e6) AS BIGINT)
           - CAST(floor(epoch_us(pickup_datetime) / 1e6) AS BIGINT) AS s
  FROM trips WHERE dayofweek(dropoff_datetime) IN (0, 6))
SELECT avg(s) AS delta_seconds, round(avg(s / 60), 2) AS delta_minutes, day_week
FROM d GROUP BY day_week"""

TRIP_DURATION_BY_WEEKDAY_SQL = f"""WITH {TRIPS_CTE},
d AS (
  SELECT CAST(dayofweek(dropoff_datetime) + 1 AS INTEGER) AS day_num,
         strftime(dropoff_datetime, '%A') AS day_week,
         CAST(floor(epoch_us(dropoff_datetime) / 1e6) AS BIGINT)
           - CAST(floor(epoch_us(pickup_datetime) / 1e6) AS BIGINT) AS s
  FROM trips WHERE dropoff_datetime IS NOT NULL)
SELECT day_num, day_week, count(s) AS trips, avg(s) AS delta_seconds,
       round(avg(s / 60), 2) AS delta_minutes
FROM d GROUP BY day_num, day_week"""

YEARLY_TRIP_LOCATIONS_SQL = f"""WITH {TRIPS_CTE},
y AS (SELECT * FROM trips WHERE year(dropoff_datetime) = 2010)
SELECT dropoff_latitude AS latitude, dropoff_longitude AS longitude FROM y
UNION
SELECT pickup_latitude, pickup_longitude FROM y"""
