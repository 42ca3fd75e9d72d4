"""Hand-built cases for the core analyses, including odd rows."""

from __future__ import annotations

import pytest

from taxilens.plans import analyses, quality
from taxilens.plans.trips import type_trips
from tests.rows import raw_trips


def _typed(spark, rows):
    return type_trips(raw_trips(spark, rows))


def test_mean_distance_counts_zero_passengers_not_null(spark):
    t = _typed(spark, [{"passenger_count": 0, "trip_distance": 1.0}, {"passenger_count": 2, "trip_distance": 3.0},
                       {"passenger_count": 3, "trip_distance": 50.0}, {"passenger_count": None, "trip_distance": 50.0},
                       {"passenger_count": 1, "trip_distance": None}])
    assert analyses.mean_trip_distance(t).collect()[0][0] == 2.0


def test_mean_distance_without_rows_is_one_null_row(spark):
    t = _typed(spark, [{"passenger_count": 5, "trip_distance": 1.0}])
    assert [tuple(r) for r in analyses.mean_trip_distance(t).collect()] == [(None,)]


def test_top_vendors_ties_and_repeated_lookup(spark):
    t = _typed(spark, [{"vendor_id": "B", "total_amount": 100.0}, {"vendor_id": "A", "total_amount": 100.0},
                       {"vendor_id": "C", "total_amount": 60.0}, {"vendor_id": "Z", "total_amount": 10.0},
                       {"vendor_id": None, "total_amount": 1.0}])
    vendors = spark.createDataFrame([("A", "Alpha"), ("B", "Beta"), ("C", "Gamma"), ("C", "Gamma")],
                                    "vendor_id string, name string")
    got = [tuple(r) for r in analyses.top_vendors_by_revenue(t, vendors).collect()]
    assert got == [("Gamma", "C", 0.0), ("Alpha", "A", 0.0), ("Beta", "B", 0.0)]
    big = _typed(spark, [{"vendor_id": "A", "total_amount": 1_500_000.0}, {"vendor_id": "B", "total_amount": 1_234_567.0},
                         {"vendor_id": "Q", "total_amount": 2_000_000.0}])
    got = [tuple(r) for r in analyses.top_vendors_by_revenue(big, vendors).collect()]
    assert got == [(None, "Q", 2.0), ("Alpha", "A", 1.5), ("Beta", "B", 1.235)]


def test_monthly_cash_null_dropoff_group(spark):
    t = _typed(spark, [{"payment_type": "CSH", "dropoff_datetime": None, "total_amount": 7.5},
                       {"payment_type": "CSH", "dropoff_datetime": "2010-03-14T08:21:07Z", "total_amount": 2.25},
                       {"payment_type": "cash", "dropoff_datetime": "2010-03-14T08:21:07Z", "total_amount": 99.0}])
    payment = spark.createDataFrame([("CSH", "Cash")], "payment_type string, payment_lookup string")
    got = [tuple(r) for r in analyses.monthly_cash_trips(t, payment).collect()]
    assert got == [(0, 7.5, None, None, None, None), (1, 2.25, "Mar-2010", "2010-03", "Mar", "03")]


def test_daily_tips_last_day_midnight_rule(spark):
    rows = [{"dropoff_datetime": "2012-12-31T00:00:00Z", "tip_amount": 1.0},
            {"dropoff_datetime": "2012-12-31T00:00:01Z", "tip_amount": 1.0},
            {"dropoff_datetime": "2012-10-01T00:00:00Z", "tip_amount": 1.0},
            {"dropoff_datetime": "2012-09-30T23:59:59Z", "tip_amount": 1.0},
            {"dropoff_datetime": "2012-11-05T10:00:00Z", "tip_amount": 0.0},
            {"dropoff_datetime": "2012-11-05T10:00:00Z", "tip_amount": None}]
    t = _typed(spark, rows)
    got = [tuple(r) for r in analyses.daily_tipped_trips(t).collect()]
    assert got == [("01-Oct-2012", "2012-10-01", 1), ("31-Dec-2012", "2012-12-31", 1)]
    full = [tuple(r) for r in analyses.daily_tipped_trips(t, full_last_day=True).collect()]
    assert full[-1] == ("31-Dec-2012", "2012-12-31", 2)


def test_daily_tips_window_follows_latest_untipped_trip(spark):
    t = _typed(spark, [{"dropoff_datetime": "2013-01-01T05:00:00Z", "tip_amount": 0.0},
                       {"dropoff_datetime": "2012-10-20T05:00:00Z", "tip_amount": 2.0},
                       {"dropoff_datetime": "2012-11-20T05:00:00Z", "tip_amount": 2.0}])
    got = [r["my_idx"] for r in analyses.daily_tipped_trips(t).collect()]
    assert got == ["2012-11-20"]


def test_weekend_duration_uses_dropoff_day(spark):
    t = _typed(spark, [
        {"pickup_datetime": "2021-01-01T23:50:00Z", "dropoff_datetime": "2021-01-02T00:10:00Z"},  # Fri -> Sat
        {"pickup_datetime": "2021-01-03T23:50:00Z", "dropoff_datetime": "2021-01-04T00:10:00Z"},  # Sun -> Mon
        {"pickup_datetime": "2021-01-03T10:00:00Z", "dropoff_datetime": "2021-01-03T09:00:00Z"},  # negative
    ])
    got = sorted(tuple(r) for r in analyses.weekend_trip_duration(t).collect())
    assert got == [(-3600.0, -60.0, "Sunday"), (1200.0, 20.0, "Saturday")]


def test_year_locations_dedupe_and_take_pickups_by_dropoff_year(spark):
    t = _typed(spark, [
        {"pickup_datetime": "2009-12-31T23:50:00Z", "dropoff_datetime": "2010-01-01T00:10:00Z",
         "pickup_latitude": 1.0, "pickup_longitude": 2.0, "dropoff_latitude": 3.0, "dropoff_longitude": 4.0},
        {"dropoff_datetime": "2010-06-01T00:10:00Z", "pickup_latitude": 3.0, "pickup_longitude": 4.0,
         "dropoff_latitude": None, "dropoff_longitude": None},
        {"dropoff_datetime": "2011-01-01T00:00:00Z", "pickup_latitude": 9.0, "pickup_longitude": 9.0},
    ])
    got = sorted((tuple(r) for r in analyses.yearly_trip_locations(t).collect()), key=str)
    assert got == sorted([(1.0, 2.0), (3.0, 4.0), (None, None)], key=str)


def test_validation_reasons_in_rule_order(spark):
    t = _typed(spark, [
        {"vendor_id": "A", "payment_type": "P", "pickup_datetime": None, "dropoff_datetime": "2010-01-01T00:00:00Z"},
        {"vendor_id": "A", "payment_type": "P", "pickup_datetime": "2010-01-01T00:00:00Z", "dropoff_datetime": "junk"},
        {"vendor_id": "A", "payment_type": "P", "pickup_datetime": "2010-01-01T01:00:00Z",
         "dropoff_datetime": "2010-01-01T00:00:00Z"},
        {"vendor_id": "a", "payment_type": "P", "pickup_datetime": "2010-01-01T00:00:00Z",
         "dropoff_datetime": "2010-01-01T00:10:00Z"},
        {"vendor_id": "A", "payment_type": None, "pickup_datetime": "2010-01-01T00:00:00Z",
         "dropoff_datetime": "2010-01-01T00:10:00Z"},
        {"vendor_id": "A", "payment_type": "P", "pickup_datetime": "2010-01-01T00:00:00Z",
         "dropoff_datetime": "2010-01-01T00:10:00Z"},
    ])
    vendors = spark.createDataFrame([("A", "x"), ("A", "x")], "vendor_id string, name string")
    payment = spark.createDataFrame([("P", "Cash")], "payment_type string, payment_lookup string")
    got = sorted((r["reason"] or "") for r in quality.validation_reasons(t, vendors, payment).collect())
    assert got == ["", "dropoff_before_pickup", "no_dropoff_time", "no_pickup_time", "unknown_vendor",
                   "unmapped_payment"]


def test_amount_consistency_statuses(spark):
    t = raw_trips(spark, [
        dict(fare_amount=5.0, surcharge=0.5, tip_amount=1.0, tolls_amount=0.0, total_amount=6.5),
        dict(fare_amount=5.0, surcharge=0.5, tip_amount=1.0, tolls_amount=0.0, total_amount=7.0),
        dict(fare_amount=5.0, surcharge=0.5, tip_amount=1.0, tolls_amount=0.0, total_amount=6.4),
        dict(fare_amount=None, surcharge=0.5, tip_amount=1.0, tolls_amount=0.0, total_amount=6.4)])
    got = sorted(tuple(r) for r in quality.amount_consistency_check(t).collect())
    assert got == [("consistent", 1, 0.0), ("incomplete", 1, None), ("mismatch", 2, pytest.approx(0.6))]


def test_sql_over_views_matches_jobs(spark, data_root):
    from taxilens import jobs
    from taxilens.plans.views import register_views
    folder = f"{data_root}/sf0.001"
    assert register_views(spark, folder) == ["trip", "vendor", "payment", "topic_records"]
    mean = spark.sql("SELECT round(avg(trip_distance), 3) AS m FROM trip WHERE passenger_count <= 2").first()[0]
    assert mean == jobs.mean_trip_distance(spark, folder).first()[0]
    cash = spark.sql("""
        SELECT date_format(t.dropoff_datetime, 'yyyy-MM') AS my_idx, count(t.dropoff_datetime) AS n
        FROM trip t JOIN payment p ON t.payment_type = p.payment_type
        WHERE p.payment_lookup = 'Cash' GROUP BY 1""").collect()
    want = {r["my_idx"]: r["qty_trip"] for r in jobs.monthly_cash_trips(spark, folder).collect()}
    assert {r["my_idx"]: r["n"] for r in cash} == want
