"""Jobs on periods, places and the fleet against brute force. Trips written out here are made up."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import floor, isnan

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilens import jobs
from taxilens.functions.geo import great_circle_miles
from taxilens.plans import fleet
from taxilens.plans.trips import type_trips
from tests.conftest import duck_over
from tests.rows import raw_trips


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_great_circle_of_known_cities(spark):
    rows = [("New York - London", 40.7128, -74.0060, 51.5074, -0.1278, 3461), ("poles", 90.0, 0.0, -90.0, 50.0, 12437), ("same", 40.7, -74.0, 40.7, -74.0, 0)]
    frame = spark.createDataFrame(rows, "name string, a double, b double, c double, d double, miles int")
    for r in frame.select("*", great_circle_miles("a", "b", "c", "d").alias("there"), great_circle_miles("c", "d", "a", "b").alias("back")).collect():
        assert r["there"] == r["back"] == pytest.approx(r["miles"], abs=1.5), r["name"]


def test_taxis_under_way_of_hand_made_trips(spark):
    times = [("2010-01-01T23:58:00Z", "2010-01-02T00:01:00Z"), ("2010-01-01T23:58:00.000001Z", "2010-01-01T23:59:00Z"), ("2010-01-01T23:58:10Z", "2010-01-02T00:00:00.000001Z"),
             ("2010-01-05T00:00:00Z", "2010-01-06T00:00:01Z"), ("2010-01-05T00:00:00Z", "2010-01-04T00:00:00Z"), (None, "2010-01-04T00:00:00Z"),
             ("1969-12-31T23:58:30Z", "1969-12-31T23:59:30Z")]
    trips = type_trips(raw_trips(spark, [{"pickup_datetime": a, "dropoff_datetime": b} for a, b in times]))
    got = {r["minute"]: r["under_way"] for r in fleet.taxis_under_way(trips).select(F.date_format("minute", "yyyy-MM-dd HH:mm:ss").alias("minute"), "under_way").collect()}
    assert got == {"2010-01-01 23:58:00": 1, "2010-01-01 23:59:00": 2, "2010-01-02 00:00:00": 2, "1969-12-31 23:59:00": 1}


def test_quantiles_from_daily_summaries_keep_their_rank(spark, folder):
    values = defaultdict(list)
    for day, distance, amount in jobs._trips(spark, folder).where("dropoff_datetime is not null").select(
            F.date_format("dropoff_datetime", "yyyy-MM"), "trip_distance", "total_amount").collect():
        for period in (day, day[:4]):
            for name, value in (("trip_distance", distance), ("total_amount", amount)):
                values[period, name] += [] if value is None or isnan(value) else [value]
    rows = jobs.trip_quantile_store(spark, folder).collect()
    assert {(r["period"], r["column_name"]) for r in rows} == set(values) and len(rows) == 5 * len(values)
    for r in rows:
        own = np.sort(values[r["period"], r["column_name"]])
        assert r["n"] == len(own)
        if len(own):
            low, high = np.searchsorted(own, r["value"]) + 1, np.searchsorted(own, r["value"], side="right")
            assert high >= low, "a value that occurs"
            assert low - 0.02 * len(own) - 1 <= r["prob"] * len(own) <= high + 0.02 * len(own) + 1


def test_places_shared_by_years_within_error(spark, folder):
    places = defaultdict(set)
    for r in jobs._trips(spark, folder).where("dropoff_datetime is not null").withColumn("year", F.year("dropoff_datetime")).collect():
        for kind in ("pickup", "dropoff"):
            at = r[f"{kind}_latitude"], r[f"{kind}_longitude"]
            if None not in at and not any(map(isnan, at)):
                places[r["year"]].add(tuple(round(x, 3) for x in at))
    got = {(r["year_a"], r["year_b"]): (r["shared"], r["either"]) for r in jobs.places_shared_by_years(spark, folder).collect()}
    assert set(got) == {(a, b) for a in places for b in places if a < b}
    for (a, b), (shared, either) in got.items():
        allowed = 0.03 * len(places[a] | places[b]) + 1
        assert abs(shared - len(places[a] & places[b])) <= allowed and abs(either - len(places[a] | places[b])) <= allowed


def quadtree(cells: Counter, depth: int, most: int, deepest: int) -> dict:
    """Split cells from the top, one after another."""
    out, around = {}, defaultdict(Counter)
    for (lat, lon), n in cells.items():
        around[lat >> deepest - depth, lon >> deepest - depth][lat, lon] += n
    for (lat, lon), own in around.items():
        if own.total() > most and depth < deepest:
            out |= quadtree(own, depth + 1, most, deepest)
        else:
            out[depth, lat, lon] = own.total()
    return out


def test_adaptive_map_equals_a_tree_built_from_the_top(spark, folder):
    rows = duck_over(folder).sql("""SELECT pickup_latitude, pickup_longitude FROM taxi_trips
        WHERE pickup_latitude >= 40 AND pickup_latitude < 41 AND pickup_longitude >= -74.5 AND pickup_longitude < -73.5""").fetchall()
    cells = Counter((floor((lat - 40) * 2 ** 20), floor((lon + 74.5) * 2 ** 20)) for lat, lon in rows)
    got = {(r["depth"], r["lat_cell"], r["lon_cell"]): r["points"] for r in jobs.adaptive_pickup_map(spark, folder).collect()}
    assert got == quadtree(cells, 0, 200, 20)


def test_fare_estimates_beat_the_median_fare(spark, data_root):
    row = jobs.fare_estimator(spark, f"{data_root}/sf0.01").first()
    fares = duck_over(f"{data_root}/sf0.01").sql(
        "SELECT count(*) FROM taxi_trips WHERE fare_amount IS NOT NULL AND try_cast(dropoff_datetime AS TIMESTAMPTZ) BETWEEN '2012-01-01' AND '2012-12-31 23:59:59.999999'").fetchall()[0]
    assert row["test_rows"] == fares[0]
    assert row["model_error"] <= 0.7 * row["baseline_error"]


def test_yearly_answers_agree_with_the_single_analyses(spark, folder):
    got = {r["year"]: r for r in jobs.yearly_trip_answers(spark, folder).collect()}
    assert {y: r["trips"] for y, r in got.items()} == {r[0]: r[1] for r in jobs.trips_by_dropoff_year(spark, folder).collect() if r[0] is not None}
    top = {r["year"]: (r["vendor_id"], r["name"]) for r in jobs.top_vendors_by_year(spark, folder).collect() if r["rank"] == 1}
    assert {y: (r["top_vendor_id"], r["top_vendor_name"]) for y, r in got.items()} == top
    cash = Counter()
    for r in jobs.monthly_cash_trips(spark, folder).collect():
        cash[r["my_idx"] and int(r["my_idx"][:4])] += r["qty_trip"]
    assert all(r["cash_trips"] == cash[y] for y, r in got.items())
    assert got[2010]["points"] == jobs.yearly_trip_locations(spark, folder).count()


def test_yearly_answers_of_hand_made_trips(spark):
    from taxilens.plans.yearly import yearly_trip_answers
    rows = [{"vendor_id": "A", "pickup_datetime": "2010-01-02T00:00:00Z", "dropoff_datetime": "2010-01-02T00:10:30Z", "passenger_count": 2, "trip_distance": 1.0,
             "tip_amount": 1.0, "total_amount": 5.0, "payment_type": "CSH"},
            {"vendor_id": "B", "dropoff_datetime": "2010-01-03T00:00:00Z", "passenger_count": 3, "trip_distance": 9.0, "tip_amount": 0.0, "total_amount": 6.0, "payment_type": "x"},
            {"vendor_id": "A", "dropoff_datetime": "1970-01-01T00:00:00Z"}, {"vendor_id": "A"}]
    vendors = spark.createDataFrame([("A", "Alpha")], "vendor_id string, name string")
    payment = spark.createDataFrame([("CSH", "Cash")], "payment_type string, payment_lookup string")
    got = sorted(tuple(r) for r in yearly_trip_answers(type_trips(raw_trips(spark, rows)), vendors, payment).collect())
    assert got == [(1970, 1, None, "A", "Alpha", 0, 0, None, None, 1), (2010, 2, 1.0, "B", None, 1, 1, 10.5, None, 1)]
