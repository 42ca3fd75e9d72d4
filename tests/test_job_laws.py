"""Jobs without a fixed answer, checked against exact brute force and their laws."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pytest

from taxilens import jobs
from tests.conftest import duck_over, normalise


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_points_within_five_percent(spark, folder):
    row = jobs.approx_distinct_points(spark, folder).first()
    con = duck_over(folder)
    exact = con.sql("""SELECT
        (SELECT count(*) FROM (SELECT DISTINCT pickup_latitude, pickup_longitude FROM taxi_trips
          WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL)),
        (SELECT count(*) FROM (SELECT DISTINCT dropoff_latitude, dropoff_longitude FROM taxi_trips
          WHERE dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL))""").fetchall()[0]
    assert abs(row["pickup_points"] - exact[0]) <= 0.05 * exact[0]
    assert abs(row["dropoff_points"] - exact[1]) <= 0.05 * exact[1]


def _rank_ok(values: np.ndarray, v: float, p: float, tol: float) -> bool:
    lo = int(np.searchsorted(values, v, side="left")) + 1
    hi = int(np.searchsorted(values, v, side="right"))
    n = len(values)
    return v in set(values.tolist()) and min(abs(r - p * n) for r in (lo, hi, min(max(p * n, lo), hi))) <= tol * n


def test_approx_trip_metric_quantiles_rank_error(spark, folder):
    con = duck_over(folder)
    for r in jobs.approx_trip_metric_quantiles(spark, folder).collect():
        vals = np.sort(np.array([x[0] for x in con.sql(
            f"SELECT {r['column_name']} FROM taxi_trips WHERE {r['column_name']} IS NOT NULL "
            f"AND NOT isnan({r['column_name']})").fetchall()]))
        assert _rank_ok(vals, r["value"], r["prob"], 0.001)


def test_approx_location_quartiles_rank_error(spark, folder):
    pts = jobs.yearly_trip_locations(spark, folder).toPandas()
    for r in jobs.approx_location_quartiles(spark, folder).collect():
        vals = np.sort(pts[r["column_name"]].dropna().to_numpy())
        assert _rank_ok(vals, r["value"], r["prob"], 0.01)


def test_heavy_hitters_thresholds(spark, folder):
    con = duck_over(folder)
    exact = dict(((a, b), c) for a, b, c in con.sql(
        """SELECT pickup_latitude, pickup_longitude, count(*) FROM taxi_trips
           WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL GROUP BY 1, 2""").fetchall())
    n = sum(exact.values())
    got = {(r[0], r[1]): r[2] for r in jobs.approx_top_pickup_points(spark, folder).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())


def test_histogram_job_matches_numpy(spark, folder):
    qty = np.array([r["qty_trip"] for r in jobs.monthly_cash_trips(spark, folder).collect()], dtype=float)
    rows = jobs.cash_month_histogram(spark, folder).orderBy("bin").collect()
    n = len(qty)
    iqr = np.quantile(qty, 0.75) - np.quantile(qty, 0.25)
    bins = math.floor(math.sqrt(n)) if iqr == 0 else min(50, math.ceil((qty.max() - qty.min()) / (2 * iqr * n ** (-1 / 3))))
    counts, edges = np.histogram(qty, bins=max(1, bins))
    assert [r["n"] for r in rows] == list(counts)
    assert [r["lo"] for r in rows] == pytest.approx(list(edges[:-1]))
    assert sum(r["density"] * (r["hi"] - r["lo"]) for r in rows) == pytest.approx(1.0)


def test_distance_density_integrates_to_one(spark, folder):
    rows = jobs.trip_distance_density(spark, folder).orderBy("i").collect()
    xs = [r["x"] for r in rows]
    assert len(rows) == 100
    assert np.trapezoid([r["density"] for r in rows], xs) == pytest.approx(1.0, abs=0.01)


def test_tip_classifier_law(spark, folder):
    row = jobs.tip_given_classifier(spark, folder).first()
    assert row["auc"] >= 0.80
    assert 0 < row["positives"] < row["test_rows"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_hotspot_clusters_are_settled(spark, data_root, name):
    folder = f"{data_root}/{name}"
    out = jobs.pickup_hotspot_clusters(spark, folder).collect()
    con = duck_over(folder)
    pts = np.array(con.sql("""SELECT pickup_latitude, pickup_longitude FROM taxi_trips
        WHERE pickup_latitude >= 40.5 AND pickup_latitude < 41.0
          AND pickup_longitude >= -74.3 AND pickup_longitude < -73.7""").fetchall())
    cs = np.array([(r["center_lat"], r["center_lon"]) for r in out])
    assert [r["cluster"] for r in out] == list(range(1, 9))
    d = ((pts[:, None, :] - cs[None]) ** 2).sum(-1)
    assign = d.argmin(1)
    assert sum(r["points"] for r in out) == len(pts)
    for i, r in enumerate(out):
        members = pts[assign == i]
        assert len(members) == r["points"] > 0
        assert np.abs(members.mean(0) - cs[i]).max() <= 1e-6


def test_grid_and_histogram_counts_add_up(spark, folder):
    cleaned = jobs.location_outlier_filter(spark, folder).count()
    assert sum(r["n"] for r in jobs.location_density_grid(spark, folder).collect()) == cleaned
    audit = jobs.location_cleaning_audit(spark, folder).first()
    assert audit["rows_after"] == cleaned <= audit["rows_before"]
    kept = jobs.trip_outlier_filter(spark, folder).count()
    assert sum(r["n"] for r in jobs.trip_distance_histogram(spark, folder).collect()) == kept
    assert jobs.trip_outlier_audit(spark, folder).first()["rows_after"] == kept


def test_jobs_answer_the_same_from_a_loaded_trip_table(spark, data_root, scratch):
    from taxilens.plans.trips import type_trips, write_trip_table
    from taxilens.sources import tables
    folder = os.path.join(data_root, "sf0.001")
    write_trip_table(type_trips(tables.read_raw_trips(spark, folder)), f"{scratch}/trips", by_year=True)
    loaded = jobs.LoadedFolder(folder, f"{scratch}/trips")
    for job in (jobs.monthly_cash_trips, jobs.yearly_trip_locations, jobs.top_vendors_by_revenue):
        assert normalise(job(spark, loaded).collect()) == normalise(job(spark, folder).collect())
    plan = jobs.yearly_trip_locations(spark, loaded)._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*dropoff_year", plan)


def test_null_mean_survives_the_export(spark, scratch):
    from taxilens.schemas import RAW_TRIP_SCHEMA
    spark.createDataFrame([], RAW_TRIP_SCHEMA).write.parquet(f"{scratch}/taxi_trips.parquet")
    assert [tuple(r) for r in jobs.mean_trip_distance(spark, scratch).collect()] == [(None,)]
