"""Jobs for planning shifts and stands, and the report fed one feed at a time. Trips and lines written out here are made up."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from math import sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilens import jobs
from taxilens.functions.timestamps import parse_instant
from taxilens.operators.quantiles import group_medians
from taxilens.plans import feed_report, feeds, stands
from taxilens.plans.trips import type_trips
from taxilens.sources import tables
from tests.rows import raw_trips


def test_medians_of_groups(spark):
    rng = np.random.default_rng(3)
    groups = {"one": [7], "two": [1, 4], "equal": [5] * 9, "negative": [-3, -3, 10, 11], "many": rng.integers(0, 500, 1001).tolist(), "even": rng.integers(0, 500, 400).tolist()}
    rows = [(g, v, n) for g, values in groups.items() for v, n in Counter(values).items()]
    got = {r["g"]: (r["n"], r["median"]) for r in group_medians(spark.createDataFrame(rows, "g string, v long, n long"), ["g"], "v", 10).collect()}
    assert got == {g: (len(v), float(np.median(v))) for g, v in groups.items()}


def test_waits_of_hand_made_trips(spark):
    here, there = {"_latitude": 40.605, "_longitude": -74.005}, {"_latitude": 40.705, "_longitude": -73.905}

    def trip(start, end, a, b):
        return {"pickup_datetime": start, "dropoff_datetime": end, **{f"pickup{k}": v for k, v in a.items()}, **{f"dropoff{k}": v for k, v in b.items()}}

    rows = [trip("2010-01-01T10:00:00Z", "2010-01-01T10:30:00Z", there, here), trip("2010-01-01T10:30:00Z", None, here, there),  # not strictly later
            trip("2010-01-03T09:30:00Z", "2010-01-01T00:00:00Z", here, here), trip("2010-01-03T09:00:00Z", "2010-01-03T09:00:00Z", {}, here)]
    got = {(r["lat_cell"], r["lon_cell"]): tuple(r)[2:] for r in stands.next_pickup_wait(type_trips(raw_trips(spark, rows))).collect()}
    assert got == {(10, 29): (2, 2, (47 * 60 + 30) / 2)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_taxi_shares_solve_the_equations(spark, data_root, name):
    flows = {tuple(r)[:4]: r["trips"] for r in jobs.pickup_dropoff_cell_flows(spark, f"{data_root}/{name}").collect()}
    cells = sorted({k[:2] for k in flows} | {k[2:] for k in flows})
    at, moves = {c: i for i, c in enumerate(cells)}, np.zeros((len(cells), len(cells)))
    for k, n in flows.items():
        moves[at[k[:2]], at[k[2:]]] = n
    out = moves.sum(axis=1, keepdims=True)
    chance = np.where(out > 0, 0.85 * moves / np.maximum(out, 1) + 0.15 / len(cells), 1 / len(cells))
    want = np.linalg.solve(np.vstack([(chance.T - np.eye(len(cells)))[1:], np.ones(len(cells))]), np.eye(len(cells))[-1])
    got = {(r["lat_cell"], r["lon_cell"]): r for r in jobs.taxi_drift(spark, f"{data_root}/{name}").collect()}
    assert sorted(got) == cells
    assert [got[c]["pickups"] for c in cells] == out[:, 0].tolist()
    np.testing.assert_allclose([got[c]["taxi_share"] for c in cells], want, rtol=1e-6)


def test_no_trips_no_taxis(spark):
    none = type_trips(raw_trips(spark, [{}]))
    assert stands.taxi_drift(none).count() == stands.next_pickup_wait(none).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_week_before(spark, data_root, name):
    rows = jobs.hourly_demand_forecast(spark, f"{data_root}/{name}").collect()
    assert len(rows) == 8784
    model, plain = (sqrt(sum((r[c] - r["trips"]) ** 2 for r in rows)) for c in ("forecast", "week_before"))
    assert model <= 0.85 * plain


def test_increments_of_the_feeds(spark, data_root):
    folder = f"{data_root}/odd"
    seen, months, want = set(), defaultdict(lambda: [0, None]), {}
    lines = feeds.read_feed_lines(tables.read_feed_lines(spark, folder)).where("reason is null")
    rows = lines.select("feed", "line_text", F.date_format(parse_instant("dropoff_datetime"), "yyyy-MM"), F.round(F.col("total_amount") * 100).cast("long")).collect()
    for feed, text, month, cents in sorted(rows, key=lambda r: r[0]):
        if month is not None and text not in seen:
            seen.add(text)
            before = want[feed, month][0] if (feed, month) in want else months[month][0]
            months[month][0] += 1
            if cents is not None:
                months[month][1] = (months[month][1] or 0) + cents
            want[feed, month] = (before, months[month][0] - before, *months[month])
    got = {(r["feed"], r["month"]): (r["trips_before"], r["trips_added"], r["trips_after"], None if r["revenue_after"] is None else round(r["revenue_after"] * 100))
           for r in jobs.trip_feed_increments(spark, folder).collect()}
    assert got == want


def files(table):
    return {d: sorted(os.listdir(f"{table}/{d}")) for d in os.listdir(table) if "=" in d}


def test_feed_changes_only_its_months_and_only_once(spark, scratch):
    def line(day, amount):
        return json.dumps({"dropoff_datetime": f"{day}T00:00:00Z", "total_amount": amount})

    a = [line("2010-01-05", 1.5), line("2010-01-05", 1.5), line("2010-02-01", None), "broken", "{}"]
    b = [line("2010-01-05", 1.5), line("2010-02-01", 2.0), line("2010-03-01", 4.0), line("2010-03-01", 4.0) + " "]
    lines = spark.createDataFrame([(f, n, t) for f, texts in (("b", b), ("a", a), ("c", a)) for n, t in enumerate(texts)], "feed string, arrival_no bigint, line_text string")
    want = {("a", "2010-01", 0, 1, 1, 1.5), ("a", "2010-02", 0, 1, 1, None), ("b", "2010-02", 1, 1, 2, 2.0), ("b", "2010-03", 0, 2, 2, 8.0)}
    assert {tuple(r) for r in feed_report.apply_feeds(lines, scratch).collect()} == want
    january = files(f"{scratch}/report")["month=2010-01"]
    feed_report.apply_feed(lines, "b", scratch)
    assert files(f"{scratch}/report")["month=2010-01"] == january
    assert {tuple(r) for r in feed_report.apply_feeds(lines, scratch).collect()} == want
    report = {r["month"]: (r["trips"], r["revenue"] and float(r["revenue"])) for r in spark.read.schema(feed_report.REPORT_SCHEMA).parquet(f"{scratch}/report").collect()}
    assert report == {"2010-01": (1, 1.5), "2010-02": (2, 2.0), "2010-03": (2, 8.0)}
