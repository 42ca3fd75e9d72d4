"""Physical plan checks: pruning, pushdown, broadcast lookups, one scan, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

from taxilens.plans import analyses, quality
from taxilens.plans.trips import payment_lookup, type_trips
from taxilens.session import materialize
from taxilens.sources import tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _inputs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    trips = type_trips(tables.read_raw_trips(spark, folder))
    return trips, tables.read_vendor_table(spark, folder), payment_lookup(tables.read_payment_lines(spark, folder))


def test_scan_reads_only_needed_columns(spark, data_root):
    trips, _, _ = _inputs(spark, data_root)
    plan = plan_of(analyses.mean_trip_distance(trips))
    assert "ReadSchema: struct<passenger_count:bigint,trip_distance:double>" in plan
    assert "LessThanOrEqual(passenger_count,2)" in plan


def test_lookups_are_broadcast_and_aggregation_is_partial(spark, data_root):
    trips, vendors, payment = _inputs(spark, data_root)
    for df in (analyses.top_vendors_by_revenue(trips, vendors), analyses.monthly_cash_trips(trips, payment),
               quality.trips_enriched(trips, vendors, payment)):
        plan = plan_of(df)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan
    plan = plan_of(analyses.top_vendors_by_revenue(trips, vendors))
    assert plan.count("HashAggregate") >= 2  # partial before the exchange, final after it
    assert "TakeOrderedAndProject" in plan


def test_year_points_scan_once(spark, data_root):
    trips, _, _ = _inputs(spark, data_root)
    plan = plan_of(analyses.yearly_trip_locations(trips))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "Generate" in plan


def test_typed_table_prunes_by_time_range(spark, data_root):
    trips, _, _ = _inputs(spark, data_root)
    stored = materialize(trips, "typed")
    plan = plan_of(analyses.yearly_trip_locations(stored))
    assert "GreaterThanOrEqual(dropoff_datetime,2010-01-01" in plan
    assert "LessThan(dropoff_datetime,2011-01-01" in plan


def test_year_partitions_are_pruned(spark, data_root, scratch):
    from taxilens.plans.trips import write_trip_table
    trips, _, _ = _inputs(spark, data_root)
    path = f"{scratch}/by_year"
    write_trip_table(trips, path, by_year=True)
    stored = spark.read.parquet(path)
    plan = plan_of(analyses.yearly_trip_locations(stored))
    assert "PartitionFilters: [isnotnull(dropoff_year" in plan and "(dropoff_year#" in plan
    got = sorted(map(tuple, analyses.yearly_trip_locations(stored).collect()), key=str)
    want = sorted(map(tuple, analyses.yearly_trip_locations(trips).collect()), key=str)
    assert got == want
    tips = [tuple(r) for r in analyses.daily_tipped_trips(stored).collect()]
    assert tips == [tuple(r) for r in analyses.daily_tipped_trips(trips).collect()]
