"""Feed lines that are good, bad or odd. All lines are made up for these tests."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from taxilens.functions.json_values import numbers_as_written
from taxilens.plans import feeds
from taxilens.plans.trips import write_trip_table
from taxilens.schemas import TRIP_SCHEMA

GOOD = ['{}', ' {"vendor_id":"A","passenger_count":2} \r', '{"trip_distance":3}', '{"trip_distance":1e2,"total_amount":-1.25}', '{"unknown":[1]}',
        '{"vendor_id":null,"passenger_count":null}', '{"vendor_id":"x","vendor_id":"y"}', '{"Vendor_ID":5}', '{"vendor_id":"\\u00e9 {\\"a\\":1} "}',
        '{"dropoff_datetime":"2010-02-03T04:05:06Z","total_amount":2.5}', '{"dropoff_datetime":"junk"}']
NOT_OBJECTS = ["", "  ", "null", "42", "[]", "[{}]", "{} {}", "{}x", "{}]", "{}}", "{},", '{},{"a":1', '{"a":1,}', "{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":"\t"}', '{"a":1', "# end",
               '{},0]', '{}//x', '﻿{}']
WRONG = ['{"vendor_id":5}', '{"vendor_id":true}', '{"passenger_count":"2"}', '{"passenger_count":2.0}', '{"passenger_count":2e0}', '{"trip_distance":"3"}',
         '{"rate_code":[1]}', '{"total_amount":false}', '{"pickup_datetime":{"a":1}}', '{"passenger_count":99999999999999999999}']


def feed_lines(spark, texts, feed="f"):
    return spark.createDataFrame([(feed, n, t) for n, t in enumerate(texts)], "feed string, arrival_no bigint, line_text string")


@pytest.mark.parametrize("texts, reason", [(GOOD, None), (NOT_OBJECTS, feeds.NOT_OBJECT), (WRONG, feeds.WRONG_TYPE)])
def test_reason_of_each_line(spark, texts, reason):
    got = {r["line_text"]: r["reason"] for r in feeds.read_feed_lines(feed_lines(spark, texts)).collect()}
    assert got == dict.fromkeys(texts, reason)


def test_values_of_good_lines(spark):
    rows = {r["line_text"]: r for r in feeds.read_feed_lines(feed_lines(spark, GOOD)).collect()}
    assert rows[GOOD[1]]["vendor_id"] == "A" and rows[GOOD[1]]["passenger_count"] == 2
    assert rows[GOOD[2]]["trip_distance"] == 3.0
    assert (rows[GOOD[3]]["trip_distance"], rows[GOOD[3]]["total_amount"]) == (100.0, -1.25)
    assert rows[GOOD[6]]["vendor_id"] == "y"
    assert rows[GOOD[7]]["vendor_id"] is None
    assert rows[GOOD[8]]["vendor_id"] == 'é {"a":1} '


def test_load_writes_both_tables_and_reports(spark, scratch):
    lines = feed_lines(spark, GOOD).unionByName(feed_lines(spark, WRONG + NOT_OBJECTS)).unionByName(feed_lines(spark, NOT_OBJECTS, "bad only"))
    feeds.load_feed_lines(lines, f"{scratch}/trips", f"{scratch}/rejected")
    trips, rejected = spark.read.parquet(f"{scratch}/trips"), spark.read.parquet(f"{scratch}/rejected")
    assert trips.count() == len(GOOD) and rejected.count() == len(WRONG) + 2 * len(NOT_OBJECTS)
    report = {r["feed"]: r for r in feeds.feed_load_report(trips, rejected).collect()}
    own = report["f"]
    assert (own["lines"], own["loaded"], own["rejected"], own["no_dropoff"]) == (len(GOOD + WRONG + NOT_OBJECTS), len(GOOD), len(WRONG + NOT_OBJECTS), len(GOOD) - 1)
    assert own["first_dropoff"] == own["last_dropoff"] and own["revenue"] == 1.25
    assert (report["bad only"]["loaded"], report["bad only"]["revenue"]) == (0, None)


def trip_rows(spark, ends):
    rows = spark.createDataFrame([(e, float(n)) for n, e in enumerate(ends)], "t string, total_amount double")
    typed = rows.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA if f.name not in ("dropoff_datetime", "total_amount")],
                        F.try_to_timestamp("t").alias("dropoff_datetime"), "total_amount")
    return typed.select(TRIP_SCHEMA.names)


def files_by_year(table):
    return {d: sorted((f, os.stat(f"{table}/{d}/{f}").st_mtime_ns) for f in os.listdir(f"{table}/{d}")) for d in os.listdir(table) if "=" in d}


def test_reload_replaces_one_year_only(spark, scratch):
    table = f"{scratch}/trips"
    write_trip_table(trip_rows(spark, ["2009-05-01", "2010-01-01", "2010-07-07", None, "2011-01-01"]), table, by_year=True)
    before = files_by_year(table)
    corrected = trip_rows(spark, ["2010-03-03", "2010-03-03", "2010-12-31 23:59:59", "2009-01-01", None])
    first = feeds.reload_year(spark, table, corrected, 2010).collect()
    after = files_by_year(table)
    assert {r["year"]: tuple(r)[1:] for r in first} == {2009: (1, 0, 0, 1, 0.0), 2010: (2, 2, 3, 3, 3.0), None: (1, 0, 0, 1, 3.0), 2011: (1, 0, 0, 1, 4.0)}
    assert {y: f for y, f in before.items() if "2010" not in y} == {y: f for y, f in after.items() if "2010" not in y}
    again = {r["year"]: tuple(r)[1:] for r in feeds.reload_year(spark, table, corrected, 2010).collect()}
    assert again[2010] == (3, 3, 3, 3, 3.0)
    emptied = {r["year"]: tuple(r)[1:] for r in feeds.reload_year(spark, table, corrected.where("false"), 2010).collect()}
    assert emptied[2010] == (3, 3, 0, 0, None) and emptied[2009] == (1, 0, 0, 1, 0.0)
    new = {r["year"]: tuple(r)[1:] for r in feeds.reload_year(spark, table, trip_rows(spark, ["2015-01-01"]), 2015).collect()}
    assert new[2015] == (0, 0, 1, 1, 0.0)


def test_feeds_without_schema_unite_without_loss(spark, scratch):
    a = ['{"n":1,"x":1,"t":"1.50","only_a":[1, 2],"Case":1}', '{"n":2,"x":null,"never":null}', "broken"]
    b = ['{"n":3,"x":2.5,"t":1.50,"case":"c"}', '{"t":{"k":"v"},"n":-0}', '{"t":1E5,"big":99999999999999999999}', '{"t":"\\"7\\\\","x":1e3}']
    report = feeds.merge_feeds(feed_lines(spark, a, "a").unionByName(feed_lines(spark, b, "b")), f"{scratch}/united").collect()
    want = {"n": ("bigint", 2, 2), "x": ("double", 1, 2), "t": ("string", 1, 4), "only_a": ("string", 1, 0), "Case": ("bigint", 1, 0), "case": ("string", 0, 1),
            "never": ("string", 0, 0), "big": ("double", 0, 1)}
    got = defaultdict(dict)
    for r in report:
        got[r["field"]][r["feed"]] = (r["type"], r["filled"])
    assert {k: (v["a"][0], v["a"][1], v["b"][1]) for k, v in got.items()} == want and len(report) == 2 * len(want)
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        rows = {(r["_line"]["feed"], r["_line"]["arrival_no"]): r.asDict() for r in spark.read.parquet(f"{scratch}/united").collect()}
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
    assert len(rows) == 6
    assert [rows["b", k]["t"] for k in range(4)] == ["1.50", '{"k":"v"}', "1E5", '"7\\']
    assert (rows["a", 0]["t"], json.loads(rows["a", 0]["only_a"]), rows["a", 0]["Case"], rows["b", 0]["case"]) == ("1.50", [1, 2], 1, "c")
    assert [rows[k]["x"] for k in (("a", 0), ("a", 1), ("b", 0), ("b", 3))] == [1.0, None, 2.5, 1000.0]


def test_numbers_as_written(spark):
    text = '{"a": 1.500, "b\\"2": -0, "c": "3 \\" 4", "d": true, "e": 1E+2, "1": null}'
    got = spark.createDataFrame([(text,)], "t string").select(numbers_as_written("t").alias("m")).first()["m"]
    assert got == {"a": "1.500", 'b"2': "-0", "c": '3 " 4', "d": "true", "e": "1E+2", "1": None}
