"""Timestamp parsing, payload decoding and CSV readers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taxilens.functions.payload import encode_payload, payload_reason, payload_value
from taxilens.functions.timestamps import duration_seconds, parse_instant
from taxilens.plans.trips import payment_lookup
from taxilens.sources.csv_text import read_csv_after_preamble, read_csv_with_header
from taxilens.sources.json_lines import read_trip_feeds
from taxilens.sources.sinks import write_csv
from tests.rows import payment_lines


def test_parse_instant_accepts_iso_forms_only(spark):
    cases = {
        "2010-03-14T08:21:07.123456+00:00": dt.datetime(2010, 3, 14, 8, 21, 7, 123456),
        "2010-03-14T08:21:07.123Z": dt.datetime(2010, 3, 14, 8, 21, 7, 123000),
        "2010-03-14T08:21:07Z": dt.datetime(2010, 3, 14, 8, 21, 7),
        "2020-01-01T23:02:03-05:00": dt.datetime(2020, 1, 2, 4, 2, 3),
        "2010-03-14 08:21:07": dt.datetime(2010, 3, 14, 8, 21, 7),
        "2010-03-14T08:21:07": dt.datetime(2010, 3, 14, 8, 21, 7),
        "1970-01-01T00:00:00+00:00": dt.datetime(1970, 1, 1),
        "": None, "NULL": None, "n/a": None, "junk": None, "0000-00-00T00:00:00": None,
        "2010-02-30T01:00:00": None, "2010-03-14": None, "2010-03-14T08:21": None,
        "2010-03-14T08:21:07\n": None, " 2010-03-14T08:21:07": None, "2010-03-14T08:21:07.1234567": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_instant("s").alias("t")).collect()}
    assert got == cases


def test_parse_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2010-03-14 08:21:07",)], "s string")
        micros = df.select(F.unix_micros(parse_instant("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2010, 3, 14, 8, 21, 7, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_duration_truncates_each_end(spark):
    df = spark.createDataFrame([("2020-01-01T00:00:00.9Z", "2020-01-01T00:00:01.1Z"),
                                ("2020-01-01T00:00:05Z", "2020-01-01T00:00:01Z"),
                                (None, "2020-01-01T00:00:01Z")], "a string, b string")
    got = [r[0] for r in df.select(duration_seconds(parse_instant("a"), parse_instant("b"))).collect()]
    assert got == [1, -4, None]


def test_payload_reasons(spark):
    # Made-up payloads for the test, including deliberately invalid bytes.
    cases = [
        (b"42", 42, None), (b"999", 999, None), (b"1", 1, None),
        (None, None, "null_value"), (b"\xff\xfe", None, "not_utf8"), (b"", None, "not_integer"),
        (b" 42", None, "not_integer"), (b"42\n", None, "not_integer"), (b"-5", None, "not_integer"),
        (b"4.0", None, "not_integer"), ("٤٢".encode(), None, "not_integer"),
        (b"0", None, "out_of_range"), (b"000", None, "out_of_range"), (b"1000", None, "out_of_range"),
        (b"9" * 1200, None, "out_of_range"), (b"007", None, "not_canonical"),
    ]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v, _, _ in cases], "v binary")
    got = df.select(payload_value("v"), payload_reason("v")).collect()
    assert [(r[0], r[1]) for r in got] == [(p, reason) for _, p, reason in cases]


def test_encode_payload(spark):
    df = spark.createDataFrame([(42,), (7,), (999,)], "n int")
    assert [bytes(r[0]) for r in df.select(encode_payload("n")).collect()] == [b"42", b"7", b"999"]


def test_payment_lookup_from_lines(spark):
    # Made-up lookup lines: a junk first line, a header, quoted fields and a repeat of line 1.
    lines = ["lookup,codes", "payment_type,payment_lookup", "CASH,Cash", '"Cre","Credit"',
             'VOID,"Voided, reissued"', "CRD,Credit", "CRD,Credit", "lookup,codes", ' CASH ,Cash']
    got = [tuple(r) for r in payment_lookup(payment_lines(spark, lines)).collect()]
    assert sorted(got) == sorted([("CASH", "Cash"), ("Cre", "Credit"), ("VOID", "Voided, reissued"),
                                  ("CRD", "Credit"), ("CRD", "Credit"), ("lookup", "codes"),
                                  (" CASH ", "Cash")])


def test_csv_after_preamble_over_files_and_splits(spark, scratch):
    folder = f"{scratch}/pay"
    import os
    os.makedirs(folder)
    # Made-up lookup files: each starts with a junk line and a header.
    body = [f"C{i},Class {i % 3}" for i in range(4000)]
    for name in ("a.csv", "b.csv"):
        with open(f"{folder}/{name}", "w") as fh:
            fh.write("\n".join(["junk,line", "payment_type,payment_lookup", *body, "junk,line"]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        df = read_csv_after_preamble(spark, folder, skip=1)
        rows = [tuple(r) for r in df.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert df.columns == ["payment_type", "payment_lookup"]
    assert len(rows) == 2 * (len(body) + 1)
    assert rows.count(("junk", "line")) == 2


def test_csv_with_header_keeps_text(spark, scratch):
    # Made-up vendor rows for the test.
    path = f"{scratch}/vendors"
    src = spark.createDataFrame([("V1", 'Polaris "Classic"', "Unit 4, Annex 1", "07105"), ("V2", None, "", "00010"),
                                ("V3", "  Nørre Métrica ApS  ", " x ", "8000")],
                                "vendor_id string, name string, address string, zip string")
    write_csv(src, path, header=True)
    back = read_csv_with_header(spark, path)
    assert back.dtypes == [(c, "string") for c in src.columns]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)


def test_csv_sink_refuses_existing_path(spark, scratch):
    df = spark.createDataFrame([(1.5,)], "x double")
    write_csv(df, f"{scratch}/out")
    import pytest
    with pytest.raises(Exception):
        write_csv(df, f"{scratch}/out")
    assert spark.read.csv(f"{scratch}/out").first()[0] == "1.5"


def test_json_feeds_union_by_name(spark, scratch):
    import json
    import os
    os.makedirs(f"{scratch}/feeds")
    with open(f"{scratch}/feeds/2009.json", "w") as fh:
        fh.write(json.dumps({"vendor_id": "A", "total_amount": 5.5, "trip_distance": 1.0}) + "\n")
    with open(f"{scratch}/feeds/2010.json", "w") as fh:
        fh.write(json.dumps({"trip_distance": 2.0, "vendor_id": "B", "extra": 1}) + "\n")
    df = read_trip_feeds(spark, [f"{scratch}/feeds/2009.json", f"{scratch}/feeds/2010.json"])
    got = sorted((r["vendor_id"], r["trip_distance"], r["total_amount"]) for r in df.collect())
    assert got == [("A", 1.0, 5.5), ("B", 2.0, None)]
