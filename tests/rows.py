"""Builders of small raw trip tables for hand-written cases."""

from __future__ import annotations

from taxilens.schemas import RAW_TRIP_SCHEMA, TRIP_COLUMNS


def raw_trips(spark, rows: list[dict]):
    """A raw trip table; each dict gives some columns, the rest are null."""
    data = [tuple(r.get(c) for c in TRIP_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_TRIP_SCHEMA)


def payment_lines(spark, lines: list[str]):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)], "line_no bigint, line_text string")
