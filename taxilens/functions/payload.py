"""Decoding of topic payloads: UTF-8 decimal text of an integer in 1..999."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_MIN = 1
PAYLOAD_MAX = 999


def payload_reason(value: Column | str) -> Column:
    """Why a record value is not a valid payload, or null when it is.

    The first reason that applies wins: 'null_value', 'not_utf8',
    'not_integer' (empty, or anything but ASCII digits), 'out_of_range'
    (the number is outside 1..999) and 'not_canonical' (a leading zero).
    """
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    digits = F.regexp_replace(text, "^0+", "")
    return (F.when(v.isNull(), F.lit("null_value"))
            .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
            .when(~text.rlike(r"^[0-9]+\z"), F.lit("not_integer"))
            .when((F.length(digits) == 0) | (F.length(digits) > 3), F.lit("out_of_range"))
            .when(text.startswith("0"), F.lit("not_canonical")))


def payload_value(value: Column | str) -> Column:
    """The integer a valid record carries, null for every invalid record."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(payload_reason(v).isNull(), v.cast("string").cast("int"))


def encode_payload(number: Column | str) -> Column:
    """UTF-8 bytes of an integer's decimal text, no sign or padding (42 -> 0x34 0x32)."""
    n = F.col(number) if isinstance(number, str) else number
    return F.encode(n.cast("bigint").cast("string"), "UTF-8")
