"""Readers for the tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.schemas import (LINES_SCHEMA, RAW_TRIP_SCHEMA, TOPIC_RECORD_SCHEMA,
                              VENDOR_COLUMNS)
from taxilens.session import table_path

TRIPS = "taxi_trips"
VENDORS = "vendor_lookup"
PAYMENT_LINES = "payment_lookup_lines"
TOPIC_RECORDS = "topic_records"
FEED_LINES = "trip_feed_lines"
DELIVERY_LOG = "topic_delivery_log"


def table_pattern(folder: str, name: str) -> str:
    """A table's path as a pattern for stream readers, which take a single file only by a pattern.

    It stands for the table as one Parquet file and as a folder of part files.
    """
    return table_path(folder, f"{{{name}}}")


def read_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trip records as the feed holds them, timestamps still text.

    The declared schema matches columns by name; no inference pass runs.
    """
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(table_path(folder, TRIPS))


def read_vendor_table(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor lookup as parsed from its CSV with a header: nine text columns."""
    df = spark.read.parquet(table_path(folder, VENDORS))
    return df.select(*[df[c].cast("string").alias(c) for c in VENDOR_COLUMNS])


def read_payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The payment lookup file as numbered text lines (line_no from 1, line_text)."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(folder, PAYMENT_LINES))


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the yearly feeds as they arrived (arrival_no, feed, line_text)."""
    return spark.read.schema("arrival_no bigint, feed string, line_text string").parquet(table_path(folder, FEED_LINES))


def read_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records with the record schema of Spark's Kafka source."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(table_path(folder, TOPIC_RECORDS))
