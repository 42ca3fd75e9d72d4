"""Trip feeds in JSON Lines: one trip object per line, one file per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.schemas import RAW_TRIP_SCHEMA


def read_trip_feeds(spark: SparkSession, paths: str | list[str], fmt: str = "json") -> DataFrame:
    """Read every yearly feed in one scan with the declared raw trip schema.

    A declared schema matches fields by name, so feeds whose fields come in
    another order, or that lack a field, line up (missing values are null).
    That is the union by column name of the feeds, without a per-file
    inference pass and without a plan per file.
    """
    reader = spark.read.schema(RAW_TRIP_SCHEMA)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(paths if isinstance(paths, list) else [paths])
