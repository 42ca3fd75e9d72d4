"""The typed trip table and the lookups it joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.timestamps import parse_instant
from taxilens.plans.oracle_sql import PAYMENT_CTE, TRIPS_CTE
from taxilens.schemas import TRIP_COLUMNS, TRIP_TEXT_COLUMNS
from taxilens.sources.csv_text import parse_lines_after_preamble
from taxilens.sources.sinks import write_table


def type_trips(raw: DataFrame) -> DataFrame:
    """Raw trip records to the typed trip table.

    Both timestamps are parsed to UTC instants (junk to null, no row fails);
    every other column keeps its name and value. Rows are neither validated
    nor deduplicated.
    """
    return raw.select(*typed_columns())


def typed_columns() -> list[Column]:
    """The columns of the typed trip table, made from those of a raw one."""
    return [parse_instant(F.col(c)).alias(c) if c in TRIP_TEXT_COLUMNS else F.col(c) for c in TRIP_COLUMNS]


YEAR_PARTITION = "dropoff_year"


def write_trip_table(trips: DataFrame, path: str, mode: str = "error", by_year: bool = False) -> None:
    """Persist the typed trip table as Parquet for every later job to read.

    With ``by_year`` the table is partitioned by UTC drop-off year (null
    drop-offs in their own partition), so analyses of one year or of the
    trailing months read only the folders they need.
    """
    if by_year:
        trips = trips.withColumn(YEAR_PARTITION, F.year("dropoff_datetime"))
        write_table(trips, path, mode, partition_by=[YEAR_PARTITION])
    else:
        write_table(trips, path, mode)


def drop_off_years(trips: DataFrame, first: int, last: int) -> DataFrame:
    """Keep drop-off years first..last through the year partitions, when the table has them.

    The predicate is on the partition column, so Spark skips other years'
    folders entirely; on an unpartitioned table this returns the input.
    """
    if YEAR_PARTITION in trips.columns:
        return trips.where(F.col(YEAR_PARTITION).between(first, last))
    return trips


def payment_lookup(lines: DataFrame) -> DataFrame:
    """The payment lookup from its numbered lines: line 1 junk, line 2 header.

    Later lines are CSV rows (quotes removed, quoted commas kept); repeated
    mappings stay, text is not trimmed or recased.
    """
    return parse_lines_after_preamble(lines, skip=1)


def vendor_names(vendors: DataFrame) -> DataFrame:
    """The (vendor_id, name) pairs of the vendor lookup, repeats kept."""
    return vendors.select("vendor_id", "name")


# --- DuckDB statements of the loaded tables (used by the tests) ---

LOAD_TRIPS_SQL = f"WITH {TRIPS_CTE} SELECT * FROM trips"

LOAD_VENDOR_LOOKUP_SQL = """SELECT vendor_id, name, address, city, state, zip, country, contact, "current"
FROM vendor_lookup"""

LOAD_PAYMENT_LOOKUP_SQL = f"WITH {PAYMENT_CTE} SELECT * FROM payment"
