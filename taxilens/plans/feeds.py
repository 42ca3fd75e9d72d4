"""Trip feeds line by line: loading with a quarantine, correcting a year, and feeds without a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.functions.json_values import has_kind, json_object, keep_last_of_repeated_fields, numbers_as_written, value_kind
from taxilens.functions.money import exact_sum
from taxilens.plans.trips import YEAR_PARTITION, typed_columns, write_trip_table
from taxilens.schemas import RAW_TRIP_FIELDS, TRIP_COLUMNS, TRIP_SCHEMA
from taxilens.session import materialize
from taxilens.sources.sinks import write_table

NOT_OBJECT, WRONG_TYPE = "not_object", "wrong_type"
KINDS = {T.StringType(): ("text",), T.DoubleType(): ("whole", "number"), T.LongType(): ("whole",)}
LOADED_SCHEMA = T.StructType([T.StructField("feed", T.StringType()), *TRIP_SCHEMA.fields])
REJECTED_SCHEMA = "feed string, arrival_no bigint, reason string, line_text string"


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Feed lines with their ``fields``, null unless the line is exactly one JSON object.

    The fields come from a generator, which Spark runs once a line. It would repeat a plain expression wherever a later filter uses the fields.
    """
    return lines.select("feed", "arrival_no", "line_text", F.explode(F.array(json_object("line_text"))).alias("fields"))


def read_feed_lines(lines: DataFrame) -> DataFrame:
    """Raw trips of feed lines (``feed``, ``arrival_no``, ``line_text``), and ``reason`` why a line cannot be loaded.

    A line must be exactly one JSON object ('not_object'), and its fields null or of their own kind
    ('wrong_type'): text for text columns, any number for amounts and coordinates, a
    number without fraction or exponent that fits 64 bits for counts. Fields are matched by exact name; missing ones are
    null and unknown ones ignored.
    """
    keep_last_of_repeated_fields(lines.sparkSession)
    parsed = parsed_lines(lines)
    wrong, columns = F.lit(False), []
    for name, kind in RAW_TRIP_FIELDS:
        value = F.col("fields")[name]
        wrong = wrong | ~has_kind(value, *KINDS[kind])
        columns.append(F.try_variant_get(value, "$", kind.simpleString()).alias(name))
    reason = F.when(F.col("fields").isNull(), NOT_OBJECT).when(wrong, WRONG_TYPE)
    return parsed.select("*", F.explode(F.array(reason)).alias("reason")).select("feed", "arrival_no", "line_text", "reason", *columns)


def load_feed_lines(lines: DataFrame, trip_table: str, rejected_table: str) -> None:
    """Write the trips of all good lines, typed and with their ``feed``, and the bad lines with their reason."""
    checked = read_feed_lines(lines)
    write_trip_table(checked.where("reason is null").select("feed", *typed_columns()), trip_table, by_year=True)
    write_table(checked.where("reason is not null").select("feed", "arrival_no", "reason", "line_text"), rejected_table)


def feed_load_report(trips: DataFrame, rejected: DataFrame) -> DataFrame:
    """What each feed brought: lines, loaded and rejected ones, drop-off range and exact revenue."""
    rows = trips.select("feed", F.lit(1).alias("loaded"), "dropoff_datetime", "total_amount").unionByName(
        rejected.select("feed", F.lit(0).alias("loaded")), allowMissingColumns=True)
    return rows.groupBy("feed").agg(
        F.count("*").alias("lines"), F.sum("loaded").alias("loaded"), F.count_if(F.col("loaded") == 0).alias("rejected"),
        F.count_if((F.col("loaded") == 1) & F.col("dropoff_datetime").isNull()).alias("no_dropoff"),
        F.min("dropoff_datetime").alias("first_dropoff"), F.max("dropoff_datetime").alias("last_dropoff"), exact_sum("total_amount").alias("revenue"))


def replace_year(trips: DataFrame, trip_table: str, year: int) -> None:
    """Put the trips that ended in ``year`` in place of that year's trips in a table that is stored by year.

    Spark replaces only the partitions it has rows for, at the end of the write. Other
    years' files stay as they are. If there are no trips for the year, its partition becomes empty.
    """
    own = trips.select(*TRIP_COLUMNS).where(F.year("dropoff_datetime") == year)
    if own.isEmpty():
        own.write.mode("overwrite").parquet(f"{trip_table}/{YEAR_PARTITION}={year}")
        return
    (own.withColumn(YEAR_PARTITION, F.lit(year)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(YEAR_PARTITION).parquet(trip_table))


def reload_year(spark: SparkSession, trip_table: str, corrected: DataFrame, year: int) -> DataFrame:
    """Replace a year of a written trip table, and report trips before and after for every year."""
    def counted(name: str) -> DataFrame:
        table = spark.read.parquet(trip_table).groupBy(F.col(YEAR_PARTITION).cast("int").alias("year"))
        return table.agg(F.count("*").alias(name), exact_sum("total_amount").alias("revenue_after"))

    before = materialize(counted("trips_before").drop("revenue_after"), "year-counts")
    replace_year(corrected, trip_table, year)
    both = before.unionByName(counted("trips_after"), allowMissingColumns=True).groupBy("year").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("trips_before", "trips_after")], F.max("revenue_after").alias("revenue_after"))

    def changed(name: str) -> Column:
        return F.when(F.col("year") == year, F.col(name)).otherwise(0)

    return both.select("year", "trips_before", changed("trips_before").alias("removed"), changed("trips_after").alias("added"), "trips_after", "revenue_after")


def merge_feeds(lines: DataFrame, table: str) -> DataFrame:
    """Unite feeds of any fields in one table, and report what each feed contributed.

    The first pass finds the fields and what kinds of values they hold. A column is 'bigint' or 'double' if all
    its values are such numbers, else 'string': text stays, and other values become JSON text, numbers as they were written.
    The table has one row for each line that is exactly one JSON object, with its ``feed`` and ``arrival_no``
    in a struct ``_line``. Names that differ only in case are different columns: read the table with ``spark.sql.caseSensitive`` on.
    The number of fields has to fit a table's schema.
    """
    spark = lines.sparkSession
    keep_last_of_repeated_fields(spark)
    parsed = parsed_lines(lines).where("fields is not null")
    values = parsed.select("feed", F.explode(F.map_entries("fields")).alias("field")).select("feed", F.col("field.key").alias("field"), value_kind(F.col("field.value")).alias("kind"))
    counts = materialize(values.groupBy("feed", "field", "kind").count(), "field-kinds")
    kinds = F.array_remove(F.collect_set("kind"), "null")
    only_whole, only_numbers = F.size(F.array_except(kinds, F.array(F.lit("whole")))) == 0, F.size(F.array_except(kinds, F.array(F.lit("whole"), F.lit("number")))) == 0
    types = counts.groupBy("field").agg(F.when(F.size(kinds) == 0, "string").when(only_whole, "bigint").when(only_numbers, "double").otherwise("string").alias("type"),
                                        F.arrays_overlap(kinds, F.array(F.lit("whole"), F.lit("number"))).alias("numbers"))
    types = materialize(types, "field-types")

    columns = []
    for field, kind, numbers in types.select("field", "type", "numbers").orderBy("field").collect():
        value = F.col("fields")[field]
        column = F.try_variant_get(value, "$", kind)
        if kind == "string" and numbers:
            column = F.when(value_kind(value).isin("whole", "number"), F.col("written")[field]).otherwise(column)
        columns.append(column.alias(field))
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        write_table(parsed.withColumn("written", numbers_as_written("line_text")).select(F.struct("feed", "arrival_no").alias("_line"), *columns), table)
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)

    feeds = materialize(parsed.select("feed").distinct(), "feeds")
    filled = counts.where("kind != 'null'").groupBy("field", "feed").agg(F.sum("count").alias("filled"))
    return types.select("field", "type").crossJoin(feeds).join(filled, ["field", "feed"], "left").select("field", "feed", "type", F.coalesce("filled", F.lit(0)).alias("filled"))
