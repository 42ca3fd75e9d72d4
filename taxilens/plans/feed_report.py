"""A monthly report that takes in trip feeds one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions.money import as_cents
from taxilens.functions.timestamps import parse_instant
from taxilens.plans.feeds import read_feed_lines
from taxilens.session import materialize, path_exists

REPORT_SCHEMA = "trips bigint, revenue decimal(30,2), feeds map<string, struct<trips: bigint, revenue: decimal(30,2)>>, month string"
CHANGES_SCHEMA = "month string, trips_before bigint, trips_added bigint, trips_after bigint, revenue_after double, feed string"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _replace_parts(rows: DataFrame, path: str, part: str) -> None:
    """Write rows to a table stored by ``part``; only parts that the rows belong to are replaced."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


def apply_feed(lines: DataFrame, feed: str, root: str) -> None:
    """Add one feed's trips to the monthly report under ``root``.

    Three tables are kept: ``report`` with trips and revenue per drop-off month, ``lines`` with a digest of each line that counted, and ``changes``
    with what each feed did to which month. Lines that an earlier feed brought, or that repeat in this one, count once. Trips without a drop-off and lines
    that cannot be loaded are left out. Earlier feeds are not read again, and months that the feed does not add to keep their files.

    Changes are written last, so a feed that has some is done, and applying it again does nothing. After a run that failed halfway, the feed
    replaces its own part of each month, which the report remembers, and so does not count twice.
    """
    spark = lines.sparkSession
    if not _read(spark, f"{root}/changes", CHANGES_SCHEMA).where(F.col("feed") == feed).isEmpty():
        return
    trips = read_feed_lines(lines.where(F.col("feed") == feed)).where("reason is null").select(
        F.sha2("line_text", 256).alias("digest"), F.date_format(parse_instant("dropoff_datetime"), "yyyy-MM").alias("month"), as_cents("total_amount").alias("amount"))
    known = _read(spark, f"{root}/lines", "digest string, feed string").where(F.col("feed") != feed)
    new = materialize(trips.where("month is not null").dropDuplicates(["digest"]).join(known, "digest", "left_anti"), "new-lines")

    added = new.groupBy("month").agg(F.struct(F.count("*").alias("trips"), F.sum("amount").cast("decimal(30,2)").alias("revenue")).alias("own"))
    report = _read(spark, f"{root}/report", REPORT_SCHEMA).select("month", F.map_filter("feeds", lambda name, _: name != feed).alias("others"))
    feeds = F.map_concat(F.coalesce("others", F.create_map().cast("map<string, struct<trips: bigint, revenue: decimal(30,2)>>")), F.create_map(F.lit(feed), "own"))
    months = added.join(report, "month", "left").select("month", F.col("own.trips").alias("trips_added"), feeds.alias("feeds")).select(
        "*", F.expr("aggregate(map_values(feeds), 0L, (sum, f) -> sum + f.trips)").alias("trips"),
        F.expr("aggregate(map_values(feeds), cast(null as decimal(30,2)), (sum, f) -> cast(coalesce(sum + f.revenue, sum, f.revenue) as decimal(30,2)))").alias("revenue"))
    months = materialize(months, "changed-months")

    _replace_parts(new.select("digest", F.lit(feed).alias("feed")), f"{root}/lines", "feed")
    _replace_parts(months.select("trips", "revenue", "feeds", "month").repartition("month"), f"{root}/report", "month")
    _replace_parts(months.select("month", (F.col("trips") - F.col("trips_added")).alias("trips_before"), "trips_added", F.col("trips").alias("trips_after"),
                                 F.col("revenue").cast("double").alias("revenue_after"), F.lit(feed).alias("feed")).coalesce(1), f"{root}/changes", "feed")


def apply_feeds(lines: DataFrame, root: str) -> DataFrame:
    """Apply all feeds in the order of their names, and return which months each of them changed."""
    for row in lines.select("feed").distinct().orderBy("feed").collect():
        apply_feed(lines, row["feed"], root)
    return _read(lines.sparkSession, f"{root}/changes", CHANGES_SCHEMA).select("feed", "month", "trips_before", "trips_added", "trips_after", "revenue_after")
