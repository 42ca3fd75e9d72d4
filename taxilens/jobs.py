"""Runnable jobs: each reads the tables of a data folder and returns a result.

Every function takes ``(spark, folder)``, where ``folder`` holds the input
tables as Parquet (taxi_trips, vendor_lookup, payment_lookup_lines, trip_feed_lines,
topic_records). Jobs pin the session to UTC, because every calendar rule in
the library is a UTC rule. Jobs whose purpose is to write a table write it to
a fresh folder under the session's checkpoint directory and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.operators import spatial
from taxilens.operators.running import with_arrival
from taxilens.operators.stats import size_audit
from taxilens.plans import (analyses, demand, fare_model, feed_report, feeds, fleet, locations, metrics, points, quality, report, series, stands,
                            summaries, tips_model, topics, yearly)
from taxilens.plans.views import register_views
from taxilens.plans.trips import YEAR_PARTITION, payment_lookup, type_trips, write_trip_table
from taxilens.schemas import RAW_TRIP_SCHEMA, TOPIC_RECORD_SCHEMA, TRIP_SCHEMA
from taxilens.session import fresh_dir, materialize, path_exists, use_utc
from taxilens.sources import tables
from taxilens.sources.sinks import write_csv, write_table
from taxilens.streaming import lateness
from taxilens.streaming import sources as stream_sources
from taxilens.streaming import topics as stream_topics
from taxilens.streaming import trips as stream_trips
from taxilens.streaming.upsert import read_upserted


class LoadedFolder(str):
    """A data folder whose trips are read from a table that ``load_trips`` or ``write_trip_table`` wrote.

    Pass it to a job in place of the folder's path. The trips are then not parsed
    again, and jobs on some years read only these years' partitions.
    """

    trip_table: str

    def __new__(cls, folder: str, trip_table: str) -> LoadedFolder:
        new = super().__new__(cls, folder)
        new.trip_table = trip_table
        return new


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    if isinstance(folder, LoadedFolder):
        return spark.read.parquet(folder.trip_table)
    return type_trips(tables.read_raw_trips(spark, folder))


def _payment(spark: SparkSession, folder: str) -> DataFrame:
    return payment_lookup(tables.read_payment_lines(spark, folder))


def _appended(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """What a stream has written to a folder: no rows if nothing has arrived yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _export_csv(spark: SparkSession, result: DataFrame, label: str) -> DataFrame:
    """Write a small result as a CSV folder without header, then read it back typed."""
    path = fresh_dir(spark, label)
    write_csv(result, path, header=False, mode="error")
    return spark.read.schema(result.schema).option("escape", '"').option("nullValue", "\u0000").csv(path)


# --- loading -------------------------------------------------------------

def load_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trip table from the raw feed, written once (by drop-off year) and read back.

    The year partitions let later one-year or trailing-month analyses skip
    the other years' folders; the returned table has the trip columns only.
    """
    path = fresh_dir(spark, "trips")
    write_trip_table(_trips(spark, folder), path, by_year=True)
    return spark.read.parquet(path).drop(YEAR_PARTITION)


def _load_feeds(spark: SparkSession, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load feed lines into a new trip table and a quarantine table, and read both."""
    use_utc(spark)
    root = fresh_dir(spark, "feed_load")
    feeds.load_feed_lines(lines, f"{root}/trips", f"{root}/rejected")
    return spark.read.schema(feeds.LOADED_SCHEMA).parquet(f"{root}/trips"), spark.read.schema(feeds.REJECTED_SCHEMA).parquet(f"{root}/rejected")


def trip_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the yearly feeds line by line, bad lines set aside, and report what each feed brought."""
    return feeds.feed_load_report(*_load_feeds(spark, tables.read_feed_lines(spark, folder)))


def trip_year_reload(spark: SparkSession, folder: str, feed: str = "trips-2010", year: int = 2010) -> DataFrame:
    """Load the trips, then replace one year of the table by the trips of a corrected feed."""
    path = fresh_dir(spark, "trips")
    write_trip_table(_trips(spark, folder), path, by_year=True)
    corrected, _ = _load_feeds(spark, tables.read_feed_lines(spark, folder).where(F.col("feed") == feed))
    return feeds.reload_year(spark, path, corrected, year)


def feed_schema_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Unite the feeds in one table with every field that any of them has, and report each feed's share."""
    return feeds.merge_feeds(tables.read_feed_lines(spark, folder), fresh_dir(spark, "united_feeds"))


def trip_feed_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the yearly feeds one after another to a monthly report, and show which months each feed changed."""
    use_utc(spark)
    return feed_report.apply_feeds(tables.read_feed_lines(spark, folder), fresh_dir(spark, "monthly_report"))


def load_vendor_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_vendor_table(spark, folder)


def load_payment_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return _payment(spark, folder)


# --- core analyses -------------------------------------------------------

def mean_trip_distance(spark: SparkSession, folder: str) -> DataFrame:
    return _export_csv(spark, analyses.mean_trip_distance(_trips(spark, folder)), "mean_trip_distance")


def top_vendors_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    result = analyses.top_vendors_by_revenue(_trips(spark, folder), tables.read_vendor_table(spark, folder))
    return _export_csv(spark, result, "top_vendors_by_revenue")


def top_vendors_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_vendors_by_year(_trips(spark, folder), tables.read_vendor_table(spark, folder))


def monthly_cash_trips(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.monthly_cash_trips(_trips(spark, folder), _payment(spark, folder))


def monthly_trips_by_payment_class(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.monthly_trips_by_payment_class(_trips(spark, folder), _payment(spark, folder))


def tip_rate_by_payment_class(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.tip_rate_by_payment_class(_trips(spark, folder), _payment(spark, folder))


def daily_tipped_trips(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.daily_tipped_trips(_trips(spark, folder))


def weekend_trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    return _export_csv(spark, analyses.weekend_trip_duration(_trips(spark, folder)), "weekend_trip_duration")


def trip_duration_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.trip_duration_by_weekday(_trips(spark, folder))


def yearly_trip_locations(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.yearly_trip_locations(_trips(spark, folder))


def yearly_trip_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The core questions for every year, from the typed trip table written once."""
    return yearly.yearly_trip_answers(load_trips(spark, folder), tables.read_vendor_table(spark, folder), _payment(spark, folder))


# --- the year's points and the map -----------------------------------------

def _year_points(spark: SparkSession, folder: str, year: int = 2010) -> DataFrame:
    """The year's distinct points, stored once for the statistics that follow.

    The several passes over the set then neither repeat the scan and
    deduplication nor depend on cached blocks of a lost executor.
    """
    return materialize(analyses.yearly_trip_locations(_trips(spark, folder), year), "year_points")


def location_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return locations.location_summary_stats(_year_points(spark, folder))


def location_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    return locations.location_iqr_fences(_year_points(spark, folder))


def location_outlier_filter(spark: SparkSession, folder: str) -> DataFrame:
    return locations.location_outlier_filter(_year_points(spark, folder))


def location_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    pts = _year_points(spark, folder)
    return size_audit(pts, locations.location_outlier_filter(pts))


def location_bounding_box(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.bounding_box(locations.location_outlier_filter(_year_points(spark, folder)))


def location_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    return locations.location_density_grid(locations.location_outlier_filter(_year_points(spark, folder)))


def approx_location_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return locations.approx_location_quartiles(analyses.yearly_trip_locations(_trips(spark, folder)))


# --- cash months as charts --------------------------------------------------

def _cash_months(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(analyses.monthly_cash_trips(_trips(spark, folder), _payment(spark, folder)), "cash_months")


def cash_month_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return series.cash_month_histogram(_cash_months(spark, folder))


def cash_month_density_curve(spark: SparkSession, folder: str) -> DataFrame:
    return series.cash_month_density_curve(_cash_months(spark, folder))


def cash_month_dual_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.cash_month_dual_series(
        analyses.monthly_cash_trips(_trips(spark, folder), _payment(spark, folder)))


# --- trip measures -------------------------------------------------------------

def describe_trip_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.describe_trip_metrics(_trips(spark, folder))


def trip_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trip_metric_quantiles(_trips(spark, folder))


def approx_trip_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_trip_metric_quantiles(_trips(spark, folder))


def trip_metric_fences(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trip_metric_fences(_trips(spark, folder))


def trip_outlier_filter(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trip_outlier_filter(_trips(spark, folder))


def trip_outlier_audit(spark: SparkSession, folder: str) -> DataFrame:
    trips = _trips(spark, folder)
    return size_audit(trips, metrics.trip_outlier_filter(trips))


def trip_distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trip_distance_histogram(_trips(spark, folder))


def trip_distance_density(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trip_distance_density(_trips(spark, folder))


def trip_quantile_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write small daily summaries of the trip measures, and answer every month and year from them."""
    stored = materialize(summaries.daily_summaries(_trips(spark, folder)), "daily_summaries")
    return summaries.period_quantiles(stored, summaries.month_and_year())


# --- series and distributions --------------------------------------------------

def trips_by_dropoff_year(spark: SparkSession, folder: str) -> DataFrame:
    return series.trips_by_dropoff_year(_trips(spark, folder))


def passenger_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return series.passenger_count_distribution(tables.read_raw_trips(spark, folder))


def daily_trip_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.daily_trip_series(_trips(spark, folder))


def daily_trips_rolling_week(spark: SparkSession, folder: str) -> DataFrame:
    return series.daily_trips_rolling_week(_trips(spark, folder))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return series.monthly_revenue_growth(_trips(spark, folder))


def monthly_revenue_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    return series.monthly_revenue_by_vendor(_trips(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return series.weekday_hour_profile(_trips(spark, folder))


def payment_class_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    return series.payment_class_monthly_share(_trips(spark, folder), _payment(spark, folder))


def trip_speed_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return series.trip_speed_by_hour(_trips(spark, folder))


# --- points ------------------------------------------------------------------------

def top_pickup_points(spark: SparkSession, folder: str) -> DataFrame:
    return points.top_pickup_points(tables.read_raw_trips(spark, folder))


def approx_top_pickup_points(spark: SparkSession, folder: str) -> DataFrame:
    return points.approx_top_pickup_points(tables.read_raw_trips(spark, folder))


def approx_distinct_points(spark: SparkSession, folder: str) -> DataFrame:
    return points.approx_distinct_points(tables.read_raw_trips(spark, folder))


def pickup_dropoff_cell_flows(spark: SparkSession, folder: str) -> DataFrame:
    return points.pickup_dropoff_cell_flows(tables.read_raw_trips(spark, folder))


def pickup_hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return points.pickup_hotspot_clusters(tables.read_raw_trips(spark, folder))


def adaptive_pickup_map(spark: SparkSession, folder: str) -> DataFrame:
    return points.adaptive_pickup_map(tables.read_raw_trips(spark, folder))


def places_shared_by_years(spark: SparkSession, folder: str) -> DataFrame:
    """Write a summary of each year's places, and compare all years by these."""
    return summaries.places_shared_by_years(materialize(summaries.yearly_places(_trips(spark, folder)), "yearly_places"))


def taxis_under_way(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.taxis_under_way(_trips(spark, folder))


def next_pickup_wait(spark: SparkSession, folder: str) -> DataFrame:
    return stands.next_pickup_wait(_trips(spark, folder))


def taxi_drift(spark: SparkSession, folder: str) -> DataFrame:
    return stands.taxi_drift(_trips(spark, folder))


def hourly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return demand.hourly_demand_forecast(_trips(spark, folder))


# --- data quality ----------------------------------------------------------------------

def unknown_vendor_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_vendor_ids(tables.read_raw_trips(spark, folder), tables.read_vendor_table(spark, folder))


def unmapped_payment_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmapped_payment_codes(tables.read_raw_trips(spark, folder), _payment(spark, folder))


def vendors_without_trips(spark: SparkSession, folder: str) -> DataFrame:
    return quality.vendors_without_trips(tables.read_raw_trips(spark, folder),
                                         tables.read_vendor_table(spark, folder))


def vendor_lookup_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.vendor_lookup_duplicates(tables.read_vendor_table(spark, folder))


def amount_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.amount_consistency_check(tables.read_raw_trips(spark, folder))


def negative_duration_trips(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_duration_trips(_trips(spark, folder))


def metered_distance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trips metered shorter than the straight line, and count them per vendor."""
    measured = quality.with_straight_line(tables.read_raw_trips(spark, folder))
    write_table(measured.where(quality.metered_too_short()), fresh_dir(spark, "short_trips"))
    return quality.metered_distance_check(measured)


def timestamp_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.timestamp_parse_failures(tables.read_raw_trips(spark, folder))


def trip_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.trip_exact_dedup(tables.read_raw_trips(spark, folder))


def trip_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split trips into the clean trip table and a quarantine table, both written.

    Returns every row with its reason (null for clean rows), read back from
    the two written tables.
    """
    checked = quality.validation_reasons(_trips(spark, folder), tables.read_vendor_table(spark, folder),
                                         _payment(spark, folder))
    clean, quarantine = quality.write_validated(checked, fresh_dir(spark, "validated"))
    parts = [spark.read.schema(checked.schema).parquet(p) for p in (clean, quarantine) if path_exists(spark, p)]
    result = spark.createDataFrame([], checked.schema)
    for part in parts:
        result = result.unionByName(part)
    return result


def trips_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched trip table, written and read back."""
    enriched = quality.trips_enriched(_trips(spark, folder), tables.read_vendor_table(spark, folder),
                                      _payment(spark, folder))
    path = fresh_dir(spark, "trips_enriched")
    write_table(enriched, path)
    return spark.read.parquet(path)


# --- topics ---------------------------------------------------------------------------

TOPICS = ("int-feed", "int-feed-replay")
PUBLISH_TOPIC = "int-feed-out"


def topic_decode_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every record, writing the decoded records once, partitioned by validity.

    The ``valid=false`` folder is the quarantine table: every invalid record
    with its reason.
    """
    decoded = topics.decode_records(tables.read_topic_records(spark, folder))
    root = fresh_dir(spark, "topic_decoded")
    decoded.write.partitionBy("valid").parquet(root)
    # One pass writes both outcomes; the valid=false folder is the quarantine table.
    stored = spark.read.parquet(root)
    return stored.select("topic", "partition", "offset", "payload", stored["valid"].cast("boolean").alias("valid"),
                         "reason")


def topic_dedup_records(spark: SparkSession, folder: str) -> DataFrame:
    return topics.dedup_records(tables.read_topic_records(spark, folder))


def topic_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return topics.topic_value_counts(tables.read_topic_records(spark, folder))


def topic_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    return topics.topic_value_summary(tables.read_topic_records(spark, folder))


def topic_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return topics.topic_partition_offsets(tables.read_topic_records(spark, folder))


def topic_late_records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return topics.late_records(with_arrival(tables.read_topic_records(spark, folder)))


def topic_late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Flag late records in the order of the consumer's delivery log, and return the written flags."""
    use_utc(spark)
    root = fresh_dir(spark, "late_deliveries")
    lateness.late_deliveries(lateness.read_delivery_stream(spark, tables.table_pattern(folder, tables.DELIVERY_LOG)), f"{root}/records", f"{root}/checkpoint")
    return _appended(spark, f"{root}/records", lateness.FLAG_SCHEMA)


def _topic_stream(spark: SparkSession, folder: str, topic_list: tuple[str, ...] | None) -> DataFrame:
    """Records of the listed topics as a stream, or of all topics for None."""
    use_utc(spark)
    return stream_sources.read_topic_stream(spark, topic_list, transport="file",
                                            folder=tables.table_pattern(folder, tables.TOPIC_RECORDS))


def topic_drain(spark: SparkSession, folder: str) -> DataFrame:
    """Drain both topics from the earliest offset into a record table and return it."""
    root = fresh_dir(spark, "topic_drain")
    stream_topics.drain(_topic_stream(spark, folder, TOPICS), f"{root}/sink", f"{root}/checkpoint")
    return _appended(spark, f"{root}/sink", TOPIC_RECORD_SCHEMA)


def topic_publish_values(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every valid delivered payload to the output topic and return what was published."""
    root = fresh_dir(spark, "topic_publish")
    stream = _topic_stream(spark, folder, None)
    numbers = topics.publishable_values(stream)
    stream_topics.publish(numbers, PUBLISH_TOPIC, transport="file", sink=f"{root}/sink",
                          checkpoint=f"{root}/checkpoint")
    return _appended(spark, f"{root}/sink", "key binary, value binary, topic string")


def topic_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "topic_minutes")
    stream_topics.minute_counts(_topic_stream(spark, folder, None), f"{root}/result", f"{root}/checkpoint")
    return read_upserted(spark, f"{root}/result",
                         "topic string, window_start timestamp, window_end timestamp, n bigint, payload_sum bigint")


# --- trip streams ---------------------------------------------------------------------

def _trip_stream(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return stream_sources.read_trip_stream(spark, tables.table_pattern(folder, tables.TRIPS))


def stream_trip_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "trip_ingest")
    stream_trips.ingest(_trip_stream(spark, folder), f"{root}/trips", f"{root}/checkpoint")
    return _appended(spark, f"{root}/trips", TRIP_SCHEMA)


def stream_trip_dedup(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "trip_dedup")
    stream_trips.dedup(_trip_stream(spark, folder), f"{root}/trips", f"{root}/checkpoint")
    return _appended(spark, f"{root}/trips", RAW_TRIP_SCHEMA)


def stream_monthly_cash_totals(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "cash_totals")
    stream_trips.monthly_cash_totals(_trip_stream(spark, folder), _payment(spark, folder),
                                     f"{root}/result", f"{root}/checkpoint")
    return stream_trips.shape_monthly_cash(
        read_upserted(spark, f"{root}/result", "m date, qty_trip bigint, cents decimal(30,2)"))


def stream_vendor_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "vendor_totals")
    stream_trips.vendor_revenue_totals(_trip_stream(spark, folder), f"{root}/result", f"{root}/checkpoint")
    return stream_trips.shape_vendor_revenue(
        read_upserted(spark, f"{root}/result", "vendor_id string, trips bigint, cents decimal(30,2)"))


def stream_daily_tip_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "daily_tips")
    stream_trips.daily_tip_counts(_trip_stream(spark, folder), f"{root}/result", f"{root}/checkpoint")
    return read_upserted(spark, f"{root}/result", "day date, tips bigint")


def stream_late_trip_audit(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "late_trips")
    stream_trips.late_trip_audit(with_arrival(_trip_stream(spark, folder)), f"{root}/sink", f"{root}/checkpoint")
    return _appended(spark, f"{root}/sink/trips", stream_trips.LATE_TRIP_SCHEMA).drop("batch")


def topic_record_log(spark: SparkSession, folder: str) -> DataFrame:
    """Log every record of every topic as one readable line."""
    root = fresh_dir(spark, "topic_log")
    stream_topics.record_log(_topic_stream(spark, folder, None), f"{root}/log", f"{root}/checkpoint")
    return spark.read.schema("line string").text(f"{root}/log")


def sql_answer(spark: SparkSession, folder: str, query: str) -> DataFrame:
    """Answer any SQL query over the loaded trips and lookups, named trip, vendor and payment."""
    register_views(spark, folder)
    return spark.sql(query)


def trip_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and passengers since 2012 by vendor name and payment class, asked in SQL."""
    return sql_answer(spark, folder, analyses.TRIPS_BY_VENDOR_AND_CLASS)


# --- model and report ----------------------------------------------------------------------

def tip_given_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return tips_model.tip_given_classifier(_trips(spark, folder), _payment(spark, folder))


def fare_estimator(spark: SparkSession, folder: str) -> DataFrame:
    return fare_model.fare_estimator(_trips(spark, folder))


def trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch report into a fresh output root and return what it wrote."""
    return report.trip_report(spark, tables.read_raw_trips(spark, folder), tables.read_vendor_table(spark, folder),
                              tables.read_payment_lines(spark, folder), fresh_dir(spark, "trip_report"))
