"""Stream jobs over tables that are folders of part files give the rows they give over single files, and none before the first file arrives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taxilens import jobs
from tests.conftest import normalise


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The smallest data folder, and a copy whose tables have three part files each, written one after the other."""
    whole, parts = f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("parts"))
    for name in ("taxi_trips", "topic_records", "topic_delivery_log"):
        table = spark.read.parquet(f"{whole}/{name}.parquet").select("*", F.col("_metadata.row_index").alias("row"))
        third = table.count() // 3 + 1
        for k in range(3):
            part = table.where(F.floor(F.col("row") / third) == k).coalesce(1).sortWithinPartitions("row").drop("row")
            part.write.mode("append").parquet(f"{parts}/{name}.parquet")
    return whole, parts


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    """A data folder whose tables have no files yet."""
    folder = tmp_path_factory.mktemp("empty")
    for name in ("taxi_trips", "topic_records", "topic_delivery_log"):
        (folder / f"{name}.parquet").mkdir()
    return str(folder)


def no_rows(spark, folders, empty_folder, job):
    """No rows, in the columns and types that the job has for others."""
    shape = [(f.name, f.dataType) for f in job(spark, folders[0]).schema]
    result = job(spark, empty_folder)
    assert [(f.name, f.dataType) for f in result.schema] == shape and result.count() == 0


def same_rows(spark, folders, job):
    whole, parts = (normalise(job(spark, folder).collect()) for folder in folders)
    assert whole and parts == whole


def test_trip_ingest(spark, folders):
    same_rows(spark, folders, jobs.stream_trip_ingest)


def test_trip_dedup(spark, folders):
    same_rows(spark, folders, jobs.stream_trip_dedup)


def test_late_trip_audit(spark, folders):
    same_rows(spark, folders, jobs.stream_late_trip_audit)


def test_topic_drain(spark, folders):
    same_rows(spark, folders, jobs.topic_drain)


def test_topic_publish_values(spark, folders):
    same_rows(spark, folders, jobs.topic_publish_values)


def test_topic_late_deliveries(spark, folders):
    same_rows(spark, folders, jobs.topic_late_deliveries)


def test_late_trip_audit_before_the_first_file(spark, folders, empty_folder):
    no_rows(spark, folders, empty_folder, jobs.stream_late_trip_audit)


@pytest.mark.parametrize("job", [jobs.stream_trip_ingest, jobs.stream_trip_dedup])
def test_trip_tables_before_the_first_file(spark, folders, empty_folder, job):
    no_rows(spark, folders, empty_folder, job)


@pytest.mark.parametrize("job", [jobs.topic_drain, jobs.topic_publish_values, jobs.topic_late_deliveries])
def test_topic_tables_before_the_first_file(spark, folders, empty_folder, job):
    no_rows(spark, folders, empty_folder, job)
