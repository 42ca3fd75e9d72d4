"""Named views for ad-hoc Spark SQL over the typed tables.

``register_views`` names the typed trip table ``trip``, the vendor lookup
``vendor``, the repaired payment lookup ``payment`` and the topic records
``topic_records``, so analysts can keep writing plain SQL against them;
Catalyst plans that SQL exactly like the DataFrame jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from taxilens.plans.trips import payment_lookup, type_trips
from taxilens.session import use_utc
from taxilens.sources import tables


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register the four views over a data folder and return their names."""
    use_utc(spark)
    views = {
        "trip": type_trips(tables.read_raw_trips(spark, folder)),
        "vendor": tables.read_vendor_table(spark, folder),
        "payment": payment_lookup(tables.read_payment_lines(spark, folder)),
        "topic_records": tables.read_topic_records(spark, folder),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
