"""Helpers for joins against lookup tables.

Spark chooses how to join: it sends a lookup to all workers when its size in bytes is
small, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_keys(lookup: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-null keys of a lookup, with a true flag column for outer joins."""
    return (lookup.select(key).where(F.col(key).isNotNull()).distinct()
            .withColumn(flag, F.lit(True)))
