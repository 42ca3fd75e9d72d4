"""Exact money arithmetic.

Dollar amounts arrive as doubles. Summing doubles depends on the order of the
additions, so totals would differ between runs and partitionings. Sums here
convert each amount to whole cents (a decimal with two places) first, add
exactly, and return a double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(20,2)"


def as_cents(amount: Column | str) -> Column:
    """The amount rounded to the cent, as an exact decimal."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return c.cast(CENTS)


def exact_sum(amount: Column | str) -> Column:
    """Exact sum in cents of the non-null amounts, as a double (null if none)."""
    return F.sum(as_cents(amount)).cast("double")


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero on the decimal value of a double.

    Spark's round() on a double already rounds half up on the decimal form;
    this name states the rule where a result depends on it.
    """
    return F.round(value, places)
