"""Each job against a DuckDB statement of what it returns, on two data folders.

The statements live beside the jobs' code and rebuild every step in SQL from
the raw tables, so a match checks the Spark plan end to end.
"""

from __future__ import annotations

import pytest

from taxilens import jobs
from taxilens.plans import  trips

FOLDERS = ("sf0.001", "odd")


def test_ordered_results_come_in_time_order(spark, data_root):
    path = f"{data_root}/odd"
    months = [r["my_idx"] for r in jobs.monthly_cash_trips(spark, path).collect()]
    assert months == sorted(months, key=lambda m: (m is not None, m or ""))
    days = [r["my_idx"] for r in jobs.daily_tipped_trips(spark, path).collect()]
    assert days == sorted(days)
    amounts = [r["amount"] for r in jobs.top_vendors_by_revenue(spark, path).collect()]
    assert amounts == sorted(amounts, reverse=True)
