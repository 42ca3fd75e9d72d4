"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from taxilens.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"load_trips", "top_vendors_by_revenue", "topic_drain", "trip_report"} <= set(listed)


def test_writes_a_result(spark, data_root, scratch):
    out = f"{scratch}/result"
    assert main(["monthly_cash_trips", f"{data_root}/sf0.001", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["qty_trip", "amount", "month_year", "my_idx", "month", "m_idx"]
    assert written.count() > 0
