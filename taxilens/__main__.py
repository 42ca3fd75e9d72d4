"""Run one job from the command line (or through spark-submit).

    python -m taxilens JOB DATA_FOLDER [--out PATH] [--format parquet|csv] [--show N] [--trips TABLE]

Without ``--out`` the first rows are shown; with it the result is written
(the path must not exist). For ``trip_report``, ``--out`` is the report's
output root. ``python -m taxilens --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from taxilens import jobs
from taxilens.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters) == ["spark", "folder"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="taxilens", description="Run a taxilens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--trips", help="a trip table written before, to use in place of the raw trips")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error("give a job name from --list and a data folder")
    spark = build_session(app_name=f"taxilens-{args.job}")
    if args.job == "trip_report" and args.out:
        from taxilens.plans.report import trip_report
        from taxilens.sources import tables
        trip_report(spark, tables.read_raw_trips(spark, args.folder), tables.read_vendor_table(spark, args.folder),
                    tables.read_payment_lines(spark, args.folder), args.out).show(truncate=False)
        return 0
    folder = jobs.LoadedFolder(args.folder, args.trips) if args.trips else args.folder
    result = getattr(jobs, args.job)(spark, folder)
    if args.out:
        writer = result.write.mode("error")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
