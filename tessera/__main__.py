"""Run one job from the command line.

    python -m tessera list
    python -m tessera flights.carrier_delays /data/tables
    python -m tessera bookings.revenue_per_hotel /data/tables --out /data/reports/revenue --master local[8]

Without ``--out`` the first rows are shown; with it the whole result is written as Parquet. Tables and
folders that the job created on the way are removed at the end.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from tessera import jobs
from tessera.session import build_session
from tessera.workspace import release


def job_names() -> list[str]:
    names = []
    for info in pkgutil.iter_modules(jobs.__path__):
        module = importlib.import_module(f"tessera.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "folder"]:
                names.append(f"{info.name}.{name}")
    return sorted(names)


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description="Run one tessera job.")
    parser.add_argument("job", help="module.function, for example flights.carrier_delays, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the tables as NAME.parquet")
    parser.add_argument("--out", help="write the whole result here as Parquet instead of showing rows")
    parser.add_argument("--master", help="Spark master, for example local[8]; default: from spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args()
    if args.job == "list":
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.folder:
        parser.error("give a job from 'list' and a table folder")
    module, name = args.job.split(".")
    spark = build_session(args.master)
    result = getattr(importlib.import_module(f"tessera.jobs.{module}"), name)(spark, args.folder)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    release(spark)


if __name__ == "__main__":
    main()
