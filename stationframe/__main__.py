"""Command line: run one job over a folder of stored tables and write its result.

    python -m stationframe JOB TABLES_FOLDER OUTPUT_PATH [--master URL] [--overwrite]
    python -m stationframe --list
"""

from __future__ import annotations

import argparse
import inspect

from stationframe import jobs
from stationframe.outputs import write_result


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stationframe", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; the session's default when omitted")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output table")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip()
            print(f"{name}: {doc}" if doc else name)
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    if not (args.tables and args.output):
        parser.error("TABLES_FOLDER and OUTPUT_PATH are required")
    from pyspark.sql import SparkSession

    from stationframe.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"stationframe-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    write_result(args.job, getattr(jobs, args.job)(spark, args.tables), args.output, args.overwrite)


if __name__ == "__main__":
    main()
