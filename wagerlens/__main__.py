"""Run one job over a folder of tables and write its result as Parquet.

    python -m wagerlens JOB FOLDER OUTPUT [--master local[*]] [--show N]

``FOLDER`` holds one Parquet dataset per table (``<table>.parquet``).
``python -m wagerlens --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wagerlens.plans import jobs
from wagerlens.session import build_session
from wagerlens.streaming import streams


def available() -> dict:
    found = {n: f for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if not n.startswith("_") and f.__module__ == jobs.__name__}
    for n, f in inspect.getmembers(streams, inspect.isfunction):
        if n.endswith("_job"):
            found[n[: -len("_job")]] = f
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wagerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; omit inside spark-submit")
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder or not args.output:
        parser.error("give a known JOB, a FOLDER and an OUTPUT path (see --list)")
    spark = build_session(args.master) if args.master else build_session()
    result = registry[args.job](spark, args.folder)
    result.write.mode("overwrite").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
