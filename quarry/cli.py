"""Command-line runner: ``python -m quarry <job> <tables_dir> [--out PATH] [--show N]``.

Runs one domain job against a warehouse folder and publishes its result as
a new Parquet version under ``--out`` (see ``quarry.sources.sinks``), or
prints the first rows with ``--show``. Submit it to a cluster with
``spark-submit --py-files quarry.zip -m``-style launchers or any driver
script that calls ``main``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quarry.plans import accounts, cars, deliveries, fares, gradebook, trip_files, trips, wine, wine_comparison
from quarry.streaming import files as stream_files
from quarry.streaming import trips as stream_trips

MODULES = (trips, trip_files, gradebook, accounts, wine, wine_comparison, deliveries, cars, fares, stream_trips, stream_files)


def jobs() -> dict:
    """Every public job of the domain modules: functions whose first parameters are
    ``(spark, tables_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the tables (<name>.parquet)")
    parser.add_argument("--out", help="publish the result as a new Parquet version under this path")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error("give a known job and a tables folder ('list' shows the jobs)")
    from quarry.session import get_spark
    from quarry.sources.sinks import write_table

    spark = get_spark(app_name=f"quarry-{args.job}")
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        print(write_table(result, args.out))
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
