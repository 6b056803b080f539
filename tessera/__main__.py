"""Run one job over a data set folder from the command line.

    python -m tessera <job> <data_dir> [--root FOLDER] [--out FOLDER] [--show N] [--master URL]

Jobs that store tables keep them under ``--root``; one that was stopped continues when it is
started again with the same root. With ``--out`` the result is written as Parquet to a new folder; otherwise the first
rows are printed. Under spark-submit the cluster's own session settings are used.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tessera.plans import checks, ingest, loads, market, marts, runs, warehouse, xml_views
from tessera.session import build_session
from tessera.streaming import headers


def jobs() -> dict:
    """Every job that runs from a data set folder, by name."""
    found = {}
    for module in (market, ingest, marts, runs, checks, loads, warehouse, xml_views, headers):
        for name in dir(module):
            if name.startswith("run_"):
                found[name[4:]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--root", help="folder for the tables that the job stores")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32} {doc}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; known jobs: {', '.join(sorted(registry))}")
    job = registry[args.job]
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} stores no tables and takes no --root")
    if args.master:
        spark = build_session(args.master)
    elif _inside_submit():
        spark = build_session(master=None)
    else:
        spark = build_session("local[*]")
    result = job(spark, args.data_dir, **({"root": args.root} if args.root else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


def _inside_submit() -> bool:
    import os

    return "SPARK_ENV_LOADED" in os.environ or "PYSPARK_GATEWAY_PORT" in os.environ


if __name__ == "__main__":
    sys.exit(main())
