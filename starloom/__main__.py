"""Command-line runner: ``python -m starloom list`` and ``python -m starloom run NAME FOLDER``."""

from __future__ import annotations

import argparse
import datetime as dt
import sys


def main(argv: list[str] | None = None) -> int:
    """Run the command line; returns the exit status."""
    parser = argparse.ArgumentParser(prog="starloom")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job over a folder of input tables")
    run.add_argument("name")
    run.add_argument("folder", help="folder holding <table>.parquet inputs")
    run.add_argument("--output", help="write the result here as Parquet (default: show it)")
    run.add_argument("--as-of", help="load time, such as 2025-01-01T00:00:00 (default: now, in UTC)")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    from .jobs.catalog import JOBS

    if args.command == "list":
        width = max(map(len, JOBS))
        for name in sorted(JOBS):
            summary = (JOBS[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:<{width}}  {summary}")
        return 0
    if args.name not in JOBS:
        parser.error(f"unknown job {args.name!r}; see 'list'")
    from .session import build_session, set_default_as_of

    set_default_as_of(args.as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    spark = build_session(args.master)
    result = JOBS[args.name](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
