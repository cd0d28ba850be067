"""Run one marketlake job from the command line and print its first rows.

    python -m marketlake <job> <tables_dir> [--rows N] [--master local[*]]
    python -m marketlake --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlake.plans import audits, ingest, loads, portfolio, prices, reports, streams
from marketlake.session import build_session

_MODULES = (prices, ingest, loads, portfolio, reports, audits, streams)


def available_jobs() -> dict:
    """Every public job function taking (spark, tables_dir), by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--store", help="price store to read, for jobs on stored prices")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:38s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; use --list")
    spark = build_session(args.master)
    options = {"price_store": args.store} if args.store else {}
    jobs[args.job](spark, args.tables_dir, **options).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
