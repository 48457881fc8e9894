"""Command line: ``python -m regatlas <job> <data> [--as-of DATE] [--to TARGET] [--geocoder MODULE:FUNCTION]``.

Runs one job of :mod:`regatlas.plans.entrypoints` over the input tables and
prints the first rows of its result, or writes it to a target; ``list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import sys

from regatlas.plans import entrypoints
from regatlas.session import build_session
from regatlas.sources.connectors import write_target


def jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
            if fn.__module__ == entrypoints.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"] and name != "store_for"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m regatlas", description="Run one job over the input tables.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?",
                        help="folder holding one Parquet file per input table, or table:<catalog database>")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="reporting date, YYYY-MM-DD")
    parser.add_argument("--geocoder", help="module:function that gives a place's (latitude, longitude) or None")
    parser.add_argument("--to", help="write the result there: table:<catalog name> or jdbc:<url>#<table>")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error("give a job from 'list' and the input tables")
    options = {}
    if args.as_of:
        options["as_of"] = args.as_of
    if args.geocoder:
        module, _, function = args.geocoder.partition(":")
        options.update(resolver=getattr(importlib.import_module(module), function), now=dt.datetime.now())
    unknown = options.keys() - inspect.signature(available[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    result = available[args.job](build_session(args.master), args.data_dir, **options)
    if args.to:
        write_target(result, args.to)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
