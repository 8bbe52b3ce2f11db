"""Run one job over a folder of landed tables and store its result.

    python -m classpulse <job> <root> <output> [--format parquet|json|csv] [--set name=value ...]

``job`` is the name of a plan function (for example ``top_wall`` or
``module_time_report``); the result is written to ``output``. Each ``--set``
gives the job one of its parameters: a JSON value, a date and time, or text.
For example: ``--set as_of=2024-03-31T12:00:00 --set lang=FR --set 'roles=["Coach"]'``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import json

from classpulse.session import build_session

PLAN_MODULES = ["feedback", "walls", "comments", "catalog", "digests", "calibration", "pages"]


def find_job(name: str):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"classpulse.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def parameter(text: str) -> tuple[str, object]:
    """Name and value of ``name=value``."""
    name, given, value = text.partition("=")
    if not given or not name.isidentifier():
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    for read in (json.loads, dt.datetime.fromisoformat):
        try:
            return name, read(value)
        except ValueError:
            pass
    return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="classpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE", dest="parameters")
    args = parser.parse_args(argv)
    spark = build_session()
    result = find_job(args.job)(spark, args.root, **dict(args.parameters))
    writer = result.write.mode("overwrite")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output)
    elif args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
