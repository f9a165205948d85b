"""Command line: run one job over a folder of sales tables.

    python -m ledgerline list
    python -m ledgerline run JOB DATA_DIR [--set NAME=VALUE ...] [--out FOLDER] [--show N] [--master URL]

--set gives one of the job's parameters, or one of the report's filters:

    python -m ledgerline run quotation_follow_up DATA_DIR --set from_date=2025-01-01 --set item_group=Cabling

With --out the result is written as Parquet to a folder that must not exist
yet; otherwise the first N rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable
from dataclasses import fields

from ledgerline.operators.report import ReportFilters
from ledgerline.plans import JOBS
from ledgerline.session import build_session

FILTERS = [f.name for f in fields(ReportFilters)]


def job_arguments(job: Callable, settings: list[str]) -> dict:
    """Keyword arguments for a job from NAME=VALUE texts.

    A value takes the type of the parameter's default. Filters replace the
    job's own ones as a whole; an empty value leaves a filter off.
    """
    known = {name: p.default for name, p in inspect.signature(job).parameters.items() if p.default is not p.empty}
    filters = known.pop("filters", job) is not job
    arguments, chosen = {}, {}
    for setting in settings:
        name, equals, value = setting.partition("=")
        if not equals:
            raise ValueError(f"{setting!r} isn't of the form NAME=VALUE")
        if filters and name in FILTERS:
            chosen[name] = dt.date.fromisoformat(value) if value and name.endswith("_date") else value
        elif isinstance(known.get(name), dt.date):
            arguments[name] = dt.date.fromisoformat(value)
        elif isinstance(known.get(name), (int, float, str)):
            arguments[name] = type(known[name])(value)
        else:
            raise ValueError(f"no parameter {name!r}; there are: {', '.join([*known, *(FILTERS if filters else [])]) or 'none'}")
    return arguments | ({"filters": ReportFilters(**chosen)} if chosen else {})


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    try:
        arguments = job_arguments(JOBS[args.job], args.settings)
    except ValueError as error:
        parser.error(str(error))
    df = JOBS[args.job](build_session(args.master), args.data_dir, **arguments)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
