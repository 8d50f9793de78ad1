"""Run any job from the command line.

    python -m quarry.cli JOB ROOT [--out FOLDER] [--show N] [--master local[*]]

JOB is a job name such as ``department_month_totals``; ROOT is the folder
holding the tables as ``<name>.parquet``. The result is written as Parquet to
--out (a folder that must not exist yet) or its first N rows are printed.
``python -m quarry.cli --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from quarry.plans import api, catalog, files, games, logs, orders, sale_versions, sales, scores, shipments, staff

MODULES = [sales, sale_versions, games, staff, logs, scores, orders, api, catalog, files, shipments]


def jobs() -> dict:
    """Public functions of the plan modules that take (spark, root) as their first two arguments."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a quarry job over a folder of Parquet tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; --list shows the jobs")
    from quarry.session import build_session
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
