"""Run one job from the command line.

    python -m starforge top_played_artists /data/raw
    python -m starforge star_row_load /data/raw --out /data/star
    python -m starforge dim_users_current /data/raw --save /data/reports/users

Without ``--save`` the first rows are printed; with it the result is written
as a new version of that table folder.  ``--out`` is passed to loads that
write their own tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starforge.jobs import arrivals, loads, music, serving

MODULES = (music, serving, arrivals, loads)


def available_jobs() -> dict:
    """Every job function by name: public functions of the job modules taking (spark, root)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None, spark=None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="starforge", description="Run a starforge job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="folder a load writes its tables under")
    parser.add_argument("--save", help="table folder to write the result to as a new version")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    parser.add_argument("--master", help="Spark master, such as local[8]")
    args = parser.parse_args(argv)

    from starforge.session import build_session
    from starforge.sinks.writers import write_parquet
    spark = spark or build_session(args.master)
    job = jobs[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(job).parameters else {}
    result = job(spark, args.root, **kwargs)
    if args.save:
        print(write_parquet(result, args.save))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
