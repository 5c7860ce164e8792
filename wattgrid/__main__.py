"""Run a job from the command line.

    python -m wattgrid <job> <tables_dir> [--out DIR] [--show N] [--master URL]

Jobs that store tables write them below ``--out`` (or a fresh run folder under the
cluster's checkpoint folder); any other job's result is written as Parquet to
``--out`` when given, and ``--show`` prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect

from wattgrid.plans import analytics, cohort, delivery, exports, readings, series
from wattgrid.session import build_session

MODULES = [series, cohort, readings, analytics, delivery, exports]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] \
                    and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m wattgrid")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", default=None)
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    fn = jobs[args.job]
    writes = "out_dir" in inspect.signature(fn).parameters
    df = fn(spark, args.tables_dir, out_dir=args.out) if writes else fn(spark, args.tables_dir)
    if args.out and not writes:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
