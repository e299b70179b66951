"""Run one table-level job and store its result.

    python -m tickbook market_values /data/landed /data/out/market_values \
        --checkpoint-dir hdfs:///shared/tickbook

The input folder holds the landed tables as ``<name>.parquet``; the result is
written as Parquet to the output folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from tickbook.plans import queries
from tickbook.session import build_session


def available_jobs() -> dict:
    """Public ``(spark, folder)`` functions of :mod:`tickbook.plans.queries`."""
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == queries.__name__}


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tickbook", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("input", help="folder holding the landed tables")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--checkpoint-dir", help="shared folder for job state, if the "
                                                 "session does not name one already")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, extra=extra)
    jobs[args.job](spark, args.input).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
