"""Run continuous jobs: ``python -m tickbook.streaming service /landing/bus /shared/state``.

``service`` starts conflation and valuation together, from new messages only;
``valuation`` and ``conflation`` run alone, over everything in the source.
"""

from __future__ import annotations

import argparse

from tickbook.session import build_session
from tickbook.streaming import jobs

PROCESSORS = {"valuation": jobs.valuation_processor, "conflation": jobs.conflation_processor}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickbook.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["service", *sorted(PROCESSORS)])
    parser.add_argument("source", help="folder in which messages land as Parquet files")
    parser.add_argument("state", help="new or earlier shared folder for state and output")
    parser.add_argument("--delay-seconds", type=float, default=jobs.DEFAULT_DELAY_SECONDS, help="how late a message may be")
    parser.add_argument("--until-done", action="store_true", help="stop after the messages that are there now")
    parser.add_argument("--print", action="store_true", help="print every tick when its window closes (service and conflation)")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "service":
        jobs.live_service(spark, args.source, args.state, delay_seconds=args.delay_seconds, console=args.print, available_now=args.until_done)
        if not args.until_done:
            spark.streams.awaitAnyTermination()
        return
    options = {"console": True} if args.print and args.job == "conflation" else {}
    processor = PROCESSORS[args.job](f"{args.state}/job", delay_seconds=args.delay_seconds, **options)
    jobs.ordered(jobs.message_stream(spark, args.source), processor, f"{args.state}/checkpoint", available_now=args.until_done).awaitTermination()


if __name__ == "__main__":
    main()
