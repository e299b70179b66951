"""Jobs that continue after a closing run, and backfills under other time zones."""

from __future__ import annotations

import os

import pytest

from tickbook.plans import queries
from tests.builders import message_log
from tickbook.streaming import __main__ as streaming_cli


def test_continuous_jobs_start_from_the_command_line(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(streaming_cli, "build_session", lambda: spark)
    source = os.path.join(scratch_dir, "bus")
    message_log(spark, [(1, 0.0, "positions", "ann,AAA,2"), (2, 1.0, "quotes.AAA", "3"), (3, 9000.0, "sys.heartbeat", None)]).write.parquet(source)
    for job, output in (("valuation", "values"), ("conflation", "ticks")):
        streaming_cli.main([job, source, f"{scratch_dir}/{job}", "--until-done"])
        assert streaming_cli.jobs.slice_output(spark, f"{scratch_dir}/{job}/job", output).count() == 1
