"""Streaming jobs over a folder of landed tables, run until their input ends.

Each table is read as a stream where it lies. Event-time ordered jobs release
what is still pending when the input ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.session import work_folder
from tickbook.sources.tables import table_path
from tickbook.streaming import jobs as sj


def _source(folder: str, name: str) -> str:
    """The table's path as a pattern, which streams take for single files as well as for folders."""
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def _run(spark: SparkSession, name: str) -> str:
    return work_folder(spark, "streams", name, unique=True)


def _messages(spark, folder):
    return sj.message_stream(spark, _source(folder, "message_log"))


def stream_land_messages(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "land")
    sj.land_messages(_messages(spark, folder), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_route_messages(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "route")
    sj.route_messages(_messages(spark, folder), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out").select("seq", "ts", "subject", "payload", "stream")


def stream_quote_rejects(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "quote-rejects")
    sj.quote_rejects(_messages(spark, folder), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_position_rejects(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "position-rejects")
    sj.position_rejects(_messages(spark, folder), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_ingest_quote_lines(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "quote-lines")
    src = sj.lines_stream(spark, _source(folder, "quote_lines"))
    sj.ingest_quote_lines(src, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_ingest_position_lines(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "position-lines")
    src = sj.lines_stream(spark, _source(folder, "position_lines"))
    sj.ingest_position_lines(src, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_conflation_job(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "conflation")
    processor = sj.conflation_processor(f"{run}/state")
    return _ordered(spark, _messages(spark, folder), processor, run, "ticks")


def stream_position_book(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "book")
    sj.position_book(_messages(spark, folder), f"{run}/state", f"{run}/checkpoint")
    return sj.stored_book(spark, f"{run}/state")


def stream_log_retention(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "retention")
    sj.log_retention(_messages(spark, folder), f"{run}/state", f"{run}/checkpoint")
    return sj.retained_logs(spark, f"{run}/state")


def _ordered(spark, stream, processor, run, name):
    sj.ordered(stream, processor, f"{run}/checkpoint", flush=True)
    return sj.slice_output(spark, f"{run}/state", name)


def stream_quote_consumer_report(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "quote-consumer")
    proc = sj.consumer_report_processor(f"{run}/state", "quotes.>")
    return _ordered(spark, _messages(spark, folder), proc, run, "reports")


def stream_value_update_consumer_report(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "value-consumer")
    proc = sj.consumer_report_processor(f"{run}/state", "mvupdates", log_consumed=True)
    return _ordered(spark, _messages(spark, folder), proc, run, "reports")


def stream_throughput_by_key(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "throughput-by-key")
    proc = sj.throughput_by_key_processor(f"{run}/state")
    return _ordered(spark, _messages(spark, folder), proc, run, "reports")


def _outcomes(spark, folder):
    return sj.outcomes_stream(spark, _source(folder, "publish_outcomes"))


def stream_delivery_throughput(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "delivery-throughput")
    proc = sj.delivery_throughput_processor(f"{run}/state")
    return _ordered(spark, _outcomes(spark, folder), proc, run, "reports")


def stream_delivery_errors(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "delivery-errors")
    proc = sj.delivery_errors_processor(f"{run}/state")
    return _ordered(spark, _outcomes(spark, folder), proc, run, "errors")


def stream_valuation_job(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "valuation")
    proc = sj.valuation_processor(f"{run}/state", "per_symbol")
    return _ordered(spark, _messages(spark, folder), proc, run, "values")


def stream_valuation_job_last_tick(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, "valuation-last-tick")
    proc = sj.valuation_processor(f"{run}/state", "last_tick")
    return _ordered(spark, _messages(spark, folder), proc, run, "values")


def stream_live_service(spark: SparkSession, folder: str, after_seq: int | None = None) -> DataFrame:
    """Texts of both continuous jobs, started together on a running bus.

    Without ``after_seq`` the service starts midway through the log.
    """
    if after_seq is None:
        low, high = spark.read.parquet(table_path(folder, "message_log")).agg(F.min("seq"), F.max("seq")).first()
        after_seq = 0 if low is None else (low + high) // 2
    run = _run(spark, "live-service")
    sj.live_service(spark, _source(folder, "message_log"), run, after_seq, available_now=True, flush=True)
    ticks = sj.slice_output(spark, f"{run}/conflation/job", "ticks").select(
        F.lit("conflation").alias("job"), F.col("window_end").alias("ts"), "seq", "text")
    values = sj.slice_output(spark, f"{run}/valuation/job", "values")
    return ticks.unionByName(values.select(F.lit("valuation").alias("job"), "ts", "seq", "text"))


def stream_printed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Everything the running jobs print: positions as they arrive, ticks as their windows close."""
    run = _run(spark, "printed")
    sj.print_positions(_messages(spark, folder), f"{run}/positions", f"{run}/positions-checkpoint")
    ticks = _ordered(spark, _messages(spark, folder), sj.conflation_processor(f"{run}/state"), run, "ticks")
    positions = spark.read.parquet(f"{run}/positions").select(F.lit("position").alias("kind"), "seq", "text")
    return positions.unionByName(ticks.select(F.lit("tick").alias("kind"), "seq", "text"))
