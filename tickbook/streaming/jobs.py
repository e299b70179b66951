"""Streaming jobs: landing, routing, quarantine, conflation, book, counters, valuation.

Sources are folders of Parquet files as the bus and the uploads land them,
read with fixed schemas. Every job has its own checkpoint folder, so a stop
and restart resumes where it left off; sinks are Spark's exactly-once file
sink or ``foreachBatch`` writers that are idempotent per batch.

* Landing, routing, quarantine and line ingestion are stateless apart from
  de-duplication by ``seq`` (copies of a message may arrive in different
  micro-batches) and append every message once.
* The position book upserts each micro-batch into the hash buckets it touches;
  per-log retention appends each micro-batch as a segment and drops old segments.
* Conflation, counters, error totals, valuation and holdings need event-time
  order across micro-batches and run through
  :class:`~tickbook.streaming.ordered.OrderedSlices`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbook.functions.subjects import matches
from tickbook.operators import book as book_ops
from tickbook.operators import corrections, counters, parse, render, routing
from tickbook.operators.valuation import FEED_COLUMNS
from tickbook.sources import lines as line_sources
from tickbook.sources.buckets import read_buckets, upsert
from tickbook.sources.messages import decode_utf8, valid_utf8
from tickbook.sources.segments import append_to_logs, read_logs
from tickbook.sources.sinks import read_state, write_state, write_table
from tickbook.sources.tables import LINES_SCHEMA, MESSAGE_LOG_SCHEMA, PUBLISH_OUTCOMES_SCHEMA, UPLOADS_SCHEMA
from tickbook.streaming import ordered as slices
from tickbook.streaming import steps
from tickbook.streaming.copies import first_copies
from tickbook.streaming.ordered import OrderedSlices

__all__ = ["OrderedSlices", "slice_output"]
DEFAULT_DELAY_SECONDS = 3600


def slice_output(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """Everything that a job's committed slices appended under ``name``."""
    return steps.read_values(spark, state_dir) if name == "values" else slices.slice_output(spark, state_dir, name)


def _stream(spark: SparkSession, schema, source: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def message_stream(spark: SparkSession, source: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw bus log as a stream (seq, ts, subject, payload bytes)."""
    return _stream(spark, MESSAGE_LOG_SCHEMA, source, max_files_per_trigger)


def lines_stream(spark: SparkSession, source: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Uploaded lines as a stream (seq, ts, line)."""
    return _stream(spark, LINES_SCHEMA, source, max_files_per_trigger)


def outcomes_stream(spark: SparkSession, source: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish completions as a stream (seq, ts, writer, acked, error)."""
    return _stream(spark, PUBLISH_OUTCOMES_SCHEMA, source, max_files_per_trigger)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- stateless appends -----------------------------------------------------------

def land_messages(stream: DataFrame, output: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append every message once, decoded, to ``output``."""
    decoded = first_copies(stream).select("seq", "ts", "subject",
                                       decode_utf8(F.col("payload")).alias("payload"))
    return _start(decoded.writeStream.format("parquet").option("path", output)
                  .outputMode("append"), checkpoint, available_now)


def route_messages(stream: DataFrame, output: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append each stored message once to its log's ``stream=<LOG>`` partition."""
    decoded = first_copies(stream).select("seq", "ts", "subject",
                                       decode_utf8(F.col("payload")).alias("payload"))
    routed = routing.route_messages(decoded)
    return _start(routed.writeStream.format("parquet").option("path", output)
                  .partitionBy("stream").outputMode("append"), checkpoint, available_now)


def _checked(stream: DataFrame) -> DataFrame:
    return first_copies(stream).select("seq", "ts", "subject",
                                    decode_utf8(F.col("payload")).alias("payload"),
                                    valid_utf8(F.col("payload")).alias("utf8_ok"))


def quote_rejects(stream: DataFrame, output: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append invalid quote messages, with reasons, to a quarantine folder."""
    return _start(parse.reject_quotes(_checked(stream)).writeStream.format("parquet")
                  .option("path", output).outputMode("append"), checkpoint, available_now)


def position_rejects(stream: DataFrame, output: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append invalid position messages, with reasons, to a quarantine folder."""
    return _start(parse.reject_positions(_checked(stream)).writeStream.format("parquet")
                  .option("path", output).outputMode("append"), checkpoint, available_now)


def ingest_quote_lines(stream: DataFrame, output: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append quote lines as quote messages as upload files arrive."""
    return _start(line_sources.ingest_quote_lines(stream).writeStream.format("parquet")
                  .option("path", output).outputMode("append"), checkpoint, available_now)


def ingest_position_lines(stream: DataFrame, output: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append position lines as position messages as upload files arrive."""
    return _start(line_sources.ingest_position_lines(stream).writeStream.format("parquet")
                  .option("path", output).outputMode("append"), checkpoint, available_now)


def print_positions(stream: DataFrame, output: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append the printed form of every parsed position once, as it arrives."""
    messages = first_copies(stream.where(F.col("subject") == F.lit(parse.POSITIONS_SUBJECT))).select(
        "seq", "ts", "subject", decode_utf8(F.col("payload")).alias("payload"))
    printed = render.format_positions(parse.parse_positions(messages))
    return _start(printed.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint, available_now)


def position_book(stream: DataFrame, state_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep the book table current: each micro-batch is upserted by (owner, symbol).

    A position older than the stored one for its pair, by ``(ts, seq)``, does
    not overwrite it. Only the hash buckets that a batch touches are written
    again, and a state file names the files of all buckets (see
    :func:`stored_book`); a replayed batch writes a new attempt and one already
    committed is skipped.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = read_state(spark, state_dir) or {"version": 0, "batch_id": -1, "book": {}}
        if batch_id <= state["batch_id"]:
            return
        msgs = batch.select("seq", "ts", "subject", decode_utf8(F.col("payload")).alias("payload"))
        incoming = book_ops.position_book(parse.parse_positions(msgs)).persist()
        book = upsert(spark, state["book"], incoming, ["owner", "symbol"], book_ops.merge_into_book, f"{state_dir}/book", f"b{batch_id}")
        incoming.unpersist()
        write_state(spark, state_dir, {"version": state["version"] + 1, "batch_id": batch_id, "book": book})

    relevant = stream.where(F.col("subject") == F.lit(parse.POSITIONS_SUBJECT))
    return _start(relevant.writeStream.foreachBatch(merge), checkpoint, available_now)


def stored_book(spark: SparkSession, state_dir: str) -> DataFrame:
    """The book as :func:`position_book` last committed it."""
    return read_buckets(spark, (read_state(spark, state_dir) or {}).get("book", {}), steps.BOOK_SCHEMA)


def log_retention(stream: DataFrame, state_dir: str, checkpoint: str,
                  limits: Mapping[str, int] | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Keep the three logs trimmed: each micro-batch appends a segment, and old segments are dropped.

    Until a segment is dropped, a log holds more than its limit; :func:`retained_logs`
    reads the newest messages only.
    """
    limits = dict(routing.LOG_LIMITS if limits is None else limits)

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = read_state(spark, state_dir) or {"version": 0, "batch_id": -1, "logs": {}}
        if batch_id <= state["batch_id"]:
            return
        msgs = batch.select("seq", "ts", "subject", decode_utf8(F.col("payload")).alias("payload"))
        logs = append_to_logs(state["logs"], routing.route_messages(msgs), limits, f"{state_dir}/logs", f"b{batch_id}")
        write_state(spark, state_dir, {"version": state["version"] + 1, "batch_id": batch_id, "logs": logs, "limits": limits})

    return _start(first_copies(stream).writeStream.foreachBatch(append), checkpoint, available_now)


def retained_logs(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest messages of each log, up to its limit, as :func:`log_retention` last committed them."""
    state = read_state(spark, state_dir) or {"logs": {}, "limits": {}}
    return routing.retain_latest(read_logs(spark, state["logs"]), state["limits"] or routing.LOG_LIMITS)


# --- event-time ordered slices ---------------------------------------------------------

def ordered(stream: DataFrame, processor: OrderedSlices, checkpoint: str,
            available_now: bool = True, flush: bool = False) -> StreamingQuery:
    """Run ``processor`` over ``stream``; ``flush`` releases the rest when input ends.

    When the run ends, the number of rows dropped as late so far is logged.
    """
    query = _start(stream.writeStream.foreachBatch(processor), checkpoint, available_now)
    if available_now:
        if flush:
            processor.flush(stream.sparkSession)
        processor.report_late_rows(stream.sparkSession)
    return query


def window_release(width_seconds: float):
    """Release time of a message: quotes wait for the end of their window."""
    return lambda: F.when(matches(F.col("subject"), parse.QUOTE_SUBSCRIPTION),
                          steps.window_end_us(width_seconds)).otherwise(F.unix_micros("ts"))


def conflation_processor(state_dir: str, delay_seconds: float = DEFAULT_DELAY_SECONDS,
                         width_seconds: float = 10, console: bool = False) -> OrderedSlices:
    """The conflation job: ticks every ``width_seconds`` with their text, in the output ``ticks``.

    A window's ticks are appended once the greatest ``ts`` of the whole bus has
    passed its end by the allowance; until then each micro-batch leaves one quote
    per symbol and window. Messages later than that are dropped and counted in the
    durable state (``late_rows``). ``console`` also prints the ticks.
    """
    return OrderedSlices(state_dir, delay_seconds, steps.quotes_and_positions(width_seconds, with_positions=False),
                         steps.conflation_step(width_seconds, console), window_release(width_seconds))


def consumer_report_processor(state_dir: str, subject_pattern: str,
                              block: int = counters.DEFAULT_BLOCK,
                              delay_seconds: float = DEFAULT_DELAY_SECONDS,
                              log_consumed: bool = False) -> OrderedSlices:
    """Rate reports with text over messages whose subject matches ``subject_pattern``.

    With ``log_consumed`` every consumed message is also appended, decoded,
    to the ``consumed`` output.
    """
    payload = [decode_utf8(F.col("payload")).alias("payload")] if log_consumed else []

    def consumed(rows):
        return rows.where(matches(F.col("subject"), subject_pattern)).select("seq", "ts", "subject", *payload, "_time")

    def once(released):
        return released.dropDuplicates(["seq"])

    step = steps.counter_step(lambda r: once(r).select("ts", "seq"), [], block, "reports",
                              with_text=True)
    if log_consumed:
        step = steps.logged(step, once, "consumed")
    return OrderedSlices(state_dir, delay_seconds, consumed, step)


def throughput_by_key_processor(state_dir: str, block: int = counters.DEFAULT_BLOCK,
                                delay_seconds: float = DEFAULT_DELAY_SECONDS) -> OrderedSlices:
    """Per-subject rate reports, counters carried across micro-batches."""
    def counted(released):
        return released.dropDuplicates(["seq"])
    return OrderedSlices(state_dir, delay_seconds, lambda rows: rows.select("subject", "ts", "seq", "_time"),
                         steps.counter_step(counted, ["subject"], block, "reports"))


def delivery_throughput_processor(state_dir: str, block: int = counters.DEFAULT_BLOCK,
                                  delay_seconds: float = DEFAULT_DELAY_SECONDS) -> OrderedSlices:
    """Per-writer rate of acknowledged publishes; the clock starts at any completion."""
    def counted(released):
        return released.where(F.col("acked")).select("writer", "ts", "seq")

    def clock(released):
        return released.select("writer", "ts", "seq")
    return OrderedSlices(state_dir, delay_seconds, lambda rows: rows.select("writer", "ts", "seq", "acked", "_time"),
                         steps.counter_step(counted, ["writer"], block, "reports", clock))


def delivery_errors_processor(state_dir: str,
                              delay_seconds: float = DEFAULT_DELAY_SECONDS) -> OrderedSlices:
    """Failed publishes with running per-writer totals kept in durable state."""
    return OrderedSlices(state_dir, delay_seconds, lambda rows: rows.where(~F.col("acked")), steps.delivery_errors_step())


def valuation_processor(state_dir: str, quote_scope: str = "per_symbol",
                        delay_seconds: float = DEFAULT_DELAY_SECONDS,
                        width_seconds: float = 1.0) -> OrderedSlices:
    """The valuation job over released slices: quotes by closed window, positions by time.

    Values with their texts go to the output ``values``, and the texts to a value
    log, of which :func:`value_log` gives the newest messages.
    """
    return OrderedSlices(state_dir, delay_seconds, steps.quotes_and_positions(width_seconds),
                         steps.valuation_step(quote_scope, width_seconds), window_release(width_seconds))


def value_uploads(spark: SparkSession, source: str, folder: str, available_now: bool = True,
                  delay_seconds: float = DEFAULT_DELAY_SECONDS,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Value holdings from uploaded quote and position lines as their files arrive in ``source``.

    ``folder`` keeps the job's cursor, state and output; :func:`uploaded_values`
    reads its feed. A job that was stopped goes on where it was when it is
    started again with the same folder. With ``available_now`` the run ends with
    the last file and closes the windows still open.
    """
    processor = valuation_processor(f"{folder}/job", delay_seconds=delay_seconds)
    stream = _stream(spark, UPLOADS_SCHEMA, source, max_files_per_trigger)
    query = _start(stream.writeStream.foreachBatch(lambda lines, batch_id: processor(line_sources.upload_messages(lines), batch_id)),
                   f"{folder}/checkpoint", available_now)
    if available_now:
        processor.flush(spark)
        processor.report_late_rows(spark)
    return query


def uploaded_values(spark: SparkSession, folder: str) -> DataFrame:
    """The market value feed that :func:`value_uploads` has written."""
    return slice_output(spark, f"{folder}/job", "values").select(*FEED_COLUMNS)


def compare_uploaded_values(spark: SparkSession, scratch: str, **folders: str) -> DataFrame:
    """Each distinct update in the feeds of several runs of :func:`value_uploads`, and how often it stands in each.

    The feeds are compared as they are stored, in runs of ticks. The ticks of all
    feeds go to ``scratch``, which must not exist.
    """
    runs, ticks, arrivals = (dict(zip(folders, tables, strict=True)) for tables in zip(
        *(steps.read_value_parts(spark, f"{folder}/job") for folder in folders.values()), strict=True))
    common = write_table(corrections.common_ticks(**ticks), scratch)
    return corrections.count_in_runs(common, **runs).unionByName(corrections.count_in_feeds(**arrivals))


def value_log(spark: SparkSession, state_dir: str, keep: int = steps.VALUE_LOG_LIMIT) -> DataFrame:
    """The newest ``keep`` messages that a valuation job has published."""
    return steps.read_value_log(spark, read_state(spark, state_dir)["op"]["value_log"], keep)


def holdings_processor(state_dir: str, delay_seconds: float = DEFAULT_DELAY_SECONDS,
                       width_seconds: float = 1.0) -> OrderedSlices:
    """Book and last ticks, kept current; :func:`steps.current_holdings` values the holdings."""
    return OrderedSlices(state_dir, delay_seconds, steps.quotes_and_positions(width_seconds),
                         steps.holdings_step(width_seconds), window_release(width_seconds))


# --- both jobs on a running bus ------------------------------------------------------------

def start_position(spark: SparkSession, state_dir: str, newest: Callable[[], int | None]) -> int:
    """The ``seq`` after which a service reads: ``newest()`` at its first start, and the same ever after."""
    state = read_state(spark, state_dir)
    if state is None:
        state = {"version": 1, "after_seq": newest() or 0}
        write_state(spark, state_dir, state)
    return state["after_seq"]


def newest_seq(spark: SparkSession, source: str) -> int | None:
    """The greatest ``seq`` on the bus."""
    return spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(source).agg(F.max("seq")).first()[0]


def live_service(spark: SparkSession, source: str, folder: str, after_seq: int | None = None,
                 delay_seconds: float = DEFAULT_DELAY_SECONDS, console: bool = False,
                 available_now: bool = False, flush: bool = False,
                 max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start conflation and valuation together, both from new messages only.

    Only messages with a ``seq`` above a start position count: ``after_seq``, or
    the greatest ``seq`` on the bus when the service first starts. The position is
    kept in ``folder``, as are each job's own cursor, state and output, so a
    restart resumes both where they stopped. Texts are in the output ``ticks`` of
    ``<folder>/conflation/job`` and the value log of ``<folder>/valuation/job``;
    ``console`` also prints the ticks.
    """
    after = start_position(spark, f"{folder}/start", lambda: newest_seq(spark, source) if after_seq is None else after_seq)
    processors = {"conflation": conflation_processor(f"{folder}/conflation/job", delay_seconds, console=console),
                  "valuation": valuation_processor(f"{folder}/valuation/job", delay_seconds=delay_seconds)}
    queries = []
    for job, processor in processors.items():
        new = message_stream(spark, source, max_files_per_trigger).where(F.col("seq") > after)
        writer = new.writeStream.foreachBatch(processor).option("checkpointLocation", f"{folder}/{job}/checkpoint")
        queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
    if available_now:
        for query, processor in zip(queries, processors.values(), strict=True):
            query.awaitTermination()
            if flush:
                processor.flush(spark)
            processor.report_late_rows(spark)
    return queries
