"""Batch jobs from landed tables to output folders.

Each job is a function of input DataFrames returning its result DataFrame.
Where a job publishes or stores something, it takes the target folder as an
argument, writes there, and returns what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.subjects import matches
from tickbook.functions.text import delivery_error_text, delivery_rate_text, quote_text
from tickbook.operators import (balances, conflate, corrections, counters, parse, profit, quality, render,
                                routing, valuation)
from tickbook.sources import lines as line_sources
from tickbook.sources.messages import decoded_copies, read_messages
from tickbook.session import work_folder
from tickbook.sources.sinks import write_messages, write_table

CONFLATION_SECONDS = 10
VALUATION_SECONDS = 1
VALUE_LOG_LIMIT = routing.LOG_LIMITS["MVSTR"]
TICK_COLUMNS = ["symbol", "window_start", "window_end", "price", "seq"]


def conflation_job(log: DataFrame, output: str | None = None,
                   width_seconds: float = CONFLATION_SECONDS) -> DataFrame:
    """The quote conflation job: log → valid quotes → ticks every 10 s → text.

    Invalid messages are dropped silently; redelivered copies count once.
    Rows: symbol, window_start, window_end, price, seq, text. With ``output``
    the rendered ticks are written there.
    """
    quotes = parse.parse_quotes(decoded_copies(
        log, where=matches(F.col("subject"), parse.QUOTE_SUBSCRIPTION)))
    ticks = conflate.conflate_quotes(quotes, width_seconds)
    result = ticks.select(*TICK_COLUMNS, quote_text(F.col("symbol"), F.col("price")).alias("text"))
    return write_table(result, output) if output else result


def _quotes_and_positions(log: DataFrame):
    """Quotes (copies kept, for conflation) and de-duplicated positions.

    Each comes from its own subject-filtered read of the log; the filters
    reach the Parquet scan. Quotes feed only the conflation, which copies do
    not change, so they skip the de-duplication shuffle.
    """
    quotes = parse.parse_quotes(decoded_copies(
        log, where=matches(F.col("subject"), parse.QUOTE_SUBSCRIPTION)))
    positions = parse.parse_positions(read_messages(
        log, where=F.col("subject") == F.lit(parse.POSITIONS_SUBJECT)))
    return quotes, positions


def valuation_inputs(log: DataFrame, width_seconds: float = VALUATION_SECONDS
                     ) -> tuple[DataFrame, DataFrame]:
    """Ticks and positions from one scan of the log, each checkpointed once.

    The tick table and the position table are written once as Parquet under
    the session's shared checkpoint folder and read back, so the valuation
    joins that read them several times never repeat the log's scan and
    de-duplication shuffle, and a lost executor costs a re-read, not a
    recomputation from the log.
    """
    spark = log.sparkSession
    quotes, positions = _quotes_and_positions(log)
    ticks = conflate.conflate_quotes(quotes, width_seconds)
    folder = work_folder(spark, "valuation-inputs", unique=True)
    return write_table(ticks, f"{folder}/ticks"), write_table(positions, f"{folder}/positions")


def market_values(log: DataFrame, quote_scope: str = "per_symbol") -> DataFrame:
    """The market value feed; where each position stands among the ticks is stored, as both kinds of values need it."""
    ticks, positions = valuation_inputs(log)
    folder = work_folder(log.sparkSession, "placed-positions", unique=True)
    return valuation.market_values(ticks, write_table(valuation.among_ticks(ticks, positions), folder), quote_scope)


def owner_balances(log: DataFrame, window_seconds: float = balances.WINDOW_SECONDS) -> DataFrame:
    """Each owner's total market value at the end of every window in which it changed."""
    ticks, positions = valuation_inputs(log)
    # a holder at any tick of a window is still one at the window's last tick
    updates = valuation.feed(valuation.revalue_on_quote(balances.last_ticks(ticks, window_seconds), positions),
                             valuation.value_on_position(ticks, positions))
    folder = work_folder(log.sparkSession, "owner-balances", unique=True)
    return balances.owner_balances(write_table(balances.last_values(updates, window_seconds), folder), window_seconds)


def profit_and_loss(log: DataFrame) -> DataFrame:
    """What moved each holding's value, summed up where the values of a run of ticks arise."""
    ticks, positions = valuation_inputs(log)
    on_ticks = profit.runs_of_values(valuation.values_per_run(*valuation.quote_runs(ticks, positions)))
    return profit.moved_values(on_ticks.unionByName(profit.single_updates(valuation.value_on_position(ticks, positions))))


def late_value_corrections(log: DataFrame, late_seconds: float = quality.DEFAULT_LATE_SECONDS,
                           width_seconds: float = VALUATION_SECONDS) -> DataFrame:
    """Market values to retract and to add because messages arrived late.

    Compares the feed over the messages that were on time with the feed over
    all messages, where late messages can have changed it: on ticks that changed,
    while a late position is in force, and for arriving positions.
    """
    folder = work_folder(log.sparkSession, "late-value-corrections", unique=True)
    keys = write_table(read_messages(log).select("seq", "ts", "subject"), f"{folder}/keys")
    late = write_table(quality.late_messages(keys, late_seconds).select("seq"), f"{folder}/late")
    quotes, positions = corrections.touched_by(late, *_quotes_and_positions(log))
    quotes, positions = write_table(quotes, f"{folder}/quotes"), write_table(positions, f"{folder}/positions")

    def ticks(name: str, quotes: DataFrame) -> DataFrame:
        return write_table(conflate.conflate_quotes(quotes, width_seconds), f"{folder}/{name}-ticks")

    on_time = write_table(positions.join(late, "seq", "left_anti"), f"{folder}/live-positions")
    live, full = ticks("live", quotes.join(late, "seq", "left_anti")), ticks("full", quotes)
    changed = write_table(corrections.changed_ticks(live, full), f"{folder}/changed-ticks")
    tick = ["symbol", "window_end"]
    amounts = write_table(corrections.with_amount_without_late(positions, late), f"{folder}/amounts")
    runs, numbered = (write_table(df, f"{folder}/{name}") for name, df in
                      zip(("runs", "numbered"), valuation.quote_runs(full.join(changed, tick, "left_anti"), amounts), strict=True))

    def in_doubt(ticks: DataFrame, positions: DataFrame, on_other_ticks: DataFrame) -> DataFrame:
        on_changed = valuation.revalue_on_quote(ticks.join(changed, tick, "left_semi"), positions)
        return valuation.feed(on_changed.unionByName(on_other_ticks), valuation.value_on_position(ticks, positions))

    before, after = corrections.changed_holdings(runs, numbered)
    return corrections.feed_changes(in_doubt(live, on_time, before), in_doubt(full, positions, after))


def valuation_job(log: DataFrame, quote_scope: str = "per_symbol",
                  value_log: str | None = None, positions_out: str | None = None,
                  keep: int = VALUE_LOG_LIMIT, width_seconds: float = VALUATION_SECONDS,
                  output: str | None = None) -> DataFrame:
    """The market value job: log → quotes and positions → values → published texts.

    Quotes come from subjects matching ``quotes.>``, positions from
    ``positions``; quotes are conflated per second. Rows are the market value
    feed with its text, computed when they are read from stored runs of ticks, so
    the job stores no more rows than it reads. With ``output`` the rows themselves
    are stored there. With ``value_log`` the texts are published as value-update
    messages into that folder, keeping the newest ``keep``; with
    ``positions_out`` the printed form of every parsed position is written.
    """
    ticks, positions = valuation_inputs(log, width_seconds)
    folder = work_folder(log.sparkSession, "valuation-runs", unique=True)
    placed = write_table(valuation.among_ticks(ticks, positions), f"{folder}/placed")
    runs, numbered = (write_table(df, f"{folder}/{name}") for name, df in
                      zip(("runs", "ticks"), valuation.quote_runs(ticks, placed), strict=True))
    arrivals = write_table(valuation.value_arrivals(ticks, placed, quote_scope), f"{folder}/arrivals")

    def values(where=None) -> DataFrame:
        parts = (numbered, arrivals) if where is None else (numbered.where(where), arrivals.where(where))
        return valuation.feed_with_text(runs, *parts)

    result = write_table(values(), output) if output else values()
    if positions_out:
        write_table(render.format_positions(positions), positions_out)
    if value_log:
        newest = write_table(values(valuation.newest_since(runs, numbered, keep)), f"{folder}/newest")
        publish_values(newest, value_log, keep)
    return result


def publish_values(values_with_text: DataFrame, value_log: str,
                   keep: int = VALUE_LOG_LIMIT) -> DataFrame:
    """Publish value texts as ``mvupdates`` messages, keeping the newest ``keep``."""
    msgs = write_messages(values_with_text).withColumn("stream", F.lit("MVSTR"))
    kept = routing.newest_per_key(msgs, "stream", {"MVSTR": keep}).drop("stream")
    return write_table(kept, value_log)


def value_uploaded_lines(quote_lines: DataFrame, position_lines: DataFrame,
                         width_seconds: float = VALUATION_SECONDS) -> DataFrame:
    """The market value feed computed from uploaded lines instead of the bus.

    Ticks and positions are stored once, since the valuation reads them several times.
    """
    quotes = parse.parse_quotes(line_sources.ingest_quote_lines(quote_lines))
    positions = parse.parse_positions(line_sources.ingest_position_lines(position_lines))
    folder = work_folder(quote_lines.sparkSession, "uploaded-lines", unique=True)
    ticks = write_table(conflate.conflate_quotes(quotes, width_seconds), f"{folder}/ticks")
    return valuation.market_values(ticks, write_table(positions, f"{folder}/positions"), "per_symbol")


def line_publish_counts(ingested: DataFrame, stored_pattern: str) -> DataFrame:
    """One row: lines, not_published (no payload), not_stored (subject not stored)."""
    return ingested.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("payload").isNull().cast("long")).alias("not_published"),
        F.sum((F.col("payload").isNotNull()
               & ~matches(F.col("subject"), stored_pattern)).cast("long")).alias("not_stored"),
    )


def quote_line_publish_job(lines: DataFrame, quotes_log: str | None = None,
                           keep: int = routing.LOG_LIMITS["QUOTES"],
                           counts_out: str | None = None) -> DataFrame:
    """Publish uploaded quote lines to the quotes log, which keeps the newest ``keep``.

    Lines without a price are not published; published messages whose
    subject is not ``quotes.*`` are not stored. Prices are not checked.
    """
    ingested = line_sources.ingest_quote_lines(lines)
    if counts_out:
        write_table(line_publish_counts(ingested, routing.LOG_SUBJECTS["QUOTES"]), counts_out)
    stored = (ingested.where(F.col("payload").isNotNull())
              .where(matches(F.col("subject"), routing.LOG_SUBJECTS["QUOTES"]))
              .withColumn("stream", F.lit("QUOTES")))
    kept = routing.newest_per_key(stored, "stream", {"QUOTES": keep}).drop("stream")
    kept = kept.select("seq", "ts", "subject", "payload")
    return write_table(kept, quotes_log) if quotes_log else kept


def position_line_publish_job(lines: DataFrame, positions_log: str | None = None,
                              keep: int = routing.LOG_LIMITS["POSITIONS"]) -> DataFrame:
    """Publish every uploaded position line, unchecked, to the positions log."""
    msgs = line_sources.ingest_position_lines(lines).withColumn("stream", F.lit("POSITIONS"))
    kept = routing.newest_per_key(msgs, "stream", {"POSITIONS": keep})
    kept = kept.select("seq", "ts", "subject", "payload")
    return write_table(kept, positions_log) if positions_log else kept


def quote_consumer_report(log: DataFrame, block: int = counters.DEFAULT_BLOCK) -> DataFrame:
    """Rate reports over every message on a quote subject, valid or not, with text."""
    msgs = read_messages(log, where=matches(F.col("subject"), parse.QUOTE_SUBSCRIPTION))
    return render.with_rate_text(counters.throughput(msgs, block))


def value_update_consumer_report(log: DataFrame, block: int = counters.DEFAULT_BLOCK,
                                 consumed_out: str | None = None) -> DataFrame:
    """Rate reports over value-update messages, with text; optionally log each update."""
    msgs = read_messages(log, where=F.col("subject") == F.lit(parse.VALUE_UPDATES_SUBJECT))
    if consumed_out:
        write_table(msgs.select("seq", "ts", "payload"), consumed_out)
    return render.with_rate_text(counters.throughput(msgs, block))


def delivery_report(outcomes: DataFrame, block: int = counters.DEFAULT_BLOCK) -> DataFrame:
    """Per writer, the completion counter's log lines: rate lines and error lines."""
    rates = counters.delivery_throughput(outcomes, block, with_end_ts=True).select(
        "writer", F.lit("rate").alias("kind"), F.col("last_seq").alias("seq"),
        F.col("end_ts").alias("ts"),
        delivery_rate_text(F.col("n"), F.col("elapsed_ms"), F.col("per_second")).alias("text"))
    errors = counters.delivery_errors(outcomes).select(
        "writer", F.lit("error").alias("kind"), "seq", "ts",
        delivery_error_text(F.col("error"), F.col("total_errors")).alias("text"))
    return rates.unionByName(errors)


def newest_messages(log: DataFrame, limits: dict | None = None) -> DataFrame:
    """The messages each log keeps, reading only payloads recent enough to be among them."""
    recent = read_messages(log, where=routing.retained_since(log, limits))
    return routing.retain_latest(routing.route_messages(recent), limits)


def log_retention_job(log: DataFrame, output: str | None = None,
                      limits: dict | None = None) -> DataFrame:
    """Split the bus into the three logs and keep each log's newest messages.

    With ``output`` each log is written to its own ``stream=<LOG>`` partition.
    """
    kept = newest_messages(log, limits)
    return write_table(kept, output, ["stream"]) if output else kept
