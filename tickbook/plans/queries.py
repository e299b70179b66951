"""Table-level queries: each reads the landed tables in ``folder`` and returns a DataFrame.

``folder`` holds ``message_log``, ``quote_lines``, ``position_lines``,
``publish_outcomes`` and ``value_publishes`` as ``<name>.parquet``. Jobs that store results or keep
state write under the shared ``spark.checkpoint.dir``, in a fresh folder per
call. Parameters take the documented defaults of each operator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.subjects import matches
from tickbook.operators import (bars, conflate, counters, failures, parse, quality, routing,
                                staleness, suspects, valuation)
from tickbook.plans import jobs
from tickbook.session import work_folder
from tickbook.sources.messages import decoded_copies, read_messages
from tickbook.sources.sinks import write_messages
from tickbook.sources.tables import (read_lines, read_message_log, read_publish_outcomes,
                                     read_value_publishes, table_path)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_message_log(spark, table_path(folder, "message_log"))


def _messages(spark: SparkSession, folder: str, where=None) -> DataFrame:
    return read_messages(_log(spark, folder), where=where)


def _quotes(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_quotes(_messages(
        spark, folder, matches(F.col("subject"), parse.QUOTE_SUBSCRIPTION)))


def _positions(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_positions(_messages(
        spark, folder, F.col("subject") == F.lit(parse.POSITIONS_SUBJECT)))


def _ticks(spark: SparkSession, folder: str, width_seconds: float = 1.0) -> DataFrame:
    # Conflation keeps the latest quote, which copies do not change.
    quotes = parse.parse_quotes(decoded_copies(
        _log(spark, folder), matches(F.col("subject"), parse.QUOTE_SUBSCRIPTION)))
    return conflate.conflate_quotes(quotes, width_seconds)


def _book_positions(spark: SparkSession, folder: str) -> DataFrame:
    # The book keeps the latest position per pair, which copies do not change.
    return parse.parse_positions(decoded_copies(
        _log(spark, folder), F.col("subject") == F.lit(parse.POSITIONS_SUBJECT)))


def _valuation_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Ticks (1 s) and positions, each computed once and stored.

    The valuation joins read both inputs several times (interval building,
    per-symbol bounds, the joins); materialising them once keeps the log's
    scan and de-duplication shuffle from being repeated per branch.
    """
    return jobs.valuation_inputs(_log(spark, folder))


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return read_publish_outcomes(spark, table_path(folder, "publish_outcomes"))


def _value_publishes(spark: SparkSession, folder: str) -> DataFrame:
    return read_value_publishes(spark, table_path(folder, "value_publishes"))


def _quote_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, table_path(folder, "quote_lines"))


def _position_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, table_path(folder, "position_lines"))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared work folder and read back.

    Used where a job reads the same de-duplicated messages several times
    (numbering, per-bucket counts, block starts): the log's scan and
    de-duplication shuffle then run once.
    """
    from tickbook.sources.sinks import write_table
    return write_table(df, work_folder(spark, name, unique=True))


def _message_keys(spark: SparkSession, folder: str, where=None) -> DataFrame:
    """(seq, ts, subject) of every message, one per seq, stored once."""
    return _stored(spark, _messages(spark, folder, where).select("seq", "ts", "subject"),
                   "message-keys")


def _midpoint(df: DataFrame) -> dt.datetime:
    row = df.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    if row["lo"] is None:
        return dt.datetime(1970, 1, 1)
    return row["lo"] + (row["hi"] - row["lo"]) / 2


# --- messages, routing, retention -------------------------------------------


def filter_subject(spark: SparkSession, folder: str, pattern: str = "quotes.>") -> DataFrame:
    """Messages whose subject matches a subscription pattern (default ``quotes.>``)."""
    return read_messages(_log(spark, folder), where=matches(F.col("subject"), pattern))


def route_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with the log that stores them, written one partition per log."""
    from tickbook.sources.sinks import write_table
    routed = routing.route_messages(_messages(spark, folder))
    return write_table(routed, work_folder(spark, "routed", unique=True), ["stream"]).select(
        "seq", "ts", "subject", "payload", "stream")


def retain_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per log, the newest messages up to its limit."""
    return jobs.newest_messages(_log(spark, folder))


def log_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three logs trimmed to their limits, written partitioned by log."""
    return jobs.log_retention_job(_log(spark, folder),
                                  work_folder(spark, "logs", unique=True))


def dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages stored more than once, with their number of copies."""
    return quality.dedupe_messages(_log(spark, folder))


def late_messages(spark: SparkSession, folder: str, late_seconds: float = 60) -> DataFrame:
    """Messages behind the event-time watermark a live job would hold."""
    return quality.late_messages(_message_keys(spark, folder), late_seconds)


# --- lines -------------------------------------------------------------------


def quote_line_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quote lines published to the quotes log, newest million kept."""
    out = work_folder(spark, "quote-lines", unique=True)
    return jobs.quote_line_publish_job(_quote_lines(spark, folder), f"{out}/log",
                                       counts_out=f"{out}/counts")


def position_line_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Position lines published to the positions log, newest 100,000 kept."""
    return jobs.position_line_publish_job(_position_lines(spark, folder),
                                          work_folder(spark, "position-lines", unique=True))


def value_uploaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The market value feed from uploaded quote and position lines."""
    return jobs.value_uploaded_lines(_quote_lines(spark, folder), _position_lines(spark, folder))


# --- parsing -------------------------------------------------------------------

def valid_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quote messages with a two-part subject and numeric payload."""
    return parse.valid_quotes(_messages(spark, folder, matches(F.col("subject"), "quotes.>")))


def parse_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes: (seq, ts, symbol, price)."""
    return _quotes(spark, folder)


def valid_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Position messages with three fields and a numeric amount."""
    return parse.valid_positions(_messages(
        spark, folder, F.col("subject") == F.lit(parse.POSITIONS_SUBJECT)))


def parse_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Positions: (seq, ts, owner, symbol, amount)."""
    return _positions(spark, folder)


def _quarantine(spark: SparkSession, rejects: DataFrame, name: str) -> DataFrame:
    from tickbook.sources.sinks import write_table
    return write_table(rejects, work_folder(spark, name, unique=True))


def quote_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid quote-subject messages with the first failed check, written to quarantine."""
    return _quarantine(spark, parse.quote_rejects(_log(spark, folder)), "quote-rejects")


def position_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid position messages with the first failed check, written to quarantine."""
    return _quarantine(spark, parse.position_rejects(_log(spark, folder)), "position-rejects")


def parse_value_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Value updates on the bus and in the publish attempts, read back into columns."""
    columns = ["source", "seq", "ts", "owner", "symbol", "amount", "value"]
    consumed = parse.parse_value_updates(_messages(spark, folder, F.col("subject") == F.lit(parse.VALUE_UPDATES_SUBJECT)))
    attempts = failures.read_attempts(_value_publishes(spark, folder)).where("update is not null").select("seq", "ts", "update.*")
    return (consumed.withColumn("source", F.lit("message_log")).select(*columns)
            .unionByName(attempts.withColumn("source", F.lit("value_publishes")).select(*columns)))


# --- conflation, book, valuation -------------------------------------------------

def conflate_quotes(spark: SparkSession, folder: str, width_seconds: float = 1.0) -> DataFrame:
    """Ticks: last quote per symbol per window (1 s by default)."""
    return _ticks(spark, folder, width_seconds)


def latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent tick of every symbol."""
    return conflate.latest_quotes(_ticks(spark, folder))


def latest_tick(spark: SparkSession, folder: str) -> DataFrame:
    """The single most recent tick over all symbols."""
    return conflate.latest_tick(_ticks(spark, folder))


def revalue_on_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Every holder revalued at every tick of its symbol."""
    ticks, positions = _valuation_inputs(spark, folder)
    return valuation.revalue_on_quote(ticks, positions)


def value_on_position(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving positions valued at their symbol's latest earlier tick."""
    ticks, positions = _valuation_inputs(spark, folder)
    return valuation.value_on_position(ticks, positions)


def value_on_position_last_tick(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving positions valued only when the single latest tick is theirs."""
    ticks, positions = _valuation_inputs(spark, folder)
    return valuation.value_on_position_last_tick(ticks, positions)


def market_values(spark: SparkSession, folder: str) -> DataFrame:
    """The full market value update feed (per-symbol quote scope)."""
    return jobs.market_values(_log(spark, folder), "per_symbol")


def market_values_last_tick(spark: SparkSession, folder: str) -> DataFrame:
    """The update feed with the single remembered quote slot."""
    return jobs.market_values(_log(spark, folder), "last_tick")


def current_holding_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every current holding valued at its symbol's latest tick."""
    return valuation.current_holding_values(_book_positions(spark, folder), _ticks(spark, folder))


def owner_balances(spark: SparkSession, folder: str, window_seconds: float = 10) -> DataFrame:
    """Every owner's total market value through the session, per 10 s window with an update."""
    return jobs.owner_balances(_log(spark, folder), window_seconds)


def profit_and_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Per holding, its first and last value and what prices and positions added or took between."""
    return jobs.profit_and_loss(_log(spark, folder))


def suspect_ticks(spark: SparkSession, folder: str, factor: float = suspects.FACTOR) -> DataFrame:
    """Ticks priced far from their symbol's median, with the number of market values each one distorted."""
    ticks, positions = _valuation_inputs(spark, folder)
    found = _stored(spark, suspects.suspect_ticks(ticks, factor), "suspect-ticks")
    return suspects.with_updates(found, ticks, positions)


def late_value_corrections(spark: SparkSession, folder: str, late_seconds: float = 60) -> DataFrame:
    """Published market values that late messages made wrong or missing."""
    return jobs.late_value_corrections(_log(spark, folder), late_seconds)


def price_bars(spark: SparkSession, folder: str, width_seconds: float = 60) -> DataFrame:
    """Open, high, low and close price per symbol and minute."""
    return bars.price_bars(parse_quotes(spark, folder), width_seconds)


def symbol_staleness(spark: SparkSession, folder: str, stale_seconds: float = 60) -> DataFrame:
    """Age of every symbol's last tick (10 s windows) at each window end, and whether holders rely on it."""
    ticks = _stored(spark, _ticks(spark, folder, 10), "staleness-ticks")
    return staleness.symbol_staleness(ticks, _book_positions(spark, folder), 10, stale_seconds)


# --- rendering and publishing -----------------------------------------------------


# --- jobs ---------------------------------------------------------------------------

def conflation_job(spark: SparkSession, folder: str) -> DataFrame:
    """The conflation job: ticks every 10 s with printed text, written out."""
    return jobs.conflation_job(_log(spark, folder), work_folder(spark, "conflation", unique=True))


def valuation_job(spark: SparkSession, folder: str) -> DataFrame:
    """The valuation job, publishing texts to a value log."""
    out = work_folder(spark, "valuation", unique=True)
    return jobs.valuation_job(_log(spark, folder), "per_symbol", f"{out}/value_log", f"{out}/positions")


def valuation_job_last_tick(spark: SparkSession, folder: str) -> DataFrame:
    """The valuation job with the single remembered quote slot."""
    out = work_folder(spark, "valuation-last-tick", unique=True)
    return jobs.valuation_job(_log(spark, folder), "last_tick", f"{out}/value_log", f"{out}/positions")


# --- counters -------------------------------------------------------------------------

def throughput(spark: SparkSession, folder: str, block: int = counters.DEFAULT_BLOCK) -> DataFrame:
    """Rate reports per full block over all messages."""
    return counters.throughput(_message_keys(spark, folder), block)


def throughput_by_key(spark: SparkSession, folder: str,
                      block: int = counters.DEFAULT_BLOCK) -> DataFrame:
    """Rate reports per subject."""
    return counters.throughput_by_key(_message_keys(spark, folder), "subject", block)


def delivery_throughput(spark: SparkSession, folder: str,
                        block: int = counters.DEFAULT_BLOCK) -> DataFrame:
    """Per writer, rate of acknowledged publishes per block."""
    return counters.delivery_throughput(_outcomes(spark, folder), block)


def delivery_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Failed publishes with each writer's running error total."""
    return counters.delivery_errors(_outcomes(spark, folder))


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """The completion counter's rate and error lines per writer."""
    return jobs.delivery_report(_outcomes(spark, folder))


def value_update_consumer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rate reports over value-update messages, with text; each update logged."""
    return jobs.value_update_consumer_report(
        _log(spark, folder), consumed_out=work_folder(spark, "value-updates", unique=True))
