"""Validation and parsing of quote, position and value-update messages.

Quotes arrive on ``quotes.<SYMBOL>`` with a price as payload; positions on
``positions`` with payload ``owner,symbol,amount``. Invalid messages are
dropped silently by the parsers, and reported with the first failed check by
the reject operators, so that valid and rejected rows partition the input.
All checks are column expressions evaluated in whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions import numbers, subjects
from tickbook.sources.messages import decoded_with_validity

QUOTE_SUBSCRIPTION = "quotes.>"
POSITIONS_SUBJECT = "positions"
VALUE_UPDATES_SUBJECT = "mvupdates"


def quote_subject_ok(subject: Column) -> Column:
    """The subject, trailing dots removed, has exactly two dot-separated parts."""
    return subject.rlike(r"\A[^.]*\.[^.]+\.*\z")


def quote_symbol(subject: Column) -> Column:
    """Second part of a subject that :func:`quote_subject_ok` holds for, case kept."""
    return F.substring_index(subjects.strip_trailing(subject, "."), ".", -1)


def _position_fields(payload: Column) -> Column:
    return subjects.split_java(payload, ",")


def position_fields_ok(payload: Column) -> Column:
    """Exactly three comma-separated fields once trailing empty ones are dropped."""
    return F.size(_position_fields(payload)) == 3


def valid_quotes(messages: DataFrame) -> DataFrame:
    """Quote messages with a two-part subject and a numeric payload.

    ``messages`` are decoded messages; only subjects matching ``quotes.>``
    are considered. Columns are unchanged.
    """
    return (messages
            .where(subjects.matches(F.col("subject"), QUOTE_SUBSCRIPTION))
            .where(quote_subject_ok(F.col("subject")) & numbers.is_number(F.col("payload"))))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """(seq, ts, symbol, price) for every valid quote message."""
    return valid_quotes(messages).select(
        "seq", "ts",
        quote_symbol(F.col("subject")).alias("symbol"),
        numbers.number_value(F.col("payload")).alias("price"),
    )


def valid_positions(messages: DataFrame) -> DataFrame:
    """Messages on ``positions`` whose payload is ``owner,symbol,<number>``.

    No quoting or trimming of fields: ``"a,x",b,1`` has four fields; a trailing
    run of commas is ignored (``a,b,1,,`` passes). Columns are unchanged.
    """
    payload = F.col("payload")
    return (messages
            .where(F.col("subject") == F.lit(POSITIONS_SUBJECT))
            .where(payload.isNotNull() & position_fields_ok(payload)
                   & numbers.is_number(F.get(_position_fields(payload), 2))))


def parse_positions(messages: DataFrame) -> DataFrame:
    """(seq, ts, owner, symbol, amount) for every valid position message.

    Owner and symbol are kept exactly as written. A position replaces the
    previous amount of its (owner, symbol); it is not a trade.
    """
    fields = _position_fields(F.col("payload"))
    return valid_positions(messages).select(
        "seq", "ts",
        F.get(fields, 0).alias("owner"),
        F.get(fields, 1).alias("symbol"),
        numbers.number_value(F.get(fields, 2)).alias("amount"),
    )


def reject_quotes(checked: DataFrame) -> DataFrame:
    """Failed quote messages from decoded messages carrying ``utf8_ok``.

    Reasons, in order: ``subject`` (not two parts), ``null`` (no payload),
    ``encoding`` (bytes not valid UTF-8), ``number`` (payload not a number).
    """
    msgs = checked.where(subjects.matches(F.col("subject"), QUOTE_SUBSCRIPTION))
    subject_ok = quote_subject_ok(F.col("subject"))
    payload = F.col("payload")
    reason = (F.when(~subject_ok, "subject")
              .when(payload.isNull(), "null")
              .when(~numbers.is_number(payload),
                    F.when(~F.col("utf8_ok"), "encoding").otherwise("number")))
    return (msgs.select("seq", "ts", "subject", "payload", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def quote_rejects(log: DataFrame) -> DataFrame:
    """Quote-subject messages of the raw log that fail validation, with a reason.

    Reads the raw log (the encoding check needs the stored bytes); see
    :func:`reject_quotes` for the reasons.
    """
    return reject_quotes(decoded_with_validity(
        log, subjects.matches(F.col("subject"), QUOTE_SUBSCRIPTION)))


def reject_positions(checked: DataFrame) -> DataFrame:
    """Failed position messages from decoded messages carrying ``utf8_ok``.

    Reasons, in order: ``null``, ``encoding``, ``fields`` (not three fields),
    ``number`` (third field not a number). A row is rejected only when it fails
    the validation of :func:`valid_positions`, so the two are disjoint and
    together cover every message on ``positions``.
    """
    msgs = checked.where(F.col("subject") == F.lit(POSITIONS_SUBJECT))
    payload = F.col("payload")
    fields_ok = position_fields_ok(payload)
    number_ok = numbers.is_number(F.get(_position_fields(payload), 2))
    failed = payload.isNull() | ~fields_ok | ~number_ok
    reason = (F.when(payload.isNull(), "null")
              .when(~F.col("utf8_ok"), "encoding")
              .when(~fields_ok, "fields")
              .otherwise("number"))
    return (msgs.where(failed)
            .select("seq", "ts", "subject", "payload", reason.alias("reason")))


def position_rejects(log: DataFrame) -> DataFrame:
    """Messages of the raw log on ``positions`` that fail validation, with a reason."""
    return reject_positions(decoded_with_validity(
        log, F.col("subject") == F.lit(POSITIONS_SUBJECT)))


def quote_line_rejects(lines: DataFrame, ingested: DataFrame) -> DataFrame:
    """Uploaded quote lines that do not become a valid quote, with a reason.

    ``ingested`` is the result of ingesting ``lines``. Reasons, in order:
    ``price_missing`` (no second field), ``subject`` (not matching
    ``quotes.>`` or not two parts), ``number`` (price not a number).
    """
    subject = F.col("subject")
    payload = F.col("payload")
    subject_ok = subjects.matches(subject, QUOTE_SUBSCRIPTION) & quote_subject_ok(subject)
    reason = (F.when(payload.isNull(), "price_missing")
              .when(~subject_ok, "subject")
              .when(~numbers.is_number(payload), "number"))
    rejected = ingested.select("seq", reason.alias("reason")).where(F.col("reason").isNotNull())
    return (lines.join(rejected, "seq")
            .select("seq", "ts", "line", "reason"))


# Published value-update text: owner, symbol and amount text are captured up to
# the first following separator; the value runs to the closing brace that ends
# the payload.
VALUE_UPDATE_PATTERN = (
    r"(?s)\AMarketValue\{owner='(.*?)', symbol='(.*?)', amount='(.*?)', value=(.*)\}\z"
)


def parse_value_updates(messages: DataFrame) -> DataFrame:
    """Value-update messages read back into (seq, ts, owner, symbol, amount, value).

    Only payloads of exactly the published form qualify, with numeric amount
    and value; anything else, including null, is dropped.
    """
    updates = messages.where(F.col("subject") == F.lit(VALUE_UPDATES_SUBJECT))
    return (with_value_update(updates).where("update is not null")
            .select("seq", "ts", "update.*"))


def with_value_update(rows: DataFrame) -> DataFrame:
    """Add ``update`` (owner, symbol, amount, value) read from the text ``payload``; null if it isn't one."""
    payload = F.col("payload")
    owner, symbol, amount, value = (F.regexp_extract(payload, VALUE_UPDATE_PATTERN, i) for i in range(1, 5))
    amount, value = numbers.to_number(amount), numbers.to_number(value)
    ok = payload.rlike(VALUE_UPDATE_PATTERN) & amount.isNotNull() & value.isNotNull()
    return rows.withColumn("update", F.when(ok, F.struct(
        owner.alias("owner"), symbol.alias("symbol"), amount.alias("amount"), value.alias("value"))))
