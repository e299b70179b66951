"""Text renderings of quotes, positions, market values and rate reports.

Doubles render as Java's ``Double.toString`` does: the shortest decimal that
reads back to the same double with at least one digit after the point, plain
when 0.001 <= |x| < 10^7 and in ``E`` notation otherwise. Spark's
double-to-string cast produces that text, except that Java before version 19
gives some numbers in ``E`` notation too many digits; those are shortened here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(col: Column) -> Column:
    """Shortest round-trip text of a double (``6.0``, ``2.0E23``, ``NaN``)."""
    size = F.abs(col)
    # An array's function keeps the rare case out of the code compiled for every row, which runs fast only while short.
    return F.when((size >= 0.001) & (size < 1e7), col.cast("string")).otherwise(F.transform(F.array(col), _any_text)[0])


def _any_text(number: Column) -> Column:
    text = number.cast("string")
    # rounding what is rounded already may miss the double that rounding down still reaches
    candidates = [c for digits in (14, 15, 16) for c in (
        F.format_string(f"%.{digits}E", number), F.regexp_replace(text, rf"(\.\d{{{digits}}})\d+", "$1"))]
    shorter = [F.when(c.cast("double") == number, F.regexp_replace(c, r"(\.[0-9]+?)0*E\+?(-?)0*", "$1E$2"))
               for c in candidates]
    return F.when(text.contains("E"), F.coalesce(*shorter, text)).otherwise(text)


def market_value_text(owner: Column, symbol: Column, amount: Column, value: Column) -> Column:
    """``MarketValue{owner='o', symbol='s', amount='a', value=v}``; amount quoted."""
    return market_value_end(market_value_start(owner, symbol, amount), value)


def market_value_start(owner: Column, symbol: Column, amount: Column) -> Column:
    """The text of a market value up to the value itself."""
    return F.concat(
        F.lit("MarketValue{owner='"), owner,
        F.lit("', symbol='"), symbol,
        F.lit("', amount='"), double_text(amount),
        F.lit("', value="),
    )


def market_value_end(start: Column, value: Column) -> Column:
    """The whole text of a market value, from its :func:`market_value_start`."""
    return F.concat(start, double_text(value), F.lit("}"))


def position_text(owner: Column, symbol: Column, amount: Column) -> Column:
    """``Position{owner='o', symbol='s', amount=a}``; amount unquoted."""
    return F.concat(
        F.lit("Position{owner='"), owner,
        F.lit("', symbol='"), symbol,
        F.lit("', amount="), double_text(amount),
        F.lit("}"),
    )


def quote_text(symbol: Column, price: Column) -> Column:
    """``windowed -> Quote{symbol='s', price=p}``, the conflation job's line."""
    return F.concat(
        F.lit("windowed -> Quote{symbol='"), symbol,
        F.lit("', price="), double_text(price),
        F.lit("}"),
    )


def rate_text(n: Column, elapsed_ms: Column, per_second: Column, label: str = "quotes") -> Column:
    """``<n> quotes in <ms> ms - <rate> per second`` with six decimals.

    Java's ``%f`` rounds half up and prints ``Infinity`` for an infinite rate;
    ``format_string`` goes through the same formatter. The reported text says
    "quotes" whatever was counted; ``label`` changes the word for log lines
    of other counters (publishes, consumed messages).
    """
    word = label.replace("%", "%%")
    return F.format_string(f"%d {word} in %d ms - %f per second", n, elapsed_ms, per_second)


def delivery_rate_text(n: Column, elapsed_ms: Column, per_second: Column) -> Column:
    """``<n> publish futures completed is <ms> ms - <rate> per second``."""
    return F.concat(
        n.cast("string"), F.lit(" publish futures completed is "),
        elapsed_ms.cast("string"), F.lit(" ms - "),
        double_text(per_second), F.lit(" per second"),
    )


def delivery_error_text(error: Column, total_errors: Column) -> Column:
    """``error <message> total errors <n>``."""
    return F.concat(F.lit("error "), error, F.lit(" total errors "), total_errors.cast("string"))
