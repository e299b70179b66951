"""Number recognition for message payloads and text fields.

A payload is a number when, after removing leading and trailing characters at
or below U+0020, it follows the grammar of Java's ``Double.valueOf``: an
optional sign, then ``NaN`` or ``Infinity`` in exactly that case, a decimal
literal with an optional exponent, or a hexadecimal literal with a binary
exponent; the last two may end in one of ``f F d D``. Everything else (``nan``,
``inf``, ``1_000``, ``0x10``, full-width digits, the empty string) is not a
number, even where Spark's own cast would accept it.

Recognition is a single JVM-side regular expression; the value then comes from
Spark's string-to-double cast, which for strings of this grammar yields the
nearest double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, stripped from both ends before parsing.
LOW_CHARS = "".join(chr(c) for c in range(0x21))

_DIGITS = "[0-9]+"
_HEX = "[0-9a-fA-F]"
# Java floating-point literal grammar, anchored to the whole (trimmed) text.
NUMBER_PATTERN = (
    r"\A[+-]?(?:NaN|Infinity|(?:"
    r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?" + _DIGITS + r")?"
    r"|0[xX](?:" + _HEX + r"+\.?" + _HEX + r"*|\." + _HEX + r"+)[pP][+-]?" + _DIGITS
    + r")[fFdD]?)\z"
)


def trim_low(col: Column) -> Column:
    """Remove characters at or below U+0020 from both ends."""
    return F.trim(col, F.lit(LOW_CHARS))


def is_number(text: Column) -> Column:
    """True when ``text`` is a number; false for null."""
    return F.coalesce(trim_low(text).rlike(NUMBER_PATTERN), F.lit(False))


def number_value(text: Column) -> Column:
    """The double value of ``text`` that :func:`is_number` holds for."""
    return trim_low(text).try_cast("double")


def to_number(text: Column) -> Column:
    """The double value of ``text``, or null when it is not a number."""
    return F.when(trim_low(text).rlike(NUMBER_PATTERN), number_value(text))
