"""Subject patterns and subject parts.

Subjects are dot-separated tokens. A subscription pattern is a dot-separated
list of tokens where a literal token matches itself exactly, ``*`` matches one
or more characters other than a dot, and ``>`` (last token only) matches one or
more characters of any kind. The whole subject must be consumed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def pattern_regex(pattern: str) -> str:
    """Java regular expression equivalent to a subscription pattern."""
    tokens = pattern.split(".")
    out = []
    for i, tok in enumerate(tokens):
        if tok == "*":
            out.append(r"[^.]+")
        elif tok == ">":
            if i != len(tokens) - 1:
                raise ValueError(f"'>' may only be the last token: {pattern!r}")
            out.append(r".+")
        else:
            if tok == "" or "*" in tok or ">" in tok:
                raise ValueError(f"bad token {tok!r} in pattern {pattern!r}")
            out.append(re.escape(tok))
    return r"(?s)\A" + r"\.".join(out) + r"\z"


def literal_prefix(pattern: str) -> str:
    """The leading literal part of a pattern, including its final dot."""
    tokens = pattern.split(".")
    lead = []
    for tok in tokens:
        if tok in ("*", ">"):
            return ".".join(lead) + "."
        lead.append(tok)
    return pattern


def matches(subject: Column, pattern: str) -> Column:
    """True when ``subject`` matches ``pattern``.

    Literal patterns become an equality and wildcard patterns a ``startswith``
    on their literal prefix plus a regular expression, so that Parquet scans
    receive a pushed-down filter in both cases.
    """
    if "*" not in pattern.split(".") and ">" not in pattern.split("."):
        pattern_regex(pattern)
        return subject == F.lit(pattern)
    prefix = literal_prefix(pattern)
    cond = subject.rlike(pattern_regex(pattern))
    if prefix and prefix != ".":
        cond = subject.startswith(prefix) & cond
    return cond


def strip_trailing(col: Column, char: str) -> Column:
    """Remove every trailing ``char`` (Java's split drops trailing empty parts)."""
    return F.rtrim(col, F.lit(char))


def split_java(col: Column, char: str) -> Column:
    """Split on every ``char`` after dropping trailing separators."""
    return F.split(strip_trailing(col, char), re.escape(char), -1)
