"""Find and redact personal data with generated candidates and boosted trees.

Patterns with high recall propose spans that may overlap. E-mail and IP
addresses, payment cards and phone numbers of known form count as they are.
Further candidates are scored by gradient-boosted trees on their format and
context, and so are the shorter spans between groups of digits inside a longer
run, such as a card number before its expiry date. The trees learn from all candidates of known form in the table, which
the forms' own rules (digit counts, check digits, ranges) label, and a threshold
calibrated on a part kept out of training selects what is redacted. Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.llm import boosting

#: Known forms in the order in which spans with one start are listed. Repeated groups are possessive, as Java matches others by
#: recursion, and runs are tried from their first character only, so that long texts of digits need neither stack nor time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators of further candidates: spelled-out e-mail addresses, and long numbers with any separators.
GENERATORS = {
    "address": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]+)++",
    "number": r"[+(]?[0-9][0-9\x20().-]{5,}[0-9]",
}
KINDS = [*FORMS, *GENERATORS]
#: Where a group of digits begins inside a run.
_GROUP = r"(?<=[0-9\x20).-])(?=[+(][0-9])|(?<=[\x20).-])(?=[0-9])"
#: Numbers that may begin there and end with a group: cards in the groups in which they are printed, and phone numbers with the usual numbers of digits first.
_PARTS = [("card", r"^([0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5})(?![0-9])"),
          ("card", r"^([0-9]{4}(?:[\x20-][0-9]{4}){3}[\x20-][0-9]{3})(?![0-9])"),
          *(("phone", rf"^(\+[0-9](?:[\x20().-]*[0-9]){{{n - 1}}})(?![0-9])") for n in (11, 12, 10, 13, 14, 15)),
          ("local", r"^(\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4})(?![0-9])")]
_MOST_DIGITS = 19
PRECISION = 0.95
_CUE = r"(tel|phone|call|mobile|fax|contact|mail|write|card|account|number|passport)[^a-z0-9]*$"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _check_digit_holds(digits: Column) -> Column:
    """Luhn's rule: every second digit from the right counts double, as the sum of its digits."""
    n = F.length(digits)
    total = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda acc, i: acc + F.when(
        (n - i) % 2 == 1, (lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2))(F.substr(digits, i, F.lit(1)).cast("int"))
    ).otherwise(F.substr(digits, i, F.lit(1)).cast("int")))
    return total % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    """The rule that a match of a known form must meet."""
    n = F.length(_digits(text))
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda part: part.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])$"))
    if kind == "card":
        return F.when(n.between(14, 19), _check_digit_holds(_digits(text))).otherwise(False)
    if kind == "phone":
        return n.between(10, 15)
    return F.lit(True)


def _features(text: Column, before: Column, after: Column, inside: Column) -> list[Column]:
    """Format and context of a candidate as small integers; ``inside`` tells how much longer its run is."""
    n = F.length(_digits(text))
    marks = F.length(F.regexp_replace(text, "[A-Za-z0-9]", ""))
    return [
        F.when(n < 7, 0).when(n < 10, 1).when(n < 13, 2).when(n < 17, 3).otherwise(4),
        F.when(marks == 0, 0).when(marks < 3, 1).when(marks < 5, 2).otherwise(3),
        text.rlike("@|[(\\[]at[)\\]]").cast("int"),
        F.lower(before).rlike(_CUE).cast("int"),
        (before.rlike("[A-Za-z0-9]$") | after.rlike("^[A-Za-z0-9]")).cast("int"),
        inside,
    ]


_WITHIN = ["digits", "marks", "mail", "cue", "attached", "inside"]


def _matches(kind: str, text: Column) -> Column:
    """All matches of a kind: their order, the characters before each since the last, their text and context."""
    pattern = F.lit({**FORMS, **GENERATORS}[kind])
    pieces = F.split(text, {**FORMS, **GENERATORS}[kind], -1)
    return F.filter(F.zip_with(
        F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), pieces, lambda m, piece: F.struct(m.alias("text"), F.length(piece).alias("gap"), F.right(piece, F.lit(24)).alias("before"))),
        F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), lambda piece: F.left(piece, F.lit(1))),
        lambda m, after: F.struct(m["text"].alias("text"), m["gap"].alias("gap"), m["before"].alias("before"), after.alias("after"))), lambda m: m["text"].isNotNull())


def _groups(run: Column) -> Column:
    """The groups of digits of a run, each with the marks after it and the numbers that begin there and are shorter than the run."""
    def numbers(b: Column, i: Column) -> Column:
        def found(ahead: Column) -> Column:
            options = F.filter(F.array(*(F.struct(F.lit(form).alias("form"), F.regexp_extract(ahead, pattern, 1).alias("text")) for form, pattern in _PARTS)),
                               lambda o: (o["text"] != "") & (F.length(o["text"]) < b["size"]))
            return F.transform(options, lambda o: F.struct(
                o["form"].alias("form"), o["text"].alias("text"), F.when(i == 0, run["before"]).otherwise(F.get(b["groups"], i - 1)).alias("before"),
                F.coalesce(F.nullif(F.substr(ahead, F.length(o["text"]) + 1, F.lit(1)), F.lit("")), run["after"]).alias("after"),
                F.when(b["digits"] - F.length(_digits(o["text"])) <= _MOST_DIGITS, 1).otherwise(2).alias("inside"),
                F.when(o["form"] == "card", _let(_digits(o["text"]), _check_digit_holds)).otherwise(True).alias("valid")))

        return _let(F.array_join(F.slice(b["groups"], i + 1, F.lit(_MOST_DIGITS)), ""), found)

    parts = F.struct(F.split(run["text"], _GROUP, -1).alias("groups"), F.length(run["text"]).alias("size"), F.length(_digits(run["text"])).alias("digits"))
    return _let(parts, lambda b: F.transform(b["groups"], lambda g, i: F.struct(g.alias("text"), numbers(b, i).alias("numbers"))))


def _may_hold(text: Column) -> Column:
    return text.rlike("[0-9@]") | text.contains("(at)") | text.contains("[at]")


def train(docs: DataFrame, precision: float = PRECISION) -> boosting.BoostedTrees:
    """Fit the trees to all candidates of ``docs`` that have a known form."""
    counts = None
    texts = docs.select("text").where(_may_hold(F.col("text")))

    def candidate(m: Column, inside: Column) -> Column:
        return F.struct(*(m[c].alias(c) for c in ("text", "before", "after")), inside.alias("inside"))

    runs = _matches("number", F.col("text"))
    shorter = F.flatten(F.transform(runs, lambda m: F.flatten(F.transform(_groups(m), lambda g: F.transform(F.filter(g["numbers"], lambda o: o["form"] != "local"), lambda o: candidate(o, o["inside"]))))))
    whole = F.transform(F.concat(_matches("address", F.col("text")), runs), lambda m: candidate(m, F.lit(0)))
    found = texts.select(F.pmod(F.xxhash64("text"), F.lit(4)).alias("fold"), F.explode(F.concat(whole, shorter)).alias("m"))
    known = F.lit(False)
    valid = F.lit(False)
    for kind, pattern in FORMS.items():
        has_form = F.col("m.text").rlike(f"^(?:{pattern})$")
        known, valid = known | has_form, valid | (has_form & _valid(kind, F.col("m.text")))
    counts = (found.where(known).select("fold", valid.alias("valid"), *(f.alias(n) for f, n in zip(_features(*(F.col(f"m.{c}") for c in ("text", "before", "after", "inside"))), _WITHIN, strict=True)))
              .groupBy(*_WITHIN).agg(*(F.count_if((F.col("valid") == good) & ((F.col("fold") == 0) == check)).alias(f"n{good}{check}") for check in (False, True) for good in (True, False)))
              .orderBy(*_WITHIN).collect())
    table = np.array([list(r) for r in counts], np.int64).reshape(-1, len(_WITHIN) + 4)
    return boosting.fit(table[:, :len(_WITHIN)], *table[:, len(_WITHIN):].T.astype(float), precision=precision)


def _selected(kind: str, match: Column, model: boosting.BoostedTrees) -> Column:
    if kind in FORMS:
        return _valid(kind, match["text"])
    if not model.trees or model.accept_from == float("inf"):
        return F.lit(False)
    return _accepted(match, F.lit(0), model)


def _accepted(match: Column, inside: Column, model: boosting.BoostedTrees) -> Column:
    return _let(F.array(*_features(match["text"], match["before"], match["after"], inside)),
                lambda f: boosting.score(model, [F.get(f, F.lit(k)) for k in range(len(_WITHIN))])) >= model.accept_from


def _spans(run: Column, model: boosting.BoostedTrees) -> Column:
    """A run of digits cut into pieces (text, span), where ``span`` characters from the piece's start on are personal data."""
    whole = F.array(F.struct(run["text"].alias("text"), F.length(run["text"]).alias("span")))
    if not model.trees or model.accept_from == float("inf"):
        return F.transform(whole, lambda p: F.struct(p["text"].alias("text"), F.lit(0).alias("span")))

    def first(g: Column) -> Column:
        return F.get(F.filter(g["numbers"], lambda o: o["valid"] & _accepted(o, o["inside"], model)), F.lit(0))

    chosen = F.transform(_groups(run), lambda g: _let(first(g), lambda o: F.struct(
        g["text"].alias("text"), F.coalesce(F.length(o["text"]), F.lit(0)).alias("span"), F.coalesce(o["form"] != "local", F.lit(False)).alias("known"))))
    # a part of known form is more exact than the run; the run is more than a local number in it
    return _let(chosen, lambda c: F.when(~F.exists(c, lambda p: p["known"]) & _selected("number", run, model), whole)
                .otherwise(F.transform(c, lambda p: F.struct(p["text"].alias("text"), p["span"].alias("span")))))


def _redacted(pieces: Column) -> Column:
    """The text of a run with its personal data replaced."""
    def piece(b: Column, p: Column, i: Column) -> Column:
        first = F.greatest(i - _MOST_DIGITS, F.lit(0))
        earlier = F.slice(b, first + 1, i - first)
        reach = F.aggregate(earlier, F.lit(0), lambda left, q: F.greatest(left, q["span"], F.lit(0)) - F.length(q["text"]))
        return _let(F.greatest(reach, F.lit(0)), lambda left: F.concat(
            F.when((left == 0) & (p["span"] > 0), "[NUMBER]").otherwise(""), F.substr(p["text"], F.greatest(left, p["span"]) + 1)))

    return _let(pieces, lambda b: F.array_join(F.transform(b, lambda p, i: piece(b, p, i)), ""))


def _replaced(text: Column, kind: str, model: boosting.BoostedTrees, mark: Callable[[Column], Column]) -> Column:
    """``text`` with the selected matches of a kind replaced by their marks."""
    pattern = {**FORMS, **GENERATORS}[kind]
    kept = F.transform(_matches(kind, text), lambda m: _redacted(_spans(m, model)) if kind == "number" else F.when(_selected(kind, m, model), mark(m)).otherwise(m["text"]))
    joined = F.array_join(F.zip_with(F.split(text, pattern, -1), kept, lambda piece, m: F.concat(piece, F.coalesce(m, F.lit("")))), "")
    return F.when(_may_hold(text) & text.rlike(pattern), joined).otherwise(text)


def find_personal_data(docs: DataFrame, model: boosting.BoostedTrees | None = None) -> DataFrame:
    """Find personal data in every text of ``docs``.

    Returns for each row ``doc_id``; the numbers ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone`` of known forms; ``base_sha256`` of their spans;
    and ``spans``, all spans as ``kind:start:end`` in code points, by start and
    kind, joined by commas. Further spans are of kind ``address`` or ``number``
    and don't overlap those of known form; a ``number`` may be a part of a longer
    run of digits. Null and empty texts have none;
    repeated rows are searched one by one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = model or train(docs)
    none = F.lit(None).cast("array<struct<kind:int,at:int,gap:int,size:int,span:int,chosen:boolean>>")
    docs = docs.withColumn("rest", F.col("text"))
    for kind in FORMS:
        docs = docs.withColumn("rest", _replaced(F.col("rest"), kind, model, lambda m: F.repeat(F.lit("|"), F.length(m["text"]))))

    def listed(k: int, kind: str) -> Column:
        if kind == "number":
            pieces = F.flatten(F.transform(_matches(kind, F.col("rest")), lambda m: F.transform(_spans(m, model), lambda p, i: F.struct(
                F.when(i == 0, m["gap"]).otherwise(0).alias("gap"), F.length(p["text"]).alias("size"), p["span"].alias("span")))))
            return F.transform(pieces, lambda p, i: F.struct(F.lit(k).alias("kind"), i.alias("at"), p["gap"].alias("gap"), p["size"].alias("size"), p["span"].alias("span"), (p["span"] > 0).alias("chosen")))
        return F.transform(_matches(kind, F.col("text")), lambda m, i: F.struct(
            F.lit(k).alias("kind"), i.alias("at"), m["gap"].alias("gap"), F.length(m["text"]).alias("size"), F.length(m["text"]).alias("span"), F.coalesce(_selected(kind, m, model), F.lit(False)).alias("chosen")))

    matches = F.when(_may_hold(F.col("text")), F.concat(*(listed(k, kind) for k, kind in enumerate(KINDS)))).otherwise(none)
    rows = docs.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", F.explode_outer(matches).alias("m")).select("row", "doc_id", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).withColumn("start", F.col("end") - F.col("size")).withColumn("end", F.col("start") + F.col("span"))
    rows = rows.withColumn("base", F.col("chosen") & (F.col("kind") < len(FORMS)))
    in_text = Window.partitionBy("row").orderBy("start")
    last_end = F.max(F.when(F.col("base"), F.col("end"))).over(in_text.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    next_start = F.min(F.when(F.col("base"), F.col("start"))).over(in_text.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    free = (F.coalesce(last_end, F.lit(-1)) <= F.col("start")) & (F.coalesce(next_start, F.col("end")) >= F.col("end"))
    # a number inside another is no further one
    around = F.max(F.when(F.col("chosen") & (F.col("kind") == KINDS.index("number")), F.col("end"))).over(in_text.rangeBetween(Window.unboundedPreceding, -1))
    inner = (F.col("kind") == KINDS.index("number")) & (F.coalesce(around, F.lit(-1)) >= F.col("end"))
    rows = rows.withColumn("chosen", F.col("chosen") & (F.col("base") | (free & ~inner)))
    label = F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1), "start", "end")
    span = F.struct("start", "kind", label.alias("label"))
    texts = rows.groupBy("row", "doc_id").agg(
        *(F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{kind}") for k, kind in enumerate(FORMS)),
        F.array_sort(F.collect_list(F.when(F.col("base"), span))).alias("known"), F.array_sort(F.collect_list(F.when(F.col("chosen"), span))).alias("all"))
    return texts.select("doc_id", *(f"n_{kind}" for kind in FORMS), F.sha2(F.array_join("known.label", ","), 256).alias("base_sha256"), F.array_join("all.label", ",").alias("spans"))


def redact_personal_data(docs: DataFrame, model: boosting.BoostedTrees | None = None) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Texts without any, and all other columns, stay as they are.
    """
    model = model or train(docs)

    for kind in KINDS:
        if kind in FORMS or model.accept_from < float("inf"):
            docs = docs.withColumn("text", _replaced(F.col("text"), kind, model, lambda m, kind=kind: F.lit(f"[{kind.upper()}]")))
    return docs
