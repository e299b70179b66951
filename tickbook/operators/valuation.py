"""Valuation: market values of holdings as ticks and positions arrive.

Two events emit a market value ``amount * price`` (an unrounded double; NaN
and infinities propagate):

* a tick revalues every current holder of its symbol, at the tick's window end;
* an arriving position is valued at the latest earlier tick of its symbol.

Both follow from the place of each position among its symbol's ticks. A position
is in force for a run of consecutive ticks, however much time lies between them,
and meets them in blocks of numbered ticks: what a join compares depends on the
number of ticks, never on the clock. A hot symbol is spread over its blocks, and
adaptive execution may still broadcast a small side or split a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.text import market_value_end, market_value_start
from tickbook.operators.book import position_book
from tickbook.operators.conflate import last_tick_per_window, latest_quotes
from tickbook.operators.ordering import number_in_order, time_bucket, with_next

BLOCK_TICKS = 64
#: A bucket of the busiest symbol has to fit a task's sort, which may spill.
BUCKET_SECONDS = 600
VALUE_COLUMNS = ["owner", "symbol", "amount", "value", "ts", "seq", "trigger"]
FEED_COLUMNS = ["trigger", "owner", "symbol", "amount", "value", "ts", "seq"]


def among_ticks(ticks: DataFrame, positions: DataFrame, bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Positions with the ticks of their symbol up to their time, a tick at equal time included.

    Adds ``passed`` (number of these ticks), ``tick`` (the last one, null if
    there is none) and ``total`` (number of all the symbol's ticks). Events are
    put in order within ``(symbol, bucket)``; earlier buckets add their sums.
    Where several functions here take the same ticks and positions, they can be
    given this result, stored, for the positions; it is then used as it is.
    """
    if "passed" in positions.columns:
        return positions
    event = F.struct("window_end", "seq", "price")
    events = (ticks.select("symbol", F.col("window_end").alias("ts"), event.alias("_tick"))
              .unionByName(positions.select("symbol", "ts", "seq", "owner", "amount"), allowMissingColumns=True)
              .withColumn("_bucket", time_bucket(F.col("ts"), bucket_seconds)))
    buckets = events.groupBy("symbol", "_bucket").agg(F.count("_tick").alias("_n"), F.max("_tick").alias("_latest"))
    symbol = Window.partitionBy("symbol")
    before = symbol.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("symbol", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                             F.max("_latest").over(before).alias("_carried"), F.sum("_n").over(symbol).alias("total"))
    so_far = Window.partitionBy("symbol", "_bucket").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("_n", F.count("_tick").over(so_far)).withColumn("_latest", F.max("_tick").over(so_far))
            .where("_tick is null").join(buckets, ["symbol", "_bucket"])
            .select("seq", "ts", "owner", "symbol", "amount", (F.col("_before") + F.col("_n")).alias("passed"),
                    F.coalesce("_latest", "_carried").alias("tick"), "total"))


def _holding_blocks(placed: DataFrame, bucket_seconds: float) -> DataFrame:
    """A row for each position and block of ticks that meets it in force.

    The position is in force from tick ``passed`` to before tick ``until``,
    counted from 0. One that is replaced before the next tick has no row.
    """
    followed = with_next(placed.select("seq", "ts", "owner", "symbol", "amount", "passed", "total"),
                         ["owner", "symbol"], "passed", "_next", bucket_seconds)
    block = F.expr(f"sequence(passed div {BLOCK_TICKS}, (until - 1) div {BLOCK_TICKS})")
    return (followed.withColumn("until", F.coalesce("_next", "total")).where("passed < until")
            .select("owner", "symbol", "amount", "passed", "until", F.explode(block).alias("_block")))


def quote_runs(ticks: DataFrame, positions: DataFrame,
               bucket_seconds: float = BUCKET_SECONDS) -> tuple[DataFrame, DataFrame]:
    """What :func:`value_runs` needs to value holdings on ticks: runs of ticks, and the ticks.

    Runs have one row for up to 64 values. Ticks have their ``number``, counted
    from 0 per symbol.
    """
    held = _holding_blocks(among_ticks(ticks, positions, bucket_seconds), bucket_seconds)
    numbered = number_in_order(ticks.select("symbol", F.col("window_end").alias("ts"), "seq", "price"),
                               ["symbol"], "number", bucket_seconds)
    numbered = numbered.withColumn("number", F.col("number") - 1)
    return held, numbered.withColumn("_block", F.expr(f"number div {BLOCK_TICKS}"))


def _run_keys(runs: DataFrame) -> list[str]:
    """Ticks are numbered per symbol, and in stored slices of a stream anew in each one."""
    return [c for c in ("slice", "symbol") if c in runs.columns] + ["_block"]


def value_runs(runs: DataFrame, numbered: DataFrame, **per_run: Column) -> DataFrame:
    """One value for each tick of each run of :func:`quote_runs`.

    Far more rows come out than go in, so both tables are spread over all
    shuffle partitions, however small they are. ``per_run`` are further columns,
    computed once for all values of a run.
    """
    keys = _run_keys(runs)
    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = (runs.repartition(tasks, *keys).withColumns(per_run).join(numbered.repartition(tasks, *keys), keys)
              .where("passed <= number and number < until"))
    return joined.select(
        "owner", "symbol", "amount",
        (F.col("amount") * F.col("price")).alias("value"),
        "ts", "seq",
        F.lit("quote").alias("trigger"),
        *per_run,
    )


def values_per_run(runs: DataFrame, numbered: DataFrame) -> DataFrame:
    """The values of :func:`value_runs` with one row for each run.

    ``values`` holds them in order of time, ``ts`` and ``seq`` are those of the
    first one. What only needs sums over a holding's values never has to shuffle
    the values themselves.
    """
    keys = _run_keys(runs)
    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = F.sort_array(F.collect_list(F.struct("number", "ts", "seq", "price")))
    blocks = numbered.repartition(tasks, *keys).groupBy(*keys).agg(in_order.alias("_ticks"))
    blocks = blocks.select(*keys, F.col("_ticks.price").alias("_prices"), F.col("_ticks.ts").alias("_ts"), F.col("_ticks.seq").alias("_seq"))
    first = F.expr(f"cast(greatest(passed - _block * {BLOCK_TICKS}, 0) as int)")
    end = F.expr(f"cast(least(until - _block * {BLOCK_TICKS}, {BLOCK_TICKS}) as int)")
    amount = F.col("amount")
    return (runs.repartition(tasks, *keys).join(blocks, keys)
            .select("owner", "symbol", F.transform(F.slice("_prices", first + 1, end - first), lambda price: amount * price).alias("values"),
                    F.get("_ts", first).alias("ts"), F.get("_seq", first).alias("seq")))


def newest_since(runs: DataFrame, numbered: DataFrame, keep: int, bucket_seconds: float = 60) -> Column:
    """A condition on ``ts`` that holds for the newest ``keep`` updates, and for few others.

    Values are counted per block of ticks without computing them. Where there are
    fewer than ``keep`` the condition holds for all.
    """
    keys = _run_keys(runs)
    met = F.expr(f"least(until, (_block + 1) * {BLOCK_TICKS}) - greatest(passed, _block * {BLOCK_TICKS})")
    values = runs.groupBy(*keys).agg(F.sum(met).alias("_n"))
    starts = numbered.groupBy(*keys).agg(F.min("ts").alias("ts"))
    counts = values.join(starts, keys).groupBy(time_bucket(F.col("ts"), bucket_seconds).alias("_bucket")).agg(F.sum("_n").alias("_n"))
    enough = counts.withColumn("_newer", F.sum("_n").over(Window.orderBy(F.desc("_bucket")))).where(F.col("_newer") >= keep)
    since = enough.agg(F.max("_bucket")).first()[0]
    return F.lit(True) if since is None else F.col("ts") >= F.timestamp_micros(F.lit(since * int(bucket_seconds * 1_000_000)))


def revalue_on_quote(ticks: DataFrame, positions: DataFrame,
                     bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """For every tick, one value per current holder of the tick's symbol.

    The position in force at a tick ending at ``e`` is the pair's latest
    position with ``ts < e``, so at equal time a tick sees the old amount.
    Zero amounts still produce rows; a tick with no holder produces none.
    """
    return value_runs(*quote_runs(ticks, positions, bucket_seconds))


def _valued_on_arrival(placed: DataFrame) -> DataFrame:
    return placed.where("tick is not null").select(
        "owner", "symbol", "amount",
        (F.col("amount") * F.col("tick.price")).alias("value"),
        "ts", "seq",
        F.lit("position").alias("trigger"),
    )


def value_on_position(ticks: DataFrame, positions: DataFrame,
                      bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Each position valued at its symbol's tick with the greatest ``window_end <= ts``.

    Positions before their symbol's first tick produce nothing. At equal time
    the tick counts as earlier.
    """
    return _valued_on_arrival(among_ticks(ticks, positions, bucket_seconds))


def arrivals_per_tick(ticks: DataFrame, positions: DataFrame,
                      bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """How many positions :func:`value_on_position` values at each tick: (symbol, window_end, n)."""
    placed = among_ticks(ticks, positions, bucket_seconds).where("tick is not null")
    return placed.groupBy("symbol", F.col("tick.window_end").alias("window_end")).agg(F.count(F.lit(1)).alias("n"))


def value_on_position_last_tick(ticks: DataFrame, positions: DataFrame,
                                bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Positions valued only when the single remembered tick is for their symbol.

    The remembered tick at time ``t`` is the latest tick over all symbols with
    ``window_end <= t``, greatest ``(window_end, seq)`` first. Every row here
    also appears, with the same value, in :func:`value_on_position`.
    """
    slot = last_tick_per_window(ticks).select("symbol", F.col("window_end").alias("ts"), "seq")
    slot = with_next(slot, [], "ts", "_replaced", bucket_seconds).select(
        "symbol", F.col("ts").alias("_since"), "_replaced")
    placed = among_ticks(ticks, positions, bucket_seconds).withColumn("_since", F.col("tick.window_end"))
    return _valued_on_arrival(placed.join(slot, ["symbol", "_since"]).where("_replaced is null or ts < _replaced"))


def market_values(ticks: DataFrame, positions: DataFrame, quote_scope: str = "per_symbol",
                  bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """The full update feed: values on ticks plus values on arriving positions.

    ``quote_scope`` is ``per_symbol`` (an arriving position uses its own
    symbol's latest tick) or ``last_tick`` (only the single latest tick over
    all symbols is remembered, so a position is valued on arrival only when
    that tick is for its symbol). Duplicates are kept.
    """
    on_quote = revalue_on_quote(ticks, positions, bucket_seconds)
    return feed(on_quote, value_arrivals(ticks, positions, quote_scope, bucket_seconds))


def value_arrivals(ticks: DataFrame, positions: DataFrame, quote_scope: str = "per_symbol",
                   bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Values of arriving positions in the given ``quote_scope``."""
    if quote_scope == "per_symbol":
        return value_on_position(ticks, positions, bucket_seconds)
    if quote_scope == "last_tick":
        return value_on_position_last_tick(ticks, positions, bucket_seconds)
    raise ValueError(f"unknown quote_scope {quote_scope!r}")


def feed(on_quote: DataFrame, on_position: DataFrame) -> DataFrame:
    """Both kinds of values as one update feed."""
    return on_quote.select(*FEED_COLUMNS).unionByName(on_position.select(*FEED_COLUMNS))


def feed_with_text(runs: DataFrame, numbered: DataFrame, on_position: DataFrame) -> DataFrame:
    """The update feed with the published ``text`` of each value, from what :func:`quote_runs` gives.

    The part of the text that all values of a run share is rendered once.
    """
    start = market_value_start(F.col("owner"), F.col("symbol"), F.col("amount"))
    return (value_runs(runs, numbered, _start=start).select(*FEED_COLUMNS, "_start")
            .unionByName(on_position.select(*FEED_COLUMNS, start.alias("_start")))
            .select(*FEED_COLUMNS, market_value_end(F.col("_start"), F.col("value")).alias("text")))


def current_holding_values(positions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every current holding valued at its symbol's latest tick.

    Holdings whose symbol never ticked are left out; zero amounts are kept.
    """
    book = position_book(positions)
    last = latest_quotes(ticks).select("symbol", "price", F.col("window_end").alias("price_ts"))
    return book.join(last, "symbol").select(
        "owner", "symbol", "amount", "price", "price_ts",
        (F.col("amount") * F.col("price")).alias("value"))
