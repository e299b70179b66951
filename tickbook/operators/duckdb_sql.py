"""Equivalent DuckDB SQL for operators whose result SQL can state.

Each constant is one SELECT over the landed tables registered as views under
their names (``message_log``, ``quote_lines``, ``position_lines``,
``publish_outcomes``). The test suite runs them in DuckDB and compares the
rows with the Spark operators. They restate each operator's rules in plain
SQL, without the partitioning devices the Spark plans use for scale.

DuckDB cannot repair invalid UTF-8, so ``messages`` here decodes invalid
payloads to NULL. That never changes a quote (such a payload is never a
number) and changes a position only if its owner or symbol holds invalid
bytes.
"""

from __future__ import annotations

LOW = r"[\x00-\x20]"
NUMBER_RE = (
    r"[+-]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)"
)


def _trim(x: str) -> str:
    return (f"regexp_replace(regexp_replace({x}, '\\A{LOW}+', ''), "
            f"'{LOW}+\\z', '')")


def is_number_sql(x: str) -> str:
    """SQL predicate: ``x`` is a number in Java's literal grammar."""
    return f"coalesce(regexp_full_match({_trim(x)}, '{NUMBER_RE}'), false)"


def number_sql(x: str) -> str:
    """SQL value of ``x`` as a double, NULL when it is not a number."""
    t = _trim(x)
    hexnum = (
        f"((CASE WHEN starts_with({t}, '-') THEN -1.0 ELSE 1.0 END) * "
        f"(coalesce(('0x' || nullif(regexp_extract({t}, '0[xX]([0-9a-fA-F]*)', 1), ''))::BIGINT, 0)"
        f" + coalesce(('0x' || nullif(regexp_extract({t}, '0[xX][0-9a-fA-F]*\\.([0-9a-fA-F]*)', 1), ''))::BIGINT, 0)"
        f" / pow(16, length(regexp_extract({t}, '0[xX][0-9a-fA-F]*\\.([0-9a-fA-F]*)', 1))))"
        f" * pow(2, regexp_extract({t}, '[pP]([+-]?[0-9]+)', 1)::INT))"
    )
    return (f"(CASE WHEN NOT {is_number_sql(x)} THEN NULL "
            f"WHEN regexp_full_match({t}, '[+-]?0[xX].*') THEN {hexnum} "
            f"ELSE try_cast(regexp_replace({t}, '[fFdD]\\z', '') AS DOUBLE) END)")


def _window_start(ts: str, width_us: int) -> str:
    return f"({ts} - to_microseconds(epoch_us({ts}) % {width_us}))"


MESSAGES_CTE = """messages AS (
  SELECT seq, ts, subject, try(decode(payload)) AS payload
  FROM (SELECT seq, ts, subject, any_value(payload) AS payload
        FROM message_log GROUP BY seq, ts, subject))"""

QUOTE_PARTS = r"string_split(regexp_replace(subject, '\.+\z', ''), '.')"
POSITION_FIELDS = r"string_split(regexp_replace(payload, ',+\z', ''), ',')"

QUOTES_CTE = f"""quotes AS (
  SELECT seq, ts, {QUOTE_PARTS}[2] AS symbol, {number_sql('payload')} AS price
  FROM messages
  WHERE regexp_full_match(subject, '(?s)quotes\\..+')
    AND len({QUOTE_PARTS}) = 2 AND {is_number_sql('payload')})"""

POSITIONS_CTE = f"""positions AS (
  SELECT seq, ts, {POSITION_FIELDS}[1] AS owner, {POSITION_FIELDS}[2] AS symbol,
         {number_sql(POSITION_FIELDS + '[3]')} AS amount
  FROM messages
  WHERE subject = 'positions' AND payload IS NOT NULL
    AND len({POSITION_FIELDS}) = 3 AND {is_number_sql(POSITION_FIELDS + '[3]')})"""


def ticks_cte(width_us: int = 1_000_000) -> str:
    start = _window_start("ts", width_us)
    return f"""ticks AS (
  SELECT symbol, {start} AS window_start,
         {start} + to_microseconds({width_us}) AS window_end,
         arg_max(price, (ts, seq)) AS price, arg_max(seq, (ts, seq)) AS seq
  FROM quotes GROUP BY symbol, {start})"""


BASE = f"WITH {MESSAGES_CTE},\n{QUOTES_CTE},\n{POSITIONS_CTE},\n{ticks_cte()}"

PARSED_QUOTES_SQL = f"WITH {MESSAGES_CTE},\n{QUOTES_CTE}\nSELECT seq, ts, symbol, price FROM quotes"

PARSED_POSITIONS_SQL = (f"WITH {MESSAGES_CTE},\n{POSITIONS_CTE}\n"
                        "SELECT seq, ts, owner, symbol, amount FROM positions")

TICKS_SQL = f"{BASE}\nSELECT symbol, window_start, window_end, price, seq FROM ticks"

TEN_SECOND_TICKS_SQL = (
    f"WITH {MESSAGES_CTE},\n{QUOTES_CTE},\n{ticks_cte(10_000_000)}\n"
    "SELECT symbol, window_start, window_end, price, seq FROM ticks")

PRICE_BARS_SQL = f"""WITH {MESSAGES_CTE},\n{QUOTES_CTE}
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMP '1970-01-01') AS window_start, arg_min(price, (ts, seq)) AS open,
       max(price) AS high, min(price) AS low, arg_max(price, (ts, seq)) AS close, count(*) AS quotes
FROM quotes WHERE NOT isnan(price) GROUP BY ALL"""

POSITION_BOOK_SQL = f"""WITH {MESSAGES_CTE},\n{POSITIONS_CTE}
SELECT owner, symbol, arg_max(amount, (ts, seq)) AS amount, max(ts) AS ts, arg_max(seq, (ts, seq)) AS seq
FROM positions GROUP BY owner, symbol"""

LATEST_QUOTES_SQL = f"""{BASE}
SELECT symbol, max(window_end) AS window_end, arg_max(price, window_end) AS price,
       arg_max(seq, window_end) AS seq
FROM ticks GROUP BY symbol"""

LATEST_TICK_SQL = f"""{BASE}
SELECT symbol, window_end, price, seq FROM ticks
ORDER BY window_end DESC, seq DESC LIMIT 1"""

POSITION_VALIDITY_SQL = f"""WITH {MESSAGES_CTE},\n{POSITIONS_CTE}
SELECT seq, owner, symbol, amount, ts AS valid_from,
       lead(ts) OVER (PARTITION BY owner, symbol ORDER BY ts, seq) AS valid_to
FROM positions"""

_ON_QUOTE = """on_quote AS (
  SELECT p.owner, p.symbol, p.amount, p.amount * t.price AS value, t.window_end AS ts,
         t.seq, 'quote' AS trigger
  FROM (SELECT *, lead(ts) OVER (PARTITION BY owner, symbol ORDER BY ts, seq) AS valid_to
        FROM positions) p
  JOIN ticks t ON t.symbol = p.symbol AND p.ts < t.window_end
              AND (p.valid_to IS NULL OR t.window_end <= p.valid_to))"""

_ON_POSITION = """on_position AS (
  SELECT p.owner, p.symbol, p.amount, p.amount * t.price AS value, p.ts, p.seq,
         'position' AS trigger
  FROM positions p ASOF JOIN ticks t ON p.symbol = t.symbol AND p.ts >= t.window_end)"""

_ON_POSITION_LAST_TICK = """on_position_last_tick AS (
  SELECT p.owner, p.symbol, p.amount, p.amount * t.price AS value, p.ts, p.seq,
         'position' AS trigger
  FROM positions p ASOF JOIN
       (SELECT window_end, arg_max(symbol, seq) AS symbol, arg_max(price, seq) AS price
        FROM ticks GROUP BY window_end) t ON p.ts >= t.window_end
  WHERE p.symbol = t.symbol)"""

REVALUE_ON_QUOTE_SQL = f"""{BASE},\n{_ON_QUOTE}
SELECT owner, symbol, amount, value, ts, seq, trigger FROM on_quote"""

VALUE_ON_POSITION_SQL = f"""{BASE},\n{_ON_POSITION}
SELECT owner, symbol, amount, value, ts, seq, trigger FROM on_position"""

VALUE_ON_POSITION_LAST_TICK_SQL = f"""{BASE},\n{_ON_POSITION_LAST_TICK}
SELECT owner, symbol, amount, value, ts, seq, trigger FROM on_position_last_tick"""

MARKET_VALUES_SQL = f"""{BASE},\n{_ON_QUOTE},\n{_ON_POSITION}
SELECT trigger, owner, symbol, amount, value, ts, seq FROM on_quote
UNION ALL SELECT trigger, owner, symbol, amount, value, ts, seq FROM on_position"""

MARKET_VALUES_LAST_TICK_SQL = f"""{BASE},\n{_ON_QUOTE},\n{_ON_POSITION_LAST_TICK}
SELECT trigger, owner, symbol, amount, value, ts, seq FROM on_quote
UNION ALL SELECT trigger, owner, symbol, amount, value, ts, seq FROM on_position_last_tick"""

CURRENT_HOLDING_VALUES_SQL = f"""{BASE},
book AS (SELECT owner, symbol, arg_max(amount, (ts, seq)) AS amount FROM positions GROUP BY owner, symbol),
last AS (SELECT symbol, max(window_end) AS price_ts, arg_max(price, window_end) AS price
         FROM ticks GROUP BY symbol)
SELECT b.owner, b.symbol, b.amount, l.price, l.price_ts, b.amount * l.price AS value
FROM book b JOIN last l ON b.symbol = l.symbol"""

DEDUPE_MESSAGES_SQL = """SELECT seq, ts, subject, count(*) AS copies
FROM message_log GROUP BY seq, ts, subject HAVING count(*) > 1"""

DELIVERY_ERRORS_SQL = """SELECT writer, seq, ts, error,
       count(*) OVER (PARTITION BY writer ORDER BY ts, seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_errors
FROM publish_outcomes WHERE NOT acked AND error IS NOT NULL"""


def throughput_sql(block: int = 10_000) -> str:
    """Block rate reports over all messages, in (ts, seq) order."""
    return f"""WITH m AS (SELECT seq, ts FROM message_log GROUP BY seq, ts, subject),
n AS (SELECT seq, ts, row_number() OVER (ORDER BY ts, seq) AS i FROM m),
ends AS (SELECT i // {block} - 1 AS block, seq AS last_seq, epoch_us(ts) // 1000 AS end_ms
         FROM n WHERE i % {block} = 0),
starts AS (SELECT 0 AS block, min(epoch_us(ts) // 1000) AS start_ms FROM n
           UNION ALL SELECT block + 1, end_ms FROM ends)
SELECT e.block, {block} AS n, e.end_ms - s.start_ms AS elapsed_ms,
       CASE WHEN e.end_ms = s.start_ms THEN 'inf'::DOUBLE
            ELSE 1000.0 * {block} / (e.end_ms - s.start_ms) END AS per_second,
       e.last_seq
FROM ends e JOIN starts s ON s.block = e.block"""


THROUGHPUT_SQL = throughput_sql()

LATE_MESSAGES_SQL = """WITH m AS (SELECT seq, ts, subject FROM message_log GROUP BY seq, ts, subject),
p AS (SELECT seq, ts, subject,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS max_prior_ts
      FROM m)
SELECT seq, ts, subject, max_prior_ts,
       (epoch_us(max_prior_ts) - epoch_us(ts)) // 1000 AS lateness_ms
FROM p WHERE ts < max_prior_ts - INTERVAL 60 SECOND"""

QUOTE_LINE_FIELDS = r"string_split(regexp_replace(line, ',+\z', ''), ',')"

INGESTED_QUOTE_LINES_SQL = f"""SELECT seq, ts, 'quotes.' || {QUOTE_LINE_FIELDS}[1] AS subject,
       CASE WHEN len({QUOTE_LINE_FIELDS}) >= 2 THEN {QUOTE_LINE_FIELDS}[2] END AS payload
FROM quote_lines"""

INGESTED_POSITION_LINES_SQL = """SELECT seq, ts, 'positions' AS subject, line AS payload
FROM position_lines"""

_QUOTE_LINE_PARTS = r"string_split(regexp_replace(subject, '\.+\z', ''), '.')"

QUOTE_LINE_REJECTS_SQL = f"""WITH i AS ({INGESTED_QUOTE_LINES_SQL}),
r AS (SELECT seq,
             CASE WHEN payload IS NULL THEN 'price_missing'
                  WHEN NOT regexp_full_match(subject, '(?s)quotes\\..+')
                       OR len({_QUOTE_LINE_PARTS}) <> 2 THEN 'subject'
                  WHEN NOT {is_number_sql('payload')} THEN 'number' END AS reason
      FROM i)
SELECT l.seq, l.ts, l.line, r.reason FROM quote_lines l JOIN r USING (seq)
WHERE r.reason IS NOT NULL"""


def throughput_by_key_sql(block: int = 10_000) -> str:
    """Block rate reports per subject."""
    return f"""WITH m AS (SELECT seq, ts, subject FROM message_log GROUP BY seq, ts, subject),
n AS (SELECT subject, seq, ts, row_number() OVER (PARTITION BY subject ORDER BY ts, seq) AS i
      FROM m),
ends AS (SELECT subject, i // {block} - 1 AS block, seq AS last_seq, epoch_us(ts) // 1000 AS end_ms
         FROM n WHERE i % {block} = 0),
starts AS (SELECT subject, 0 AS block, min(epoch_us(ts) // 1000) AS start_ms FROM n GROUP BY subject
           UNION ALL SELECT subject, block + 1, end_ms FROM ends)
SELECT e.subject, e.block, {block} AS n, e.end_ms - s.start_ms AS elapsed_ms,
       CASE WHEN e.end_ms = s.start_ms THEN 'inf'::DOUBLE
            ELSE 1000.0 * {block} / (e.end_ms - s.start_ms) END AS per_second,
       e.last_seq
FROM ends e JOIN starts s ON s.subject = e.subject AND s.block = e.block"""


def delivery_throughput_sql(block: int = 10_000) -> str:
    """Per writer, rate of acknowledged publishes; the clock starts at any completion."""
    return f"""WITH n AS (SELECT writer, seq, ts,
                  row_number() OVER (PARTITION BY writer ORDER BY ts, seq) AS i
           FROM publish_outcomes WHERE acked),
ends AS (SELECT writer, i // {block} - 1 AS block, seq AS last_seq, epoch_us(ts) // 1000 AS end_ms
         FROM n WHERE i % {block} = 0),
starts AS (SELECT writer, 0 AS block, min(epoch_us(ts) // 1000) AS start_ms
           FROM publish_outcomes GROUP BY writer
           UNION ALL SELECT writer, block + 1, end_ms FROM ends)
SELECT e.writer, e.block, {block} AS n, e.end_ms - s.start_ms AS elapsed_ms,
       CASE WHEN e.end_ms = s.start_ms THEN 'inf'::DOUBLE
            ELSE 1000.0 * {block} / (e.end_ms - s.start_ms) END AS per_second,
       e.last_seq
FROM ends e JOIN starts s ON s.writer = e.writer AND s.block = e.block"""


THROUGHPUT_BY_KEY_SQL = throughput_by_key_sql()
DELIVERY_THROUGHPUT_SQL = delivery_throughput_sql()

VALID_QUOTES_SQL = f"""WITH {MESSAGES_CTE}
SELECT seq, ts, subject, payload FROM messages
WHERE regexp_full_match(subject, '(?s)quotes\\..+')
  AND len({QUOTE_PARTS}) = 2 AND {is_number_sql('payload')}"""

VALID_POSITIONS_SQL = f"""WITH {MESSAGES_CTE}
SELECT seq, ts, subject, payload FROM messages
WHERE subject = 'positions' AND payload IS NOT NULL
  AND len({POSITION_FIELDS}) = 3 AND {is_number_sql(POSITION_FIELDS + '[3]')}"""

_VU = r"(?s)MarketValue\{owner='(.*?)', symbol='(.*?)', amount='(.*?)', value=(.*)\}".replace(
    "'", "''")

PARSED_VALUE_UPDATES_SQL = f"""WITH {MESSAGES_CTE},
u AS (SELECT 'message_log' AS source, seq, ts, payload FROM messages WHERE subject = 'mvupdates'
      UNION ALL SELECT 'value_publishes', seq, ts, try(decode(payload)) FROM value_publishes),
v AS (SELECT source, seq, ts, regexp_extract(payload, '{_VU}', 1) AS owner,
             regexp_extract(payload, '{_VU}', 2) AS symbol,
             regexp_extract(payload, '{_VU}', 3) AS a, regexp_extract(payload, '{_VU}', 4) AS v
      FROM u WHERE regexp_full_match(payload, '{_VU}'))
SELECT source, seq, ts, owner, symbol, {number_sql('a')} AS amount, {number_sql('v')} AS value
FROM v WHERE {is_number_sql('a')} AND {is_number_sql('v')}"""

FAILED_UPDATES_SQL = f"""WITH parsed AS ({PARSED_VALUE_UPDATES_SQL}),
a AS (SELECT u.owner, u.symbol, u.seq, u.ts, u.value, p.payload, coalesce(p.acked, false) AS acked
      FROM parsed u JOIN value_publishes p USING (seq) WHERE u.source = 'value_publishes'),
r AS (SELECT *, sum(acked::INT) OVER (PARTITION BY owner, symbol ORDER BY ts, seq) AS successes,
             row_number() OVER (PARTITION BY owner, symbol ORDER BY ts DESC, seq DESC) AS newest FROM a)
SELECT owner, symbol, arg_min(seq, newest) AS seq, arg_min(ts, newest) AS ts, arg_min(value, newest) AS value,
       arg_min(payload, newest) AS payload, arg_min(value, newest) FILTER (acked) AS acked_value,
       count(*) FILTER (NOT acked AND successes = total) AS failures
FROM r JOIN (SELECT owner, symbol, max(successes) AS total FROM r GROUP BY ALL) USING (owner, symbol)
GROUP BY owner, symbol HAVING NOT arg_min(acked, newest)"""

PROFIT_AND_LOSS_SQL = f"""WITH updates AS ({MARKET_VALUES_SQL}),
u AS (SELECT *, row_number() OVER o AS i, value - lag(value) OVER o AS change FROM updates WHERE isfinite(value)
      WINDOW o AS (PARTITION BY owner, symbol ORDER BY ts, trigger = 'position', seq))
SELECT owner, symbol, arg_min(value, i) AS open_value,
       coalesce(sum(change) FILTER (trigger = 'quote' AND change > 0), 0) AS price_gain,
       coalesce(sum(change) FILTER (trigger = 'quote' AND change < 0), 0) AS price_loss,
       coalesce(sum(change) FILTER (trigger = 'position' AND change > 0), 0) AS position_added,
       coalesce(sum(change) FILTER (trigger = 'position' AND change < 0), 0) AS position_removed,
       arg_max(value, i) AS close_value
FROM u GROUP BY owner, symbol"""

SUSPECT_TICKS_SQL = f"""{BASE},\n{_ON_QUOTE},
arrivals AS (SELECT t.symbol, t.window_end FROM positions p ASOF JOIN ticks t ON p.symbol = t.symbol AND p.ts >= t.window_end),
n AS (SELECT symbol, window_end, count(*) AS updates
      FROM (SELECT symbol, ts AS window_end FROM on_quote UNION ALL FROM arrivals) GROUP BY ALL),
usual AS (SELECT symbol, median(price) FILTER (isfinite(price) AND price > 0) AS usual_price FROM ticks GROUP BY symbol)
SELECT symbol, window_end, price, seq, usual_price, coalesce(updates, 0) AS updates
FROM ticks JOIN usual USING (symbol) LEFT JOIN n USING (symbol, window_end)
WHERE NOT isfinite(price) OR price <= 0 OR price > 2 * usual_price OR price < usual_price / 2"""


def book_rebuild_sql(keep: int = 100_000) -> str:
    """Per owner, the position messages that its holdings come from, numbered from the newest."""
    return f"""WITH {MESSAGES_CTE},\n{POSITIONS_CTE},
numbered AS (SELECT seq, row_number() OVER (ORDER BY ts DESC, seq DESC) AS number FROM messages WHERE subject = 'positions'),
book AS (SELECT owner, symbol, arg_max(seq, (ts, seq)) AS seq FROM positions GROUP BY owner, symbol)
SELECT owner, count(*) AS holdings, count(*) FILTER (number > {keep}) AS lost, max(number) AS messages_needed
FROM book JOIN numbered USING (seq) GROUP BY owner"""


BOOK_REBUILD_SQL = book_rebuild_sql()

SYMBOL_STALENESS_SQL = f"""WITH {MESSAGES_CTE},\n{QUOTES_CTE},\n{POSITIONS_CTE},\n{ticks_cte(10_000_000)},
ends AS (SELECT DISTINCT window_end FROM ticks),
holders AS (SELECT owner, symbol, min(ts) AS since FROM positions GROUP BY owner, symbol),
ages AS (SELECT t.symbol, e.window_end, max(t.window_end) AS last_tick, arg_max(t.price, t.window_end) AS price
         FROM ends e JOIN ticks t ON t.window_end <= e.window_end GROUP BY t.symbol, e.window_end),
held AS (SELECT a.symbol, a.window_end, count(*) AS holders
         FROM ages a JOIN holders h ON h.symbol = a.symbol AND h.since < a.window_end GROUP BY a.symbol, a.window_end)
SELECT symbol, window_end, last_tick, price, (epoch_us(window_end) - epoch_us(last_tick)) // 1000 AS age_ms,
       coalesce(holders, 0) AS holders,
       coalesce(holders, 0) > 0 AND epoch_us(window_end) - epoch_us(last_tick) > 60000000 AS stale
FROM ages LEFT JOIN held USING (symbol, window_end)"""
