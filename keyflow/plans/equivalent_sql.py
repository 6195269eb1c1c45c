"""The results of the jobs with an exactly stated output, written as DuckDB
SQL over the raw tables (registered as views under their table names).
The tests run both and compare them as multisets.  Timestamps come back as
UTC wall-clock values without a zone, as Spark returns them in a UTC
session."""

# Field split with String.split semantics: trailing empty fields dropped,
# '' gives one empty field, separators only give none.
def _split(expr: str, sep: str) -> str:
    return (
        f"CASE WHEN {expr} = '' THEN [''] "
        f"WHEN regexp_replace({expr}, '{sep}+$', '') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(regexp_replace({expr}, '{sep}+$', ''), '{sep}') END"
    )


_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_NUMBER = "[+-]?(NaN|Infinity|[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?|\\.[0-9]+([eE][+-]?[0-9]+)?)"


def _double(x: str) -> str:
    t = _TRIM.format(x=x)
    return (
        f"CASE WHEN NOT regexp_full_match({t}, '{_NUMBER}') THEN NULL "
        f"WHEN {t} LIKE '%NaN' THEN 'NaN'::DOUBLE "
        f"WHEN {t} LIKE '-Inf%' THEN '-inf'::DOUBLE "
        f"WHEN {t} LIKE '%Infinity' THEN 'inf'::DOUBLE "
        f"ELSE TRY_CAST({t} AS DOUBLE) END"
    )


def _long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


# Positional lines with their parse and first failing check.
POSITIONAL_PARSE_SQL = f"""
SELECT line_no, value, f[1] AS sensor_id, {_long('f[2]')} AS epoch, {_double('f[3]')} AS temperature,
       len(f) AS n
FROM (SELECT line_no, value, {_split('value', ',')} AS f FROM reading_lines)
"""

VALID_READINGS_SQL = f"""
SELECT line_no, sensor_id, epoch, temperature
FROM ({POSITIONAL_PARSE_SQL})
WHERE value IS NOT NULL AND n >= 3 AND epoch IS NOT NULL AND temperature IS NOT NULL
"""

POSITIONAL_REJECTS_SQL = f"""
SELECT line_no, value,
       CASE WHEN value IS NULL THEN 'null' WHEN n < 3 THEN 'short'
            WHEN epoch IS NULL THEN 'bad_epoch' ELSE 'bad_temperature' END AS reason
FROM ({POSITIONAL_PARSE_SQL})
WHERE value IS NULL OR n < 3 OR epoch IS NULL OR temperature IS NULL
"""

_JUMP_BASE = f"""
SELECT sensor_id, line_no, epoch, temperature,
       lag(temperature) OVER (PARTITION BY sensor_id ORDER BY {{order}}) AS prev,
       row_number() OVER (PARTITION BY sensor_id ORDER BY {{order}}) AS rn
FROM ({VALID_READINGS_SQL})
"""

_ALERT = "(NOT isnan(abs(temperature - {p})) AND abs(temperature - {p}) >= 10.0)"

JUMP_ALERTS_SQL = f"""
SELECT sensor_id, line_no, coalesce(prev, 0.0) AS previous, temperature AS current
FROM ({_JUMP_BASE.format(order='line_no')})
WHERE {_ALERT.format(p='coalesce(prev, 0.0)')}
"""

SENSOR_STATUS_SQL = f"""
SELECT sensor_id, count(*) AS readings, max(line_no) AS last_line_no, arg_max(temperature, line_no) AS last_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, count(a.line_no) AS jumps
FROM ({VALID_READINGS_SQL}) r LEFT JOIN (SELECT line_no FROM ({JUMP_ALERTS_SQL})) a USING (line_no)
GROUP BY sensor_id
"""

JUMP_ALERTS_NO_INITIAL_SQL = f"""
SELECT sensor_id, line_no, prev AS previous, temperature AS current
FROM ({_JUMP_BASE.format(order='line_no')})
WHERE rn > 1 AND {_ALERT.format(p='prev')}
"""

JUMP_FLAGS_SQL = f"""
SELECT sensor_id, line_no, temperature, coalesce(prev, 0.0) AS previous,
       coalesce({_ALERT.format(p='coalesce(prev, 0.0)')}, false) AS is_alert
FROM ({_JUMP_BASE.format(order='line_no')})
"""

JUMP_ALERTS_DEVICE_TIME_SQL = f"""
SELECT sensor_id, line_no, epoch, coalesce(prev, 0.0) AS previous, temperature AS current
FROM ({_JUMP_BASE.format(order='epoch, line_no')})
WHERE {_ALERT.format(p='coalesce(prev, 0.0)')}
"""

# DuckDB's min/max also order NaN above every number.
RUNNING_MIN_SQL = f"""
SELECT sensor_id, line_no, temperature,
       min(temperature) OVER (PARTITION BY sensor_id ORDER BY line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM ({VALID_READINGS_SQL})
"""

RUNNING_MAX_SQL = f"""
SELECT sensor_id, line_no, temperature,
       max(temperature) OVER (PARTITION BY sensor_id ORDER BY line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM ({VALID_READINGS_SQL})
"""

ROUTE_LABEL_SQL = f"""
SELECT line_no, sensor_id, temperature,
       CASE WHEN temperature > 20.0 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END AS route
FROM ({VALID_READINGS_SQL})
"""

ROUTE_SELECT_HIGH_SQL = f"""
SELECT line_no, sensor_id, temperature FROM ({ROUTE_LABEL_SQL}) WHERE route = 'high'
"""

ROUTE_COUNTS_SQL = f"""
SELECT sensor_id, route, count(*) AS readings FROM ({ROUTE_LABEL_SQL}) GROUP BY sensor_id, route
"""

KEYED_COUNT_SQL = f"""
SELECT f[1] AS id, count(f[3]) AS cnt
FROM (SELECT {_split('value', ',')} AS f FROM reading_lines WHERE value IS NOT NULL)
GROUP BY f[1]
"""

LATEST_READING_SQL = f"""
SELECT sensor_id, arg_max(line_no, line_no) AS line_no, arg_max(epoch, line_no) AS epoch,
       arg_max(temperature, line_no) AS temperature
FROM ({VALID_READINGS_SQL}) GROUP BY sensor_id
"""

# Probe lines: tab-separated, fixed prefixes of 10 and 12 characters.
PROBE_PARSE_SQL = f"""
SELECT seq, value, f, len(f) AS n, f[1] AS f1, f[2] AS f2
FROM (SELECT seq, value, {_split('value', chr(9))} AS f FROM probe_lines)
"""

INGEST_PREFIXED_SQL = f"""
SELECT seq, substring(f1, 11) AS sensor_id, substring(f2, 13) AS temperature
FROM ({PROBE_PARSE_SQL})
WHERE value IS NOT NULL AND n >= 2 AND length(f1) >= 10 AND length(f2) >= 12
"""

PREFIXED_REJECTS_SQL = f"""
SELECT seq, value,
       CASE WHEN value IS NULL THEN 'null' WHEN n < 2 THEN 'short'
            WHEN length(f1) < 10 THEN 'short_id' ELSE 'short_temperature' END AS reason
FROM ({PROBE_PARSE_SQL})
WHERE value IS NULL OR n < 2 OR length(f1) < 10 OR length(f2) < 12
"""

RUNNING_MIN_TEXT_SQL = f"""
SELECT sensor_id, seq, temperature,
       min(temperature COLLATE "binary") OVER (PARTITION BY sensor_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM ({INGEST_PREFIXED_SQL})
"""

NUMERIC_PROBES_SQL = f"""
SELECT seq, sensor_id, temperature AS temperature_text, {_double('temperature')} AS temperature
FROM ({INGEST_PREFIXED_SQL})
"""

RUNNING_MIN_REDUCE_SQL = f"""
SELECT sensor_id, seq, temperature,
       min(temperature) OVER (PARTITION BY sensor_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM ({NUMERIC_PROBES_SQL}) WHERE temperature IS NOT NULL
"""

ROUTE_HIGH_LOW_SQL = f"""
SELECT CASE WHEN temperature > 20.0 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END AS route,
       sensor_id, seq, temperature_text AS temperature
FROM ({NUMERIC_PROBES_SQL}) WHERE temperature IS NOT NULL
"""

CO_MAP_READINGS_SQL = f"""
SELECT 'positional' AS source, line_no AS position, sensor_id, temperature FROM ({VALID_READINGS_SQL})
UNION ALL
SELECT 'probe' AS source, seq AS position, sensor_id, temperature
FROM ({NUMERIC_PROBES_SQL}) WHERE temperature IS NOT NULL
"""

READINGS_UNION_COUNT_SQL = f"""
SELECT sensor_id, count(*) FILTER (WHERE source = 'positional') AS positional,
       count(*) FILTER (WHERE source = 'probe') AS probe, count(*) AS total
FROM ({CO_MAP_READINGS_SQL}) GROUP BY sensor_id
"""

# Activity lines.
ACTIVITY_PARSE_SQL = f"""
SELECT seq, value, f, len(f) AS n FROM (SELECT seq, value, {_split('value', ',')} AS f FROM activity_lines)
"""

INGEST_ACTIVITY_SQL = f"""
SELECT seq, f[2] AS uid, f[3] AS dt FROM ({ACTIVITY_PARSE_SQL}) WHERE value IS NOT NULL AND n >= 3
"""

ACTIVITY_REJECTS_SQL = f"""
SELECT seq, value, CASE WHEN value IS NULL THEN 'null' ELSE 'short' END AS reason
FROM ({ACTIVITY_PARSE_SQL}) WHERE value IS NULL OR n < 3
"""

ACTIVITY_ROWS_SQL = f"SELECT uid, dt FROM ({INGEST_ACTIVITY_SQL})"

# Card payments: previous row per account after removing redelivered copies.
_FRAUD_BASE = """
SELECT account_id, txn_id, ts, amount,
       lag(txn_id) OVER w AS p_txn, lag(amount) OVER w AS p_amount, lag(ts) OVER w AS p_ts
FROM (SELECT DISTINCT txn_id, account_id, ts, amount FROM card_payments)
WINDOW w AS (PARTITION BY account_id ORDER BY {order})
"""

_FRAUD_WHERE = """
WHERE p_txn IS NOT NULL AND amount > 500 AND NOT isnan(amount) AND p_amount < 1 AND NOT isnan(p_amount)
  AND epoch_us(ts) - epoch_us(p_ts) >= 0 AND epoch_us(ts) - epoch_us(p_ts) < 60000000
"""

FRAUD_ALERTS_SQL = f"""
SELECT account_id, txn_id, timezone('UTC', ts) AS ts, amount, p_txn AS small_txn_id, p_amount AS small_amount
FROM ({_FRAUD_BASE.format(order='txn_id')}) {_FRAUD_WHERE}
"""

FRAUD_ALERTS_EVENT_ORDER_SQL = f"""
SELECT account_id, txn_id, timezone('UTC', ts) AS ts, amount, p_txn AS small_txn_id, p_amount AS small_amount
FROM ({_FRAUD_BASE.format(order='ts, txn_id')}) {_FRAUD_WHERE}
"""

# Text lines: single-space tokens.
TOKENS_SQL = f"""
SELECT line_id, generate_subscripts(t, 1) - 1 AS position, unnest(t) AS word
FROM (SELECT line_id, {_split('value', ' ')} AS t FROM text_lines WHERE value IS NOT NULL)
"""

STREAM_WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY word"

WORD_COUNT_RUNNING_SQL = f"""
SELECT line_id, position, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM ({TOKENS_SQL})
"""

ROUTE_BRANCHES_SQL = f"SELECT route, line_no, sensor_id, temperature FROM ({ROUTE_LABEL_SQL})"

FAN_OUT_FILES_SQL = f"""
SELECT 'csv' AS sink, line_no, sensor_id, epoch, temperature FROM ({VALID_READINGS_SQL})
UNION ALL
SELECT 'parquet' AS sink, line_no, sensor_id, epoch, temperature FROM ({VALID_READINGS_SQL})
"""

PROBE_JUMP_ALERTS_SQL = f"""
SELECT sensor_id, seq, coalesce(prev, 0.0) AS previous, temperature AS current
FROM (SELECT sensor_id, seq, temperature,
             lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev
      FROM ({NUMERIC_PROBES_SQL}) WHERE temperature IS NOT NULL)
WHERE {_ALERT.format(p='coalesce(prev, 0.0)')}
"""

_PAYMENTS = "(SELECT DISTINCT ON (txn_id) * FROM card_payments)"

FRAUD_RATE_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour,
       CASE WHEN amount IS NULL OR isnan(amount) THEN 'none' WHEN amount > 5000 THEN 'over 5000' WHEN amount > 2000 THEN 'over 2000'
            WHEN amount > 1000 THEN 'over 1000' WHEN amount > 500 THEN 'over 500' WHEN amount >= 1 THEN '1 to 500' ELSE 'under 1' END AS amount_band,
       count(*) AS payments, count(a.txn_id) AS alerts, count(a.txn_id) / count(*) AS alert_share
FROM {_PAYMENTS} p LEFT JOIN (SELECT txn_id FROM ({FRAUD_ALERTS_SQL})) a USING (txn_id)
GROUP BY ALL
"""

FRAUD_RULE_BACKTEST_SQL = f"""
WITH pairs AS (
  SELECT account_id, amount, ts, lag(amount) OVER w AS before, lag(ts) OVER w AS before_ts
  FROM {_PAYMENTS} WINDOW w AS (PARTITION BY account_id ORDER BY txn_id)
), settings AS (
  SELECT s::DOUBLE AS small_amount, g::DOUBLE AS large_amount, t::BIGINT AS limit_seconds
  FROM unnest([1, 5, 20]) a(s), unnest([200, 500, 1000]) b(g), unnest([30, 60, 600]) c(t)
)
SELECT small_amount, large_amount, limit_seconds, count(account_id) AS alerts, count(DISTINCT account_id) AS accounts,
       coalesce(sum(amount), 0) AS flagged_amount
FROM settings LEFT JOIN pairs
  ON amount > large_amount AND NOT isnan(amount) AND before < small_amount AND ts >= before_ts
     AND epoch_us(ts) - epoch_us(before_ts) < limit_seconds * 1000000
GROUP BY ALL
"""

HIGH_EPISODES_SQL = f"""
WITH marked AS (
  SELECT r.*, timezone('UTC', l.received_at) AS arrived, temperature > 20 AND NOT isnan(temperature) AS high,
         lead(timezone('UTC', l.received_at)) OVER w AS next_arrived,
         row_number() OVER w - row_number() OVER (PARTITION BY sensor_id, high ORDER BY line_no) AS run
  FROM ({VALID_READINGS_SQL}) r JOIN reading_lines l USING (line_no)
  WINDOW w AS (PARTITION BY sensor_id ORDER BY line_no)
)
SELECT sensor_id, min(line_no) AS first_line_no, max(line_no) AS last_line_no, arg_min(arrived, line_no) AS started_at,
       max_by(struct_pack(t := next_arrived), line_no).t AS ended_at, count(*) AS readings, max(temperature) AS peak_temperature,
       arg_max(line_no, struct_pack(t := temperature, l := -line_no)) AS peak_line_no
FROM marked WHERE high GROUP BY sensor_id, run
"""

SENSOR_RELEASE_SQL = f"""
SELECT 'readings' AS dataset, line_no, sensor_id, temperature, NULL AS reason FROM ({VALID_READINGS_SQL})
UNION ALL SELECT 'rejects', line_no, NULL, NULL, reason FROM ({POSITIONAL_REJECTS_SQL})
UNION ALL SELECT 'alerts', line_no, sensor_id, current, NULL FROM ({JUMP_ALERTS_SQL})
"""
