"""DuckDB reference SQL for the transaction-topic jobs (see reference_sql_common)."""

from fraudlens.plans import reference_sql_common as R

_TXN_TEXT = ["id", "userId", "merchantId", "location", "currency", "category"]
_TXN_ALL = ["id", "userId", "amount", "merchantId", "location", "currency", "category", "timestamp"]


def _txn_decode_ctes(source: str, text: str, keys: str, extra: str, require_user_amount: bool) -> str:
    vals = ", ".join(
        [f"{R.text_value('jtext', f)} AS v_{f}" for f in _TXN_TEXT]
        + [f"{R.decimal_value('jtext', 'amount', 'DECIMAL(18,2)', R.PLAIN_DECIMAL_RE)} AS v_amount",
           f"{R.instant_value('jtext', 'timestamp')} AS v_timestamp"]
    )
    oks = " AND ".join(
        [R.ok(f, f"v_{f}", True) for f in _TXN_TEXT] + [R.ok("amount", "v_amount", False), R.ok("timestamp", "v_timestamp", False)]
    )
    reason = "CASE WHEN NOT is_obj THEN 'malformed' WHEN NOT all_ok THEN 'bad_field' "
    if require_user_amount:
        reason += "WHEN v_userId IS NULL THEN 'missing_user' WHEN v_amount IS NULL THEN 'missing_amount' "
    reason += "END"
    return f"""
msgs AS (SELECT DISTINCT {keys}, {text}{extra} FROM {source}),
parsed0 AS (SELECT *, {R.is_object(text)} AS is_obj FROM msgs),
parsed AS (SELECT *, CASE WHEN is_obj THEN {text} ELSE '{{}}' END AS jtext FROM parsed0),
kinds AS (SELECT *, {R.kinds_select('jtext', _TXN_ALL)} FROM parsed),
vals AS (SELECT *, {vals} FROM kinds),
checked AS (SELECT *, {oks} AS all_ok FROM vals),
decoded AS (SELECT *, {reason} AS reason FROM checked)"""


TXN_DECODE_CTES = _txn_decode_ctes(
    "txn_topic", "msg_value",
    "topic_partition AS source_partition, topic_offset AS source_offset, broker_ts AS arrival_ts", "", True,
)

VALID_TRANSACTIONS_SQL = f"""
WITH {TXN_DECODE_CTES}
SELECT source_partition, source_offset, arrival_ts, v_id AS id, v_userId AS userId, v_amount AS amount,
       v_merchantId AS merchantId, v_location AS location, v_currency AS currency, v_category AS category,
       v_timestamp AS timestamp
FROM decoded WHERE reason IS NULL
"""

REJECTED_TRANSACTIONS_SQL = f"""
WITH {TXN_DECODE_CTES}
SELECT source_partition, source_offset, msg_value AS raw_value, reason FROM decoded WHERE reason IS NOT NULL
"""


def trailing_features_sql(valid_sql: str, clock: str, order: list[str], window: str) -> str:
    """Trailing total and count as a range self-join (independent of the window method).

    ``rn`` numbers each user's rows in (clock, order...) order with nulls
    first; a row's frame is the rows with ``rn`` not above its own and a clock
    inside the window.
    """
    order_by = ", ".join(f"{c} ASC NULLS FIRST" for c in [clock] + order)
    return f"""
valid0 AS ({valid_sql}),
valid AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY {order_by}) AS rn FROM valid0),
feats AS (
  SELECT a.*, s.window_total, s.window_count
  FROM valid a JOIN (
    SELECT a.userId AS u, a.rn AS r, SUM(b.amount) AS window_total, COUNT(*) AS window_count
    FROM valid a JOIN valid b ON b.userId = a.userId AND b.rn <= a.rn AND b.{clock} > a.{clock} - INTERVAL {window}
    GROUP BY a.userId, a.rn) s ON s.u = a.userId AND s.r = a.rn)"""


def alerts_sql(feats_cte: str, keys: list[str], single: str = "5000", total: str = "10000", count: int = 5,
               phrase: str = "1 minute", adjective: str = "1-minute", clock: str = "arrival_ts",
               id_parts: list[str] | None = None) -> str:
    k = ", ".join(keys)
    parts = id_parts or keys

    def ids(sev: str) -> str:
        return R.stable_uuid(*parts, f"'{sev}'")

    common = "id AS transactionId, userId"
    tail = f"merchantId, location, {clock} AS detectedAt"
    return f"""
WITH {feats_cte}
SELECT {k}, {ids('HIGH')} AS alertId, {common}, 'Single transaction exceeds ${single} threshold' AS reason, CAST(0.85 AS DOUBLE) AS score,
       amount AS transactionAmount, CAST(amount AS DECIMAL(28,2)) AS windowTotal, {tail}, 'HIGH' AS severity
FROM feats WHERE amount > {single}
UNION ALL
SELECT {k}, {ids('CRITICAL')}, {common}, 'Window total $' || CAST(CAST(window_total AS DECIMAL(28,2)) AS VARCHAR) || ' exceeds ${total} in {phrase}', CAST(0.95 AS DOUBLE),
       amount, CAST(window_total AS DECIMAL(28,2)), {tail}, 'CRITICAL'
FROM feats WHERE window_total > {total}
UNION ALL
SELECT {k}, {ids('MEDIUM')}, {common}, 'High velocity: ' || CAST(window_count AS VARCHAR) || ' transactions in {adjective} window', CAST(0.60 AS DOUBLE),
       amount, CAST(window_total AS DECIMAL(28,2)), {tail}, 'MEDIUM'
FROM feats WHERE window_count > {count}
"""


_VALID_FROM_DECODED = """SELECT source_partition, source_offset, arrival_ts, v_id AS id, v_userId AS userId, v_amount AS amount,
       v_merchantId AS merchantId, v_location AS location FROM decoded WHERE reason IS NULL"""

TRAILING_FEATURES_SQL = f"""
WITH {TXN_DECODE_CTES}, {trailing_features_sql(_VALID_FROM_DECODED, 'arrival_ts', ['source_partition', 'source_offset'], "'60 seconds'")}
SELECT source_partition, source_offset, userId, arrival_ts, amount, CAST(window_total AS DECIMAL(28,2)) AS window_total, window_count FROM feats
"""

DETECTOR_ALERTS_SQL = alerts_sql(
    f"{TXN_DECODE_CTES}, {trailing_features_sql(_VALID_FROM_DECODED, 'arrival_ts', ['source_partition', 'source_offset'], chr(39) + '60 seconds' + chr(39))}",
    ["source_partition", "source_offset"],
)


# ---------------------------------------------------------------------------
# Alert topic.

_ALERT_TEXT = ["alertId", "transactionId", "userId", "reason", "merchantId", "location", "severity"]
_ALERT_ALL = [
    "alertId", "transactionId", "userId", "reason", "score", "transactionAmount",
    "windowTotal", "merchantId", "location", "detectedAt", "severity",
]


def _alert_decode_ctes() -> str:
    vals = ", ".join(
        [f"{R.text_value('jtext', f)} AS v_{f}" for f in _ALERT_TEXT]
        + [
            f"{R.double_value('jtext', 'score', R.NUMERIC_TEXT_RE)} AS v_score",
            f"{R.decimal_value('jtext', 'transactionAmount', 'DECIMAL(18,2)', R.NUMERIC_TEXT_RE)} AS v_transactionAmount",
            f"{R.decimal_value('jtext', 'windowTotal', 'DECIMAL(28,2)', R.NUMERIC_TEXT_RE)} AS v_windowTotal",
            f"{R.instant_value('jtext', 'detectedAt')} AS v_detectedAt",
        ]
    )
    oks = " AND ".join(
        [R.ok(f, f"v_{f}", True) for f in _ALERT_TEXT]
        + [R.ok(f, f"v_{f}", False) for f in ("score", "transactionAmount", "windowTotal", "detectedAt")]
    )
    return f"""
amsgs AS (SELECT DISTINCT topic_partition AS source_partition, topic_offset AS source_offset, broker_ts AS arrival_ts, msg_value FROM alert_topic),
aparsed0 AS (SELECT *, {R.is_object('msg_value')} AS is_obj FROM amsgs),
aparsed AS (SELECT *, CASE WHEN is_obj THEN msg_value ELSE '{{}}' END AS jtext FROM aparsed0),
akinds AS (SELECT *, {R.kinds_select('jtext', _ALERT_ALL)} FROM aparsed),
avals AS (SELECT *, {vals} FROM akinds),
adecoded AS (SELECT *, is_obj AND {oks} AS readable FROM avals),
alerts AS (
  SELECT source_partition, source_offset, arrival_ts, v_alertId AS alertId, v_transactionId AS transactionId,
         v_userId AS userId, v_reason AS reason, coalesce(v_score, 0.0) AS score,
         v_transactionAmount AS transactionAmount, v_windowTotal AS windowTotal, v_merchantId AS merchantId,
         v_location AS location, v_detectedAt AS detectedAt, v_severity AS severity
  FROM adecoded WHERE readable)"""


ALERT_DECODE_CTES = _alert_decode_ctes()

ALERTS_SQL = f"WITH {ALERT_DECODE_CTES} SELECT * FROM alerts"
SKIPPED_ALERTS_SQL = f"WITH {ALERT_DECODE_CTES} SELECT source_partition, source_offset, msg_value AS raw_value FROM adecoded WHERE NOT readable"
ALERT_STATS_SQL = f"""WITH {ALERT_DECODE_CTES}
SELECT count(*) AS totalAlerts, count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE upper(severity) = 'HIGH') AS high, count(*) FILTER (WHERE upper(severity) = 'MEDIUM') AS medium
FROM alerts"""
ALERT_COUNT_SQL = f"WITH {ALERT_DECODE_CTES} SELECT count(*) AS alert_count FROM alerts"
ALERTS_FOR_USER_SQL = f"WITH {ALERT_DECODE_CTES} SELECT * FROM alerts WHERE userId = 'user-5000000'"
ALERTS_FOR_SEVERITY_SQL = f"WITH {ALERT_DECODE_CTES} SELECT * FROM alerts WHERE upper(severity) = upper('high')"
ALERT_SEARCH_SQL = f"WITH {ALERT_DECODE_CTES} SELECT * FROM alerts WHERE upper(severity) = upper('Critical')"

def _blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '{R.BLANK_RE}'))"


DASHBOARD_SEARCH_SQL = f"""WITH {ALERT_DECODE_CTES}
SELECT r.request_id, a.source_partition, a.source_offset, a.alertId, a.userId, a.severity
FROM dashboard_requests r JOIN alerts a ON a.arrival_ts <= r.requested_at
WHERE r.endpoint = 'alerts' AND (
  CASE WHEN NOT {_blank('r.user_param')} THEN a.userId = r.user_param
       WHEN NOT {_blank('r.severity_param')} THEN upper(a.severity) = upper(r.severity_param)
       ELSE true END)
"""

DASHBOARD_STATS_SQL = f"""WITH {ALERT_DECODE_CTES}
SELECT r.request_id, r.endpoint, count(a.source_offset) AS totalAlerts,
  CASE WHEN r.endpoint = 'alerts/stats' THEN count(a.source_offset) FILTER (WHERE upper(a.severity) = 'CRITICAL') END AS critical,
  CASE WHEN r.endpoint = 'alerts/stats' THEN count(a.source_offset) FILTER (WHERE upper(a.severity) = 'HIGH') END AS high,
  CASE WHEN r.endpoint = 'alerts/stats' THEN count(a.source_offset) FILTER (WHERE upper(a.severity) = 'MEDIUM') END AS medium
FROM dashboard_requests r LEFT JOIN alerts a ON a.arrival_ts <= r.requested_at
WHERE r.endpoint IN ('alerts/stats', 'alerts/count')
GROUP BY r.request_id, r.endpoint
"""

# ---------------------------------------------------------------------------
# Events stand-in.

EVENT_TRANSACTIONS_SQL = """
SELECT CAST(event_id AS VARCHAR) AS id, 'user-' || CAST(user_id AS VARCHAR) AS userId,
       CAST(CAST(value AS DECIMAL(18,2)) * 50 AS DECIMAL(18,2)) AS amount,
       CASE WHEN regexp_full_match(json_extract_string(props, '$.k'), '-?[0-9]+') THEN 'merch-' || json_extract_string(props, '$.k') END AS merchantId,
       ['New York','London','Tokyo','Berlin','Sydney'][CAST(((user_id % 5) + 5) % 5 AS INTEGER) + 1] AS location,
       ['USD','EUR','JPY','GBP'][CAST(((event_id % 4) + 4) % 4 AS INTEGER) + 1] AS currency,
       event_type AS category, CAST(ts AS TIMESTAMPTZ) AS timestamp, event_id AS tie_break
FROM events
"""


_EVENT_ORDER = ["tie_break", "id", "amount", "merchantId", "location", "currency", "category"]


def _events_alerts(window: str, phrase: str, adjective: str) -> str:
    copy_cols = ", ".join(["userId", "timestamp"] + _EVENT_ORDER)
    valid = f"""SELECT *, timestamp AS clock,
        row_number() OVER (PARTITION BY {copy_cols}) - 1 AS copy_ordinal
      FROM ({EVENT_TRANSACTIONS_SQL}) e
      WHERE userId IS NOT NULL AND amount IS NOT NULL AND timestamp IS NOT NULL"""
    feats = trailing_features_sql(valid, "clock", _EVENT_ORDER + ["copy_ordinal"], window)
    return alerts_sql(
        feats, ["tie_break"], phrase=phrase, adjective=adjective, clock="clock",
        id_parts=[*_EVENT_ORDER, "userId", "epoch_us(clock)", "copy_ordinal"],
    )


EVENT_ALERTS_ONE_MINUTE_SQL = _events_alerts("'60 seconds'", "1 minute", "1-minute")
EVENT_ALERTS_ONE_DAY_SQL = _events_alerts("'1 day'", "1 day", "1-day")


# ---------------------------------------------------------------------------
# Detector variants over the topic.

_VALID_EVENT_CLOCK = """SELECT source_partition, source_offset, coalesce(v_timestamp, arrival_ts) AS arrival_ts,
       v_id AS id, v_userId AS userId, v_amount AS amount, v_merchantId AS merchantId, v_location AS location
FROM decoded WHERE reason IS NULL"""

EVENT_TIME_ALERTS_SQL = alerts_sql(
    f"{TXN_DECODE_CTES}, {trailing_features_sql(_VALID_EVENT_CLOCK, 'arrival_ts', ['source_partition', 'source_offset'], chr(39) + '60 seconds' + chr(39))}",
    ["source_partition", "source_offset"],
)

CUSTOM_RULE_ALERTS_SQL = alerts_sql(
    f"{TXN_DECODE_CTES}, {trailing_features_sql(_VALID_FROM_DECODED, 'arrival_ts', ['source_partition', 'source_offset'], chr(39) + '600 seconds' + chr(39))}",
    ["source_partition", "source_offset"], single="2000", total="5000", count=3, phrase="10 minutes", adjective="10-minute",
)

HIGH_VALUE_ALERTS_SQL = f"SELECT * FROM ({DETECTOR_ALERTS_SQL}) WHERE severity = 'HIGH'"
WINDOW_TOTAL_ALERTS_SQL = f"SELECT * FROM ({DETECTOR_ALERTS_SQL}) WHERE severity = 'CRITICAL'"
VELOCITY_ALERTS_SQL = f"SELECT * FROM ({DETECTOR_ALERTS_SQL}) WHERE severity = 'MEDIUM'"
DETECTOR_ALERTS_FOR_USER_SQL = f"SELECT * FROM ({DETECTOR_ALERTS_SQL}) WHERE userId = 'user-5000000'"
DETECTOR_ALERT_STATS_SQL = f"""SELECT count(*) AS totalAlerts, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
  count(*) FILTER (WHERE severity = 'HIGH') AS high, count(*) FILTER (WHERE severity = 'MEDIUM') AS medium
FROM ({DETECTOR_ALERTS_SQL})"""

LIVE_USER_HISTORY_SQL = f"""WITH {TXN_DECODE_CTES},
valid AS (SELECT arrival_ts, v_userId AS userId, v_amount AS amount FROM decoded WHERE reason IS NULL),
e AS (SELECT max(arrival_ts) AS end_ts FROM valid)
SELECT userId, count(*) AS entries, CAST(sum(amount) AS DECIMAL(28,2)) AS total, max(arrival_ts) AS newest
FROM valid, e WHERE arrival_ts > end_ts - INTERVAL '60 seconds' GROUP BY userId
"""

TUMBLING_TOTALS_SQL = f"""WITH {TXN_DECODE_CTES},
valid AS (SELECT arrival_ts, v_userId AS userId, v_amount AS amount FROM decoded WHERE reason IS NULL)
SELECT userId, time_bucket(INTERVAL '1 minute', arrival_ts) AS window_start,
       time_bucket(INTERVAL '1 minute', arrival_ts) + INTERVAL '1 minute' AS window_end,
       CAST(sum(amount) AS DECIMAL(28,2)) AS window_total, count(*) AS txn_count
FROM valid GROUP BY ALL
"""

# ---------------------------------------------------------------------------
# Archive decode and topic replay.

_ARCHIVE_TEXT = ["id", "userId", "merchantId", "location", "currency", "category", "timestamp"]


def _archive_ctes() -> str:
    vals = ", ".join(
        [f"{R.text_value('jtext', f)} AS v_{f}" for f in _ARCHIVE_TEXT]
        + [f"{R.double_value('jtext', 'amount', None)} AS v_amount"]
    )
    oks = " AND ".join([R.ok(f, f"v_{f}", True) for f in _ARCHIVE_TEXT] + [R.ok("amount", "v_amount", False)])
    return f"""
rmsgs AS (SELECT DISTINCT topic_partition AS source_partition, topic_offset AS source_offset, msg_value FROM txn_topic),
rparsed0 AS (SELECT *, {R.is_object('msg_value')} AS is_obj FROM rmsgs),
rparsed AS (SELECT *, CASE WHEN is_obj THEN msg_value ELSE '{{}}' END AS jtext FROM rparsed0),
rkinds AS (SELECT *, {R.kinds_select('jtext', _TXN_ALL)} FROM rparsed),
rvals AS (SELECT *, {vals} FROM rkinds),
records AS (SELECT *, NOT (is_obj AND {oks}) AS is_corrupt FROM rvals)"""


ARCHIVE_CTES = _archive_ctes()
ARCHIVE_RECORDS_SQL = f"""WITH {ARCHIVE_CTES}
SELECT source_partition, source_offset, v_id AS id, v_userId AS userId, v_amount AS amount, v_merchantId AS merchantId,
       v_location AS location, v_currency AS currency, v_category AS category, v_timestamp AS timestamp FROM records"""
ARCHIVE_CORRUPT_SQL = f"WITH {ARCHIVE_CTES} SELECT source_partition, source_offset, msg_value AS raw_value FROM records WHERE is_corrupt"
TOPIC_REPLAY_SQL = """SELECT DISTINCT topic_partition AS source_partition, topic_offset AS source_offset, msg_key, msg_value, broker_ts
FROM txn_topic"""
ARCHIVE_DAY_SQL = "SELECT * FROM txn_archive WHERE date_partition = '2026-02-14'"

TRAINING_FRAME_SQL = """SELECT id, userId, coalesce(amount, 0.0) AS amount, coalesce(merchantId, 'UNKNOWN') AS merchantId,
  coalesce(location, 'UNKNOWN') AS location, coalesce(currency, 'UNKNOWN') AS currency, category, timestamp,
  processing_time, date_partition, CAST(CASE WHEN amount > 5000 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label
FROM txn_archive"""

CATEGORY_CODES_SQL = f"""WITH f AS ({TRAINING_FRAME_SQL}),
s AS (SELECT 'merchantId' AS column_name, merchantId AS value FROM f UNION ALL
      SELECT 'location', location FROM f UNION ALL SELECT 'currency', currency FROM f),
c AS (SELECT column_name, value, count(*) AS frequency FROM s GROUP BY ALL)
SELECT column_name, value, frequency,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value ASC) - 1 AS DOUBLE) AS code_index
FROM c"""

# ---------------------------------------------------------------------------
# Submission API intake.

_REQUEST_CTES = _txn_decode_ctes("payment_requests", "body", "request_id, received_at", "", False)

REQUEST_DEFAULTS_SQL = f"""WITH {_REQUEST_CTES}
SELECT request_id,
  CASE WHEN {_blank('v_id')} THEN 'gen-' || {R.stable_uuid("'request'", 'request_id')} ELSE v_id END AS id,
  {_blank('v_id')} AS id_generated, v_userId AS userId, v_amount AS amount, v_merchantId AS merchantId,
  v_location AS location, CASE WHEN {_blank('v_currency')} THEN 'USD' ELSE v_currency END AS currency,
  v_category AS category, coalesce(v_timestamp, received_at) AS timestamp
FROM decoded WHERE reason IS NULL"""

REJECTED_REQUESTS_SQL = f"WITH {_REQUEST_CTES} SELECT request_id, body AS raw_body, reason FROM decoded WHERE reason IS NOT NULL"

RECEIPTS_SQL = f"""SELECT request_id, id AS transactionId, 'ACCEPTED' AS status,
  'Transaction submitted for fraud detection processing' AS message FROM ({REQUEST_DEFAULTS_SQL})"""

_INTAKE_VALID = f"""SELECT d.request_id, r.received_at, d.id, d.userId, d.amount, d.merchantId, d.location
  FROM ({REQUEST_DEFAULTS_SQL}) d JOIN payment_requests r USING (request_id)
  WHERE d.userId IS NOT NULL AND d.amount IS NOT NULL"""

INTAKE_ALERTS_SQL = alerts_sql(
    trailing_features_sql(_INTAKE_VALID, "received_at", ["request_id"], "'60 seconds'"),
    ["request_id"], clock="received_at",
)

_HISTORY_ORDER = ["id", "amount", "merchantId", "location", "currency", "category", "timestamp", "date_partition"]
_HISTORY_VALID = f"""SELECT *, row_number() OVER (PARTITION BY processing_time, userId, {', '.join(_HISTORY_ORDER)}) - 1 AS copy_ordinal
  FROM (SELECT id, userId, CAST(amount AS DECIMAL(18,2)) AS amount, merchantId, location, currency, category, timestamp,
               processing_time, date_partition
        FROM txn_archive WHERE userId IS NOT NULL AND amount IS NOT NULL)"""

ARCHIVE_HISTORY_ALERTS_SQL = f"""SELECT alertId, transactionId, userId, reason, score, transactionAmount, windowTotal,
  merchantId, location, detectedAt, severity FROM ({alerts_sql(
    trailing_features_sql(_HISTORY_VALID, 'processing_time', _HISTORY_ORDER + ['copy_ordinal'], "'60 seconds'"),
    ['id'], clock='processing_time',
    id_parts=['id', 'userId', 'amount', 'merchantId', 'location', 'currency', 'category', 'timestamp', 'date_partition',
              'epoch_us(processing_time)', 'copy_ordinal'],
)})"""

ARCHIVE_SNAPSHOT_SQL = f"""SELECT id, userId, amount, merchantId, location, currency, category, timestamp
FROM ({ARCHIVE_RECORDS_SQL})"""

QUARANTINE_SUMMARY_SQL = f"""WITH {TXN_DECODE_CTES}
SELECT reason, source_partition, date_trunc('hour', arrival_ts) AS hour, count(*) AS messages
FROM decoded WHERE reason IS NOT NULL GROUP BY ALL"""

ALERTS_FIRST_DELIVERY_SQL = f"""WITH {ALERT_DECODE_CTES}
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY alertId ORDER BY arrival_ts, source_partition, source_offset) AS rk
  FROM alerts WHERE alertId IS NOT NULL) WHERE rk = 1
UNION ALL SELECT * FROM alerts WHERE alertId IS NULL"""

MERCHANT_ALERT_RATES_SQL = f"""
WITH {TXN_DECODE_CTES}, {trailing_features_sql(_VALID_FROM_DECODED, 'arrival_ts', ['source_partition', 'source_offset'], "'60 seconds'")},
f AS (SELECT merchantId, CAST(arrival_ts AS DATE) AS day,
        CAST(amount > 5000 AS INTEGER) + CAST(window_total > 10000 AS INTEGER) + CAST(window_count > 5 AS INTEGER) AS fired
      FROM feats)
SELECT merchantId, day, count(*) AS transactions, count(*) FILTER (WHERE fired > 0) AS alerted_transactions,
       CAST(sum(fired) AS BIGINT) AS alerts, count(*) FILTER (WHERE fired > 0) / count(*) AS alert_rate
FROM f GROUP BY ALL
"""
