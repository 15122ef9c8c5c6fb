"""DuckDB reference SQL of the monitoring, history and outcome jobs."""

from fraudlens.plans.reference_sql import (
    DETECTOR_ALERTS_SQL, INTAKE_ALERTS_SQL, REQUEST_DEFAULTS_SQL, TRAILING_FEATURES_SQL, TRAINING_FRAME_SQL, VALID_TRANSACTIONS_SQL)
from fraudlens.plans.reference_sql_common import ISO_INSTANT_RE, PLAIN_DECIMAL_RE

ALERT_INCIDENTS_SQL = f"""
WITH a AS (
    SELECT *, lag(detectedAt) OVER (PARTITION BY userId ORDER BY detectedAt, source_partition, source_offset, severity) AS before,
        row_number() OVER (PARTITION BY source_partition, source_offset) AS nth
    FROM ({DETECTOR_ALERTS_SQL})
), numbered AS (
    SELECT *, count(*) FILTER (WHERE before IS NULL OR detectedAt - before >= INTERVAL 60 SECONDS)
        OVER (PARTITION BY userId ORDER BY detectedAt, source_partition, source_offset, severity) AS run
    FROM a
)
SELECT userId, min(detectedAt) AS incident_start, max(detectedAt) AS incident_end, count(*) AS alerts,
    count(*) FILTER (WHERE nth = 1) AS payments, CAST(sum(transactionAmount) FILTER (WHERE nth = 1) AS DECIMAL(28,2)) AS alerted_amount,
    arg_max(severity, score) AS top_severity
FROM numbered GROUP BY userId, run
"""

PAYMENT_HISTORY_SQL = f"""
SELECT p.source_partition, p.source_offset, any_value(p.userId) AS userId, any_value(p.amount) AS amount,
    count(h.processing_time) AS past_payments, avg(h.amount) AS past_mean, max(h.amount) AS past_max,
    {", ".join(f"CASE WHEN any_value(p.{c}) IS NOT NULL THEN NOT coalesce(bool_or(h.{c} = p.{c}), false) END AS {n}"
               for c, n in (("merchantId", "new_merchant"), ("location", "new_location"), ("currency", "new_currency")))}
FROM ({VALID_TRANSACTIONS_SQL}) p
LEFT JOIN txn_archive h ON h.userId = p.userId AND CAST(h.processing_time AS TIMESTAMPTZ) < CAST(p.arrival_ts AS TIMESTAMPTZ)
GROUP BY p.source_partition, p.source_offset
"""

_CATEGORY_DRIFT = " UNION ALL ".join(f"""
SELECT '{c}' AS feature, sum(abs(coalesce(o.share, 0) - coalesce(n.share, 0))) / 2 AS distance,
    sum(CASE WHEN o.share IS NULL THEN n.share ELSE 0 END) AS unseen_share
FROM (SELECT {c} AS v, count(*) / (SELECT count(*) FROM old) AS share FROM old GROUP BY ALL) o
FULL JOIN (SELECT {c} AS v, count(*) / (SELECT count(*) FROM live) AS share FROM live GROUP BY ALL) n USING (v)""" for c in (
    "merchantId", "location", "currency"))
MODEL_INPUT_DRIFT_SQL = f"""
WITH old AS MATERIALIZED ({TRAINING_FRAME_SQL}), live AS MATERIALIZED (
    SELECT CAST(amount AS DOUBLE) AS amount, coalesce(merchantId, 'UNKNOWN') AS merchantId, coalesce(location, 'UNKNOWN') AS location,
        coalesce(currency, 'UNKNOWN') AS currency FROM ({VALID_TRANSACTIONS_SQL})
), both_sides AS (SELECT amount, 1 AS o, 0 AS n FROM old UNION ALL SELECT amount, 0, 1 FROM live)
SELECT 'amount' AS feature, max(abs(o / (SELECT count(*) FROM old) - n / (SELECT count(*) FROM live))) AS distance, NULL::DOUBLE AS unseen_share
FROM (SELECT sum(o) OVER (ORDER BY amount) AS o, sum(n) OVER (ORDER BY amount) AS n FROM both_sides)
UNION ALL {_CATEGORY_DRIFT}
"""

ARCHIVE_HISTORY_SQL = f"""
SELECT *, CAST(coalesce(event_time, CAST(processing_time AS TIMESTAMPTZ)) AT TIME ZONE 'UTC' AS DATE) AS event_date FROM (
    SELECT DISTINCT id, userId, amount, merchantId, location, currency, category, timestamp, processing_time, date_partition,
        CASE WHEN regexp_full_match(timestamp, '{ISO_INSTANT_RE}') THEN TRY_CAST(timestamp AS TIMESTAMPTZ)
            WHEN regexp_full_match(timestamp, '{PLAIN_DECIMAL_RE}')
            THEN make_timestamp(CAST(trunc(TRY_CAST(timestamp AS DECIMAL(38,9)) * 1000000) AS BIGINT))::TIMESTAMPTZ END AS event_time
    FROM txn_archive
    WHERE coalesce(id, userId, CAST(amount AS VARCHAR), merchantId, location, currency, category, timestamp) IS NOT NULL)
"""

SUBMISSION_OUTCOMES_SQL = f"""
SELECT r.request_id, r.source_app, d.request_id IS NOT NULL AS accepted,
    coalesce(d.userId IS NOT NULL AND d.amount IS NOT NULL, false) AS scored,
    {", ".join(f"r.request_id IN (SELECT request_id FROM ({INTAKE_ALERTS_SQL}) WHERE severity = '{s}') AS {s.lower()}" for s in (
        "HIGH", "CRITICAL", "MEDIUM"))}
FROM payment_requests r LEFT JOIN ({REQUEST_DEFAULTS_SQL}) d USING (request_id)
"""

CARD_TESTING_PEAKS_SQL = f"""
WITH p AS MATERIALIZED (SELECT * FROM ({VALID_TRANSACTIONS_SQL}) WHERE merchantId IS NOT NULL), crowds AS (
    SELECT p.merchantId, p.arrival_ts, p.source_partition, p.source_offset, count(DISTINCT q.userId) AS crowd
    FROM p JOIN p q ON q.merchantId = p.merchantId AND q.arrival_ts <= p.arrival_ts AND q.arrival_ts > p.arrival_ts - INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT merchantId, max(crowd) AS peak_users, min(arrival_ts) FILTER (WHERE crowd = largest) AS peak_at, avg(crowd) AS usual_users
FROM (SELECT *, max(crowd) OVER (PARTITION BY merchantId) AS largest FROM crowds) GROUP BY merchantId
"""

COMPROMISE_POINTS_SQL = f"""
WITH visits AS MATERIALIZED (
    SELECT merchantId, userId, CAST(processing_time AS TIMESTAMPTZ) AS visited FROM txn_archive WHERE userId IS NOT NULL AND merchantId IS NOT NULL
), later AS MATERIALIZED (
    SELECT DISTINCT visits.merchantId, userId FROM visits JOIN ({DETECTOR_ALERTS_SQL}) a USING (userId) WHERE CAST(a.detectedAt AS TIMESTAMPTZ) > visited
), shares AS (
    SELECT v.merchantId, count(DISTINCT v.userId) AS customers, count(DISTINCT l.userId) AS later_alerted
    FROM visits v LEFT JOIN later l USING (merchantId, userId) GROUP BY v.merchantId
)
SELECT *, later_alerted / customers
    / nullif((SELECT count(DISTINCT userId) FROM later) / (SELECT count(DISTINCT userId) FROM visits), 0) AS lift
FROM shares
"""

RULE_LIMITS_SQL = f"""
WITH f AS MATERIALIZED ({TRAILING_FEATURES_SQL}), compared AS (
    SELECT 'HIGH' AS severity, CAST(amount AS DECIMAL(28,2)) AS v FROM f UNION ALL SELECT 'CRITICAL', window_total FROM f
    UNION ALL SELECT 'MEDIUM', window_count FROM f
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY severity ORDER BY v DESC) - 1 AS above, (SELECT count(*) FROM f) AS n FROM compared
), limits AS (
    SELECT severity, min(v) AS new_limit, max(above) AS new_alerts FROM ranked WHERE above * 200 <= n GROUP BY severity
), fired AS (SELECT severity, count(*) AS alerts FROM ({DETECTOR_ALERTS_SQL}) GROUP BY severity)
SELECT severity, coalesce(alerts, 0) AS current_alerts, new_limit, coalesce(new_alerts, 0) AS new_alerts
FROM (VALUES ('HIGH'), ('CRITICAL'), ('MEDIUM')) s(severity) LEFT JOIN limits USING (severity) LEFT JOIN fired USING (severity)
"""
