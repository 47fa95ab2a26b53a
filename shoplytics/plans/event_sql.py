"""Reference SQL (DuckDB dialect) for the event-log queries.

Each constant states, in plain SQL over the raw tables, what the matching
query in :mod:`shoplytics.plans.events` returns. Tests run both and compare.
``PARSED_EVENTS`` decodes ``event_messages`` the way the library does: it is
written for DuckDB's JSON functions and covers the payload shapes the shop's
producers and replays emit (flat objects, single quotes, trailing text).
"""

# Decoded events: one row per message; ids are JSON integers in 32-bit range,
# event_type a string (or a number's text), event_time ISO-8601 text in UTC.
PARSED_EVENTS = r"""
WITH raw_messages AS (
  SELECT "partition", "offset", "timestamp" AS record_time, topic, value,
         try(decode(value)) AS txt
  FROM event_messages
),
message_objects AS (
  SELECT *, CASE
      WHEN txt IS NULL THEN NULL
      WHEN json_valid(txt) THEN CASE WHEN json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END
      WHEN json_valid(regexp_extract(txt, '^\s*(\{[^{}]*\})', 1))
        THEN regexp_extract(txt, '^\s*(\{[^{}]*\})', 1)::JSON
      WHEN json_valid(replace(txt, '''', '"'))
        THEN CASE WHEN json_type(replace(txt, '''', '"')::JSON) = 'OBJECT' THEN replace(txt, '''', '"')::JSON END
    END AS j
  FROM raw_messages
),
payload_fields AS (
  SELECT "partition", "offset", record_time, topic, value, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(j, '$.user_id') AS INTEGER) END AS user_id,
    CASE WHEN json_type(j, '$.product_id') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(j, '$.product_id') AS INTEGER) END AS product_id,
    CASE WHEN json_type(j, '$.event_type') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(j, '$.event_type') END AS event_type,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
         THEN json_extract_string(j, '$.timestamp') END AS time_text
  FROM message_objects
),
parsed_events AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text,
        '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?')
      THEN CAST(replace(regexp_extract(time_text,
             '^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)?)', 1), 'T', ' ') AS TIMESTAMP)
        - to_minutes(coalesce(
            CASE regexp_extract(time_text, '[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?([+-])\d{2}(?::?\d{2})?$', 1)
              WHEN '+' THEN 1 WHEN '-' THEN -1 END
            * (try_cast(regexp_extract(time_text,
                 '[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?[+-](\d{2})(?::?\d{2})?$', 1) AS INTEGER) * 60
               + coalesce(try_cast(regexp_extract(time_text,
                 '[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?[+-]\d{2}:?(\d{2})$', 1) AS INTEGER), 0)),
            0))
    END AS event_time,
    lower(regexp_replace(event_type, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')) AS stage
  FROM payload_fields
)
"""

PARSED_EVENT_MESSAGES_SQL = PARSED_EVENTS + r"""
SELECT "partition", "offset", user_id, product_id, event_type, event_time FROM parsed_events
"""

INVALID_EVENT_MESSAGES_SQL = PARSED_EVENTS + r"""
SELECT "partition", "offset", reason FROM (
  SELECT "partition", "offset", CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN NOT is_object THEN 'not_object'
      WHEN user_id IS NULL THEN 'user_id'
      WHEN product_id IS NULL THEN 'product_id'
      WHEN event_type IS NULL THEN 'event_type'
      WHEN event_time IS NULL THEN 'event_time'
    END AS reason
  FROM parsed_events) WHERE reason IS NOT NULL
"""

EVENT_TYPE_AUDIT_SQL = PARSED_EVENTS + r"""
SELECT event_type, any_value(stage) AS normalized, count(*) AS messages
FROM parsed_events GROUP BY event_type
"""

DUPLICATE_PAYLOADS_SQL = r"""
SELECT value, count(*) AS copies,
       count(DISTINCT (topic, "partition", "offset")) AS positions
FROM event_messages WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""

EVENT_LATENESS_PROFILE_SQL = PARSED_EVENTS + r"""
SELECT date_trunc('hour', record_time) AS hour_start, count(*) AS events,
       count(*) FILTER (WHERE delay > 60) AS late_1m,
       count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay < 0) AS ahead,
       max(delay) AS max_delay_seconds, min(delay) AS min_delay_seconds
FROM (SELECT record_time, (epoch_us(record_time) - epoch_us(event_time)) / 1e6 AS delay
      FROM parsed_events WHERE event_time IS NOT NULL)
GROUP BY 1
"""

PRODUCT_EVENT_COUNTS_SQL = PARSED_EVENTS + r"""
SELECT product_id, event_type, count(*) AS event_count FROM parsed_events GROUP BY ALL
"""

TOP_PRODUCTS_SQL = PARSED_EVENTS + r"""
SELECT row_number() OVER (ORDER BY event_count DESC, product_id ASC NULLS FIRST,
                                   event_type COLLATE "C" ASC NULLS FIRST) AS position,
       product_id, event_type, event_count
FROM (SELECT product_id, event_type, count(*) AS event_count FROM parsed_events GROUP BY ALL)
"""

EVENT_TRENDS_SQL = PARSED_EVENTS + r"""
SELECT event_type, count(*) AS "count", date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end
FROM parsed_events WHERE event_time IS NOT NULL
GROUP BY event_type, date_trunc('minute', event_time)
"""

EVENT_TRENDS_DEDUPLICATED_SQL = PARSED_EVENTS + r"""
SELECT event_type, count(DISTINCT value) AS "count", date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end
FROM parsed_events WHERE event_time IS NOT NULL AND value IS NOT NULL
GROUP BY event_type, date_trunc('minute', event_time)
"""

FUNNEL_SUMMARY_EXACT_SQL = PARSED_EVENTS + r"""
SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       event_type, count(DISTINCT user_id) AS unique_users
FROM parsed_events WHERE event_time IS NOT NULL
GROUP BY event_type, date_trunc('minute', event_time)
"""

FUNNEL_CONVERSION_RATES_SQL = PARSED_EVENTS + r"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, clickers, carters, buyers,
       CASE WHEN clickers > 0 THEN carters / clickers END AS cart_rate,
       CASE WHEN carters > 0 THEN buyers / carters END AS purchase_rate
FROM (
  SELECT date_trunc('minute', event_time) AS window_start,
         count(DISTINCT user_id) FILTER (WHERE stage = 'click') AS clickers,
         count(DISTINCT user_id) FILTER (WHERE stage = 'add_to_cart') AS carters,
         count(DISTINCT user_id) FILTER (WHERE stage = 'purchase') AS buyers
  FROM parsed_events
  WHERE event_time IS NOT NULL AND stage IN ('click', 'add_to_cart', 'purchase')
  GROUP BY 1)
"""

USER_ENGAGEMENT_FEATURES_SQL = PARSED_EVENTS + r"""
SELECT user_id, num_views, num_cart_adds, num_purchases, session_duration,
       CASE WHEN num_views < 10 OR num_cart_adds / (num_views + 1) < 0.2 THEN 1 ELSE 0 END AS churn
FROM (
  SELECT user_id,
         count(*) FILTER (WHERE stage = 'click') AS num_views,
         count(*) FILTER (WHERE stage = 'add_to_cart') AS num_cart_adds,
         count(*) FILTER (WHERE stage = 'purchase') AS num_purchases,
         (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS session_duration
  FROM parsed_events WHERE user_id IS NOT NULL GROUP BY user_id)
"""

PRODUCT_FUNNEL_COUNTS_SQL = PARSED_EVENTS + r"""
SELECT product_id, count(*) AS events,
       count(DISTINCT user_id) FILTER (WHERE stage = 'click') AS clickers,
       count(DISTINCT user_id) FILTER (WHERE stage = 'add_to_cart') AS carters,
       count(DISTINCT user_id) FILTER (WHERE stage = 'purchase') AS buyers
FROM parsed_events
WHERE product_id IS NOT NULL AND stage IN ('click', 'add_to_cart', 'purchase')
GROUP BY product_id
"""

WINDOW_FEATURES_FROM_EVENTS_SQL = PARSED_EVENTS + r"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, num_views, num_cart_adds,
       num_purchases, 60.0 AS session_duration, CASE WHEN num_purchases > 0 THEN 0 ELSE 1 END AS churned
FROM (
  SELECT date_trunc('minute', event_time) AS window_start,
         count(DISTINCT user_id) FILTER (WHERE stage = 'click') AS num_views,
         count(DISTINCT user_id) FILTER (WHERE stage = 'add_to_cart') AS num_cart_adds,
         count(DISTINCT user_id) FILTER (WHERE stage = 'purchase') AS num_purchases
  FROM parsed_events WHERE event_time IS NOT NULL GROUP BY 1)
"""

DAILY_EVENT_SUMMARY_SQL = PARSED_EVENTS + r"""
SELECT CAST(event_time AS DATE) AS day, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products
FROM parsed_events WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

HOURLY_PRODUCT_LEADERBOARD_SQL = PARSED_EVENTS + r"""
SELECT hour_start, position, product_id, clicks FROM (
  SELECT hour_start, product_id, clicks,
         CAST(row_number() OVER (PARTITION BY hour_start ORDER BY clicks DESC, product_id) AS INTEGER)
           AS position
  FROM (SELECT date_trunc('hour', event_time) AS hour_start, product_id, count(*) AS clicks
        FROM parsed_events
        WHERE stage = 'click' AND product_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY 1, 2))
WHERE position <= 10
"""

EVENT_CONSOLE_STREAM_SQL = PARSED_EVENTS + r"""
SELECT user_id, product_id, event_type, time_text AS "timestamp" FROM parsed_events
"""

TREND_TABLE_UPSERT_SQL = PARSED_EVENTS + r"""
SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, event_type, count(*) AS "count"
FROM parsed_events WHERE event_time IS NOT NULL
GROUP BY event_type, date_trunc('minute', event_time)
"""

PRODUCT_CONVERSION_RATES_SQL = PARSED_EVENTS + r"""
SELECT product_id, clickers, carters, buyers,
       CASE WHEN clickers > 0 THEN carters / clickers END AS cart_rate,
       CASE WHEN carters > 0 THEN buyers / carters END AS purchase_rate
FROM (
  SELECT product_id,
         count(DISTINCT user_id) FILTER (WHERE stage = 'click') AS clickers,
         count(DISTINCT user_id) FILTER (WHERE stage = 'add_to_cart') AS carters,
         count(DISTINCT user_id) FILTER (WHERE stage = 'purchase') AS buyers
  FROM parsed_events
  WHERE product_id IS NOT NULL AND stage IN ('click', 'add_to_cart', 'purchase')
  GROUP BY product_id)
"""

LATE_ARRIVALS_PER_WINDOW_SQL = PARSED_EVENTS + r"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS events,
       count(*) FILTER (WHERE record_time > window_start + INTERVAL 3 MINUTE) AS late_events,
       count(*) FILTER (WHERE record_time > window_start + INTERVAL 3 MINUTE) / count(*) AS late_share
FROM (SELECT date_trunc('minute', event_time) AS window_start, record_time
      FROM parsed_events WHERE event_time IS NOT NULL)
GROUP BY window_start
"""

ABANDONED_CARTS_SQL = PARSED_EVENTS + r"""
, known AS (SELECT * FROM parsed_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL),
carts AS (SELECT user_id, product_id, max(event_time) AS added_at FROM known WHERE stage = 'add_to_cart' GROUP BY ALL)
SELECT user_id, product_id, added_at, (SELECT max(event_time) FROM known k WHERE k.user_id = c.user_id) AS last_seen
FROM carts c WHERE NOT EXISTS (
  SELECT 1 FROM known k WHERE k.user_id = c.user_id AND k.product_id = c.product_id AND k.stage = 'purchase' AND k.event_time >= c.added_at)
"""

USER_RETENTION_COHORTS_SQL = PARSED_EVENTS + r"""
, active AS (SELECT DISTINCT user_id, event_time::DATE AS day FROM parsed_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS cohort_day FROM active GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM firsts GROUP BY cohort_day)
SELECT cohort_day, (day - cohort_day)::INT AS days_later, cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM active JOIN firsts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY cohort_day, day, cohort_users
"""

# Joined to the counts that the stream jobs' history holds.
TREND_HISTORY_AUDIT_SQL = PARSED_EVENTS + r"""
, log AS (SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS s, event_type AS t, count(*) AS n FROM parsed_events WHERE event_time IS NOT NULL GROUP BY ALL),
history AS (SELECT window_start, window_end, event_type, max("count") AS n FROM trend_snapshots GROUP BY ALL)
SELECT coalesce(h.window_start, s) AS window_start, coalesce(h.window_end, s + INTERVAL 1 MINUTE) AS window_end, coalesce(event_type, t) AS event_type,
       coalesce(log.n, 0) AS logged, coalesce(h.n, 0) AS stored, coalesce(log.n, 0) - coalesce(h.n, 0) AS missing
FROM log FULL JOIN history h ON h.window_start = s AND h.window_end = s + INTERVAL 1 MINUTE AND h.event_type IS NOT DISTINCT FROM t
WHERE coalesce(log.n, 0) <> coalesce(h.n, 0)
"""
