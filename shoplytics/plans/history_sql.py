"""Reference SQL (DuckDB dialect) for the snapshot-history queries.

Each constant states what the matching query in
:mod:`shoplytics.plans.history` returns; tests run both and compare.
"""

# Lower-case and strip leading and trailing white space (ASCII and Unicode
# space separators such as no-break and ideographic spaces).
_NORMALIZED_TYPE = r"lower(regexp_replace(event_type, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'))"

FUNNEL_REGROUP_SUM_SQL = rf"""
SELECT window_start, window_end, {_NORMALIZED_TYPE} AS event_type, sum(unique_users)::BIGINT AS unique_users
FROM funnel_snapshots WHERE event_type IS NOT NULL
GROUP BY window_start, window_end, {_NORMALIZED_TYPE}
"""

FUNNEL_LATEST_SNAPSHOT_SQL = r"""
SELECT window_start, window_end, event_type, max(unique_users) AS unique_users, batch_time
FROM (SELECT *, max(batch_time) OVER (PARTITION BY window_start, window_end, event_type) AS newest
      FROM funnel_snapshots)
WHERE batch_time = newest
GROUP BY window_start, window_end, event_type, batch_time
"""

_WIDE_FROM = r"""
SELECT window_start, window_end,
       coalesce(sum(v) FILTER (WHERE t = 'click'), 0)::BIGINT AS num_views,
       coalesce(sum(v) FILTER (WHERE t = 'add_to_cart'), 0)::BIGINT AS num_cart_adds,
       coalesce(sum(v) FILTER (WHERE t = 'purchase'), 0)::BIGINT AS num_purchases,
       (epoch_us(window_end) - epoch_us(window_start)) / 1e6 AS session_duration
FROM ({inner}) GROUP BY window_start, window_end
"""

WINDOW_FEATURES_LATEST_SQL = _WIDE_FROM.format(inner=rf"""
  SELECT window_start, window_end, t, max(unique_users) AS v FROM (
    SELECT window_start, window_end, unique_users, batch_time, t,
           max(batch_time) OVER (PARTITION BY window_start, window_end, t) AS newest
    FROM (SELECT *, {_NORMALIZED_TYPE} AS t FROM funnel_snapshots WHERE event_type IS NOT NULL))
  WHERE batch_time = newest GROUP BY window_start, window_end, t
""")

WINDOW_FEATURES_SUMMED_SQL = _WIDE_FROM.format(inner=rf"""
  SELECT window_start, window_end, {_NORMALIZED_TYPE} AS t, unique_users AS v
  FROM funnel_snapshots WHERE event_type IS NOT NULL
""")

TRAINING_WINDOWS_NO_PURCHASE_SQL = r"""
SELECT window_start, window_end, num_views, num_cart_adds, num_purchases, session_duration,
       CASE WHEN num_purchases > 0 THEN 0 ELSE 1 END AS churned
FROM (
  SELECT window_start, window_end,
         coalesce(avg(unique_users) FILTER (WHERE event_type = 'click'), 0)::DOUBLE AS num_views,
         coalesce(avg(unique_users) FILTER (WHERE event_type = 'add_to_cart'), 0)::DOUBLE AS num_cart_adds,
         coalesce(avg(unique_users) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS num_purchases,
         (epoch_us(window_end) - epoch_us(window_start)) / 1e6 AS session_duration
  FROM funnel_snapshots WHERE event_type IS NOT NULL GROUP BY window_start, window_end)
"""

FUNNEL_COUNT_REGRESSIONS_SQL = r"""
SELECT DISTINCT r.window_start, r.event_type, r.batch_time, r.unique_users, p.previous_max
FROM funnel_snapshots r
JOIN LATERAL (
  SELECT max(e.unique_users) AS previous_max FROM funnel_snapshots e
  WHERE e.window_start = r.window_start AND e.event_type = r.event_type AND e.batch_time < r.batch_time
) p ON TRUE
WHERE r.event_type IS NOT NULL AND r.unique_users < p.previous_max
"""

TREND_HISTORY_COLLAPSE_SQL = r"""
SELECT window_start, window_end, event_type, max("count") AS max_count, count(*) AS snapshots,
       count(DISTINCT "count") AS distinct_counts
FROM trend_snapshots GROUP BY window_start, window_end, event_type
"""

LATEST_FUNNEL_SQL = r"""
SELECT CAST(row_number() OVER w AS INTEGER) AS position, window_start, window_end, event_type,
       unique_users, batch_time
FROM funnel_snapshots
WINDOW w AS (ORDER BY window_end DESC, window_start DESC, batch_time DESC,
             event_type COLLATE "C" ASC NULLS FIRST, unique_users DESC)
QUALIFY position <= 100
"""

LATEST_TRENDS_SQL = r"""
SELECT CAST(row_number() OVER w AS INTEGER) AS position, event_type, "count", window_start, window_end
FROM trend_snapshots
WINDOW w AS (ORDER BY window_end DESC, window_start DESC, event_type COLLATE "C" ASC NULLS FIRST,
             "count" DESC)
QUALIFY position <= 100
"""

LATEST_PREDICTIONS_SQL = r"""
SELECT CAST(row_number() OVER w AS INTEGER) AS position, num_views, num_cart_adds, session_duration,
       window_start, window_end, churn_risk, churn_probability, batch_time
FROM stored_predictions
WINDOW w AS (ORDER BY window_end DESC, batch_time DESC, window_start DESC, churn_probability DESC,
             num_views DESC, num_cart_adds DESC, churn_risk DESC, session_duration DESC)
QUALIFY position <= 100
"""

CHURN_TREND_SERIES_SQL = rf"""
SELECT CAST(row_number() OVER (ORDER BY position DESC) AS INTEGER) AS position, window_end, churn_probability
FROM ({LATEST_PREDICTIONS_SQL})
"""

LATEST_PREDICTION_PER_WINDOW_SQL = r"""
SELECT window_start, window_end, num_views, num_cart_adds, session_duration, churn_probability,
       batch_time, refreshes
FROM (SELECT *, count(*) OVER (PARTITION BY window_start, window_end) AS refreshes,
             row_number() OVER (PARTITION BY window_start, window_end
                                ORDER BY batch_time DESC, churn_probability DESC, num_views DESC,
                                         num_cart_adds DESC, session_duration DESC) AS rn
      FROM stored_predictions)
WHERE rn = 1
"""

_RISK = r"""CASE WHEN churn_probability >= 0.8 THEN 'High' WHEN churn_probability >= 0.5 THEN 'Medium'
     WHEN churn_probability IS NOT NULL THEN 'Low' END"""

PREDICTION_RISK_LEVELS_SQL = rf"""
SELECT window_start, window_end, batch_time, round_even(churn_probability, 2) AS probability,
       {_RISK} AS risk_level
FROM stored_predictions
"""

PREDICTION_BATCH_SUMMARY_SQL = rf"""
SELECT batch_time, count(*) AS windows,
       count(*) FILTER (WHERE r = 'High') AS high, count(*) FILTER (WHERE r = 'Medium') AS medium,
       count(*) FILTER (WHERE r = 'Low') AS low, avg(churn_probability) AS mean_probability,
       max(window_end) AS newest_window_end
FROM (SELECT *, {_RISK} AS r FROM stored_predictions)
GROUP BY batch_time
"""

FUNNEL_HISTORY_COMPACTION_SQL = r"""
WITH marked AS (
  SELECT *, max(batch_time) OVER (PARTITION BY window_start, window_end, event_type) AS last,
         batch_time >= (SELECT max(batch_time) FROM funnel_snapshots) - INTERVAL 24 HOURS AS recent,
         row_number() OVER (PARTITION BY window_start, window_end, event_type ORDER BY batch_time DESC, unique_users DESC) AS place
  FROM funnel_snapshots)
SELECT window_start, window_end, event_type, unique_users, batch_time FROM marked WHERE recent OR place = 1
"""

CHURN_PREDICTION_OUTCOMES_SQL = f"""
WITH predicted AS ({LATEST_PREDICTION_PER_WINDOW_SQL}), ended AS ({WINDOW_FEATURES_LATEST_SQL})
SELECT window_start::DATE AS day,
       CASE WHEN churn_probability >= 0.8 THEN 'High' WHEN churn_probability >= 0.5 THEN 'Medium' ELSE 'Low' END AS churn_risk_level,
       count(*) AS windows, count(*) FILTER (WHERE ended.num_purchases = 0) AS churned,
       count(*) FILTER (WHERE ended.num_purchases = 0) / count(*) AS churn_rate, avg(churn_probability) AS mean_probability
FROM predicted JOIN ended USING (window_start, window_end) GROUP BY ALL
"""
