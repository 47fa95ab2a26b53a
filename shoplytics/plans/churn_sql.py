"""Reference SQL (DuckDB dialect) for the churn queries with an exact answer.

Training and model scoring have no exact answer (a random forest), so only
the rule-based labels, the report, the split and request validation appear.
"""

LOW_ENGAGEMENT_RULE = r"""CASE WHEN num_views IS NULL OR num_cart_adds IS NULL THEN NULL
     WHEN num_views < 10 OR num_cart_adds / (num_views + 1) < 0.2 THEN 1 ELSE 0 END"""

SESSION_LOW_ENGAGEMENT_LABELS_SQL = rf"""
SELECT session_id, churn_rule, churn, churn_rule = churn AS agrees
FROM (SELECT *, {LOW_ENGAGEMENT_RULE} AS churn_rule FROM training_sessions)
"""

CLASSIFICATION_REPORT_SQL = rf"""
WITH pairs AS (
  SELECT churn AS label, {LOW_ENGAGEMENT_RULE} AS pred FROM training_sessions
  WHERE num_views IS NOT NULL AND num_cart_adds IS NOT NULL),
c AS (
  SELECT count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp
  FROM pairs),
k AS (
  SELECT *, tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS total,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
         CASE WHEN tn + fp + fn + tp > 0 THEN (tn + tp) / (tn + fp + fn + tp) ELSE 0 END AS acc
  FROM c),
f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1
  FROM k)
SELECT '0' AS "row", p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN total > 0 THEN (p0 * s0 + p1 * s1) / total ELSE 0 END,
  CASE WHEN total > 0 THEN (r0 * s0 + r1 * s1) / total ELSE 0 END,
  CASE WHEN total > 0 THEN (f0 * s0 + f1 * s1) / total ELSE 0 END, total FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, total FROM f
"""

TRAIN_TEST_SPLIT_SQL = r"""
SELECT session_id,
       CASE WHEN ('0x' || substr(md5('42:' || session_id), 1, 8))::BIGINT % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM training_sessions
"""

_FIELD = r"""CASE
      WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.{f}') AS BIGINT)
      WHEN json_type(j, '$.{f}') = 'DOUBLE' THEN CASE
        WHEN json_extract(j, '$.{f}')::DOUBLE = floor(json_extract(j, '$.{f}')::DOUBLE)
         AND json_extract(j, '$.{f}')::DOUBLE >= -9.223372036854775808e18
         AND json_extract(j, '$.{f}')::DOUBLE < 9.223372036854775808e18
        THEN json_extract(j, '$.{f}')::DOUBLE::BIGINT END
      WHEN json_type(j, '$.{f}') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(j, '$.{f}'), '\s*[+-]?[0-9]+\s*')
        THEN try_cast(trim(json_extract_string(j, '$.{f}')) AS BIGINT)
    END"""

VALIDATE_SCORE_REQUESTS_SQL = rf"""
WITH parsed AS (
  SELECT request_id, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM score_requests),
fields AS (
  SELECT request_id, j IS NOT NULL AS is_object,
    {_FIELD.format(f="num_views")} AS v, {_FIELD.format(f="num_cart_adds")} AS c,
    {_FIELD.format(f="session_duration")} AS d
  FROM parsed),
checked AS (
  SELECT *, CASE WHEN NOT is_object THEN 'not_object' WHEN v IS NULL THEN 'num_views'
                 WHEN c IS NULL THEN 'num_cart_adds' WHEN d IS NULL THEN 'session_duration' END AS reason
  FROM fields)
SELECT request_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN v END AS num_views,
       CASE WHEN reason IS NULL THEN c END AS num_cart_adds,
       CASE WHEN reason IS NULL THEN d END AS session_duration
FROM checked
"""
