WITH
-- with: logged
,
ticked AS (
    SELECT *, floor(epoch_us(ts) / 10000000)::BIGINT + 1 AS tick_no,
           max(tick_no) OVER (PARTITION BY instance) AS last_no,
           'handler=' || endpoint || ',instance=' || instance || ',job=api' AS place,
           ',method=' || http_method AS method
    FROM logged
),
timed AS (FROM ticked WHERE duration_s IS NOT NULL),
increments AS (
    SELECT 'http_requests_total' AS metric,
           place || method || ',status=' || http_status // 100 || 'xx' AS label_text,
           1::DOUBLE AS amount, tick_no, last_no
    FROM ticked
    UNION ALL
    SELECT 'http_request_duration_seconds_count', place || method, 1, tick_no, last_no FROM timed
    UNION ALL
    SELECT 'http_request_duration_seconds_sum', place || method, duration_s, tick_no, last_no FROM timed
    UNION ALL
    SELECT 'http_request_duration_seconds_bucket', place || ',le=' || le || method,
           (duration_s <= le::DOUBLE)::INT, tick_no, last_no
    FROM timed CROSS JOIN (VALUES ('0.1'), ('0.5'), ('1.0'), ('+Inf')) bounds (le)
)
SELECT metric, label_text, max(last_no) - min(tick_no) + 1 AS n_samples,
       make_timestamptz(min(tick_no) * 10000000) AS first_ts,
       make_timestamptz(max(last_no) * 10000000) AS last_ts, sum(amount) AS last_val
FROM increments
GROUP BY metric, label_text
