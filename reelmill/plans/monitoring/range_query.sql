WITH
-- with: samples
,
steps AS (
    SELECT DISTINCT series_id, (floor(us / 60000000)::BIGINT + ahead) * 60000000 AS step_us
    FROM samples CROSS JOIN range(6) minutes (ahead)
)
SELECT steps.series_id, make_timestamptz(step_us) AS step_ts, ts AS sample_ts, val
FROM steps ASOF JOIN samples ON steps.series_id = samples.series_id AND step_us >= us
WHERE step_us - us < 300000000
