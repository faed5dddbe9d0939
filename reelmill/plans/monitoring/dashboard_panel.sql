WITH
-- with: series
,
-- with: samples
,
steps AS (
    SELECT CASE WHEN metric = 'http_request_duration_seconds_count' AND labels['handler'] = '/predictions/'
                THEN 'A'
                WHEN metric = 'process_cpu_seconds_total' AND labels['instance'] = 'localhost:9090'
                THEN 'B'
           END AS ref_id,
           series_id, labels['instance'] AS instance, step_us
    FROM series CROSS JOIN generate_series(
        epoch_us(TIMESTAMP '2024-12-19 19:32:18.273'), epoch_us(TIMESTAMP '2024-12-19 20:51:55.745'), 15000000
    ) grid (step_us)
    WHERE ref_id IS NOT NULL
)
SELECT ref_id, steps.series_id, instance, make_timestamptz(step_us) AS step_ts, val
FROM steps ASOF JOIN samples ON steps.series_id = samples.series_id AND step_us >= us
WHERE step_us - us < 300000000
