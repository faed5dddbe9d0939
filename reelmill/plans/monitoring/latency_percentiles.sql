WITH
-- with: logged
,
hours AS (
    SELECT endpoint, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ 'epoch') AS hour_start, count(*) AS n_timed,
           list(duration_s ORDER BY duration_s) AS sorted
    FROM logged WHERE duration_s IS NOT NULL GROUP BY 1, 2
)
SELECT endpoint, hour_start, n_timed, sorted[(50 * n_timed + 99) // 100] AS p50,
       sorted[(95 * n_timed + 99) // 100] AS p95, sorted[(99 * n_timed + 99) // 100] AS p99,
       sorted[-1] AS max_s
FROM hours
