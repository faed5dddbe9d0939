WITH
-- with: gains
SELECT series_id, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ 'epoch') AS window_start,
       sum(gain) AS increase, increase / 300 AS per_second, count(*) FILTER (restart) AS n_restarts
FROM gains
WHERE regexp_matches(metric, '_(total|count|sum|bucket)$')
GROUP BY 1, 2
