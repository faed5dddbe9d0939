WITH
-- with: gains
SELECT labels['handler'] AS handler, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ 'epoch') AS window_start,
       sum(gain) AS n_requests, coalesce(sum(gain) FILTER (labels['status'] = '5xx'), 0) AS n_errors,
       n_errors / nullif(n_requests, 0) AS error_ratio
FROM gains
WHERE metric = 'http_requests_total' AND labels['handler'] IS NOT NULL
GROUP BY 1, 2
