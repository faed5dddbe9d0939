WITH
-- with: logged
SELECT endpoint,
       make_timestamptz((floor(epoch_us(ts) / 60000000)::BIGINT - minutes_back) * 60000000) AS window_start,
       count(*) AS n_requests, count(*) FILTER (http_status >= 500) AS n_errors,
       n_errors / n_requests AS error_ratio
FROM logged CROSS JOIN range(5) back (minutes_back)
GROUP BY 1, 2
HAVING n_requests >= 10 AND 20 * n_errors > n_requests
