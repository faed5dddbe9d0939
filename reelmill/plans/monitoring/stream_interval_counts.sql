WITH
-- with: logged
SELECT time_bucket(INTERVAL 10 SECOND, ts, TIMESTAMPTZ 'epoch') AS window_start,
       http_method, endpoint, http_status, count(*) AS n_requests
FROM logged
WHERE epoch_us(logged_at) - epoch_us(ts) <= 600000000
GROUP BY ALL
