WITH
-- with: samples
SELECT series_id, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ 'epoch') AS window_start,
       count(*) AS n_samples, min(val) AS min_val, max(val) AS max_val, avg(val) AS mean_val,
       arg_max(val, ts) AS last_val
FROM samples
GROUP BY 1, 2
