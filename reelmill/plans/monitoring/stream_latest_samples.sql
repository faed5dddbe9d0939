WITH
-- with: samples
SELECT series_id, metric, ts, val, max(us) OVER () - us >= 300000000 AS stale
FROM samples LEFT JOIN metric_series USING (series_id)
QUALIFY ts = max(ts) OVER (PARTITION BY series_id)
