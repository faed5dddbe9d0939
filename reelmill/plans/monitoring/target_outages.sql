WITH
-- with: series
,
-- with: samples
,
runs AS (
    SELECT *, lead(ts) OVER by_time AS next_ts, count(*) FILTER (val <> 0) OVER by_time AS run_no
    FROM samples JOIN series USING (series_id)
    WHERE metric = 'up'
    WINDOW by_time AS (PARTITION BY series_id ORDER BY ts)
)
SELECT series_id, min(ts) AS started_at, any_value(labels['instance']) AS instance, max(ts) AS last_down_at,
       last(next_ts ORDER BY ts) AS recovered_at, count(*) AS n_failed
FROM runs
WHERE val = 0
GROUP BY series_id, run_no
