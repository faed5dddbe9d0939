WITH
-- with: gains
,
runs AS (
    SELECT *, count(*) FILTER (usage < 80) OVER (PARTITION BY series_id ORDER BY ts) AS run_no
    FROM (SELECT *, 100 * gain / ((us - epoch_us(last_ts)) / 1000000) AS usage
          FROM gains WHERE metric = 'process_cpu_seconds_total')
)
SELECT series_id, min(last_ts) AS started_at, any_value(labels['instance']) AS instance, max(ts) AS ended_at,
       count(*) AS n_spans, max(usage) AS peak_usage
FROM runs
WHERE usage >= 80
GROUP BY series_id, run_no
