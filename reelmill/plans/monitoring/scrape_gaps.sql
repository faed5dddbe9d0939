WITH
-- with: gains
,
distances AS (
    SELECT *, (us - epoch_us(last_ts))
              / CASE WHEN labels['job'] = 'api' THEN 10000000 ELSE 15000000 END AS n_intervals
    FROM gains
)
SELECT series_id, last_ts AS gap_start, ts AS gap_end, floor(n_intervals + 0.5)::BIGINT - 1 AS n_missed
FROM distances
WHERE n_intervals > 1.5
