-- with: series
,
-- with: samples
,
-- Each sample but a series' first, with the one before it and what a counter gained in between.
gains AS (
    SELECT *, val < last_val AS restart, CASE WHEN restart THEN val ELSE val - last_val END AS gain
    FROM (SELECT *, lag(val) OVER by_time AS last_val, lag(ts) OVER by_time AS last_ts
          FROM samples WINDOW by_time AS (PARTITION BY series_id ORDER BY ts))
    JOIN series USING (series_id)
    WHERE last_val IS NOT NULL
)
