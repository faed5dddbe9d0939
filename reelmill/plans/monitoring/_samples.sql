-- One finite value per series and time.
samples AS (
    SELECT series_id, ts, epoch_us(ts) AS us, max(val) AS val
    FROM metric_samples WHERE isfinite(val) GROUP BY series_id, ts
)
