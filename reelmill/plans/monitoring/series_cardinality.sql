WITH
-- with: series
SELECT metric, entry.key AS label_name, count(DISTINCT series_id) AS n_series,
       count(DISTINCT entry.value) AS n_values, count(ts) AS n_samples
FROM (SELECT series_id, metric, unnest(map_entries(labels)) AS entry FROM series)
LEFT JOIN (SELECT DISTINCT series_id, ts FROM metric_samples) USING (series_id)
GROUP BY 1, 2
