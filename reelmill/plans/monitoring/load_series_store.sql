WITH
-- with: series
,
named AS (
    SELECT series_id, metric, coalesce(array_to_string(list_transform(
               list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ','), '') AS label_text
    FROM series
)
SELECT series_id, ts, metric, label_text, max(val) AS val, count(DISTINCT val) > 1 AS disputed
FROM named JOIN metric_samples USING (series_id)
WHERE isfinite(val)
GROUP BY ALL
