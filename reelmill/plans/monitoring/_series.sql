-- The series index with its labels as a map.
series AS (
    SELECT series_id, metric, map_from_entries(list_filter(
               label_set, lambda e: e.label_name IS NOT NULL AND e.label_value IS NOT NULL)) AS labels
    FROM metric_series
)
