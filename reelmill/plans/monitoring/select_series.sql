WITH
-- with: series
SELECT series_id,
       array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',')
           AS label_text,
       ts, val
FROM series JOIN metric_samples USING (series_id)
WHERE metric = 'http_requests_total' AND labels['job'] = 'api' AND labels['status'] = '5xx'
  AND ts BETWEEN TIMESTAMPTZ '2024-12-19 19:32:18.273+00' AND TIMESTAMPTZ '2024-12-19 20:51:55.745+00'
