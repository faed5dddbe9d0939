WITH
-- with: histogram
SELECT 'api_request_counter' AS metric, http_method, endpoint, http_status::VARCHAR AS detail,
       count(*)::DOUBLE AS val
FROM logged GROUP BY http_method, endpoint, http_status
UNION ALL
SELECT 'api_request_summary_bucket', http_method, endpoint, le, bucket_count FROM histogram
UNION ALL
SELECT 'api_request_summary_count', http_method, endpoint, '', total_count FROM histogram WHERE le = '+Inf'
UNION ALL
SELECT 'api_request_summary_sum', http_method, endpoint, '', total_sum FROM histogram WHERE le = '+Inf'
