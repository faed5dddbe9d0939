WITH
-- with: logged
SELECT endpoint, http_method, http_status // 100 || 'xx' AS status_class, count(*) AS n_requests,
       count(duration_s) AS n_timed, coalesce(sum(duration_s), 0) AS duration_sum,
       sum(greatest(request_bytes, 0))::BIGINT AS request_bytes,
       sum(greatest(response_bytes, 0))::BIGINT AS response_bytes
FROM logged
GROUP BY 1, 2, 3
