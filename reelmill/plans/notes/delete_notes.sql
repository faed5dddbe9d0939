WITH
-- with: calls
,
deletes AS (
    SELECT call_id, id, call_id = min(call_id) OVER (PARTITION BY id) AS is_first
    FROM calls WHERE http_method = 'DELETE'
)
SELECT call_id,
       CASE WHEN d.id IS NULL THEN 'invalid' WHEN n.id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       d.id, title, description, completed, created_date
FROM deletes d LEFT JOIN notes n ON n.id = d.id AND is_first
