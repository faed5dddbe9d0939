-- with: created
,
outcomes AS (
    SELECT c.*,
           CASE WHEN NOT CASE http_method WHEN 'POST' THEN valid_body
                              WHEN 'PUT' THEN valid_body AND c.id IS NOT NULL
                              WHEN 'DELETE' THEN c.id IS NOT NULL
                              WHEN 'GET' THEN c.id IS NOT NULL OR id_text IS NULL
                              ELSE false END THEN 'invalid'
                WHEN http_method = 'POST' OR id_text IS NULL THEN 'ok'
                WHEN n.id IS NULL OR n.call_id > c.call_id THEN 'not_found'
                WHEN bool_or(http_method = 'DELETE' AND (n.call_id IS NULL OR n.call_id < c.call_id)) OVER (
                     PARTITION BY c.id ORDER BY c.call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     THEN 'not_found'
                ELSE 'ok' END AS outcome
    FROM calls c LEFT JOIN all_notes n ON n.id = c.id
)
