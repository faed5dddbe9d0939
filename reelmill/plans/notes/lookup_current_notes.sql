WITH
-- with: final_notes
SELECT call_id,
       CASE WHEN c.id IS NULL THEN 'invalid' WHEN n.id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       c.id, n.title, n.description, n.completed, n.created_date
FROM calls c LEFT JOIN final_notes n ON n.id = c.id
WHERE http_method = 'GET' AND id_text IS NOT NULL
