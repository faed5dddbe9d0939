WITH
-- with: outcomes
SELECT call_id, outcome,
       CASE WHEN outcome = 'invalid' THEN NULL WHEN http_method = 'POST' THEN made.id ELSE o.id END AS note_id
FROM outcomes o LEFT JOIN all_notes made USING (call_id)
