WITH
-- with: updated_notes
SELECT id, title, description, completed, created_date, call_id AS last_call_id
FROM updated_notes ANTI JOIN (FROM calls WHERE http_method = 'DELETE') USING (id)
