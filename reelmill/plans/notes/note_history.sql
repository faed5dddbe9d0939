WITH
-- with: calls
,
events AS (
    SELECT id, NULL::BIGINT AS call_id, NULL::TIMESTAMPTZ AS called_at, false AS deletes,
           title, description, completed
    FROM notes
    UNION ALL
    SELECT id, call_id, called_at, http_method = 'DELETE', title, description, completed
    FROM calls SEMI JOIN notes USING (id)
    WHERE http_method = 'DELETE' OR (http_method = 'PUT' AND valid_body)
)
SELECT id, row_number() OVER in_order - 1 AS version_no, title, description, completed,
       called_at AS valid_from, lead(called_at) OVER in_order AS valid_to,
       lead(deletes, 1, false) OVER in_order AS deleted
FROM events
WINDOW in_order AS (PARTITION BY id ORDER BY call_id NULLS FIRST)
QUALIFY NOT bool_or(deletes) OVER in_order
