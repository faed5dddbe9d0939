-- with: calls
,
-- The stored notes and those that valid POST calls add, each with the call that added it.
all_notes AS (
    SELECT *, NULL::BIGINT AS call_id FROM notes
    UNION ALL
    SELECT (SELECT greatest(max(id), 0) FROM notes) + row_number() OVER (ORDER BY call_id),
           title, description, completed, created_date, call_id
    FROM calls WHERE http_method = 'POST' AND valid_body
)
