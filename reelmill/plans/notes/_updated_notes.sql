-- with: calls
,
-- Each stored note after its last valid PUT call.
updated_notes AS (
    SELECT id, title, description, completed, created_date, call_id,
           count(call_id) OVER (PARTITION BY id) AS n_updates
    FROM (SELECT *, NULL::BIGINT AS call_id FROM notes
          UNION ALL
          SELECT id, title, description, completed, created_date, call_id
          FROM calls SEMI JOIN notes USING (id) WHERE http_method = 'PUT' AND valid_body)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY call_id DESC NULLS LAST) = 1
)
