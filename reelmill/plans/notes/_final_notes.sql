-- with: outcomes
,
final_notes AS (
    SELECT id, title, description, completed, created_date
    FROM (SELECT *, false AS deleted FROM all_notes
          UNION ALL
          SELECT id, title, description, completed, created_date, call_id, http_method = 'DELETE'
          FROM outcomes WHERE outcome = 'ok' AND http_method IN ('PUT', 'DELETE'))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY call_id DESC NULLS LAST) = 1 AND NOT deleted
)
