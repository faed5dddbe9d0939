WITH
-- with: outcomes
,
answered AS (
    SELECT o.*, CASE WHEN outcome = 'ok' THEN coalesce(made.id, CASE WHEN http_method <> 'POST' THEN o.id END) END
                AS note_id,
           (SELECT count(*) FROM notes) + sum(CASE WHEN outcome = 'ok'
               THEN CASE http_method WHEN 'POST' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END ELSE 0 END)
               OVER (ORDER BY o.call_id) AS n_now
    FROM outcomes o LEFT JOIN all_notes made USING (call_id)
),
versions AS (
    SELECT *, '-9223372036854775808'::BIGINT AS since FROM notes
    UNION ALL
    SELECT note_id, title, description, completed, created_date, call_id
    FROM answered WHERE outcome = 'ok' AND http_method IN ('POST', 'PUT')
)
SELECT call_id,
       CASE WHEN http_method NOT IN ('GET', 'POST', 'PUT', 'DELETE') THEN 405 WHEN outcome = 'invalid' THEN 422
            WHEN outcome = 'not_found' THEN 404 WHEN http_method = 'POST' THEN 201 ELSE 200 END AS http_status,
       v.id, v.title, v.description, v.completed, v.created_date,
       CASE WHEN http_method = 'GET' AND id_text IS NULL THEN n_now::BIGINT END AS n_notes
FROM answered a ASOF LEFT JOIN versions v ON a.note_id = v.id AND a.call_id >= v.since
