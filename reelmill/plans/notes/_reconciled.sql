-- with: outcomes
,
last_ids AS (
    SELECT greatest(max(id) FILTER (was_read), 0) AS as_read, greatest(max(id), 0) AS by_now
    FROM (SELECT id, true AS was_read FROM notes UNION ALL SELECT id, false FROM note_live_writes)
),
-- The write calls. Their new notes are numbered on behind those of the service.
writes AS (
    SELECT call_id, outcome, CASE WHEN outcome <> 'invalid' THEN coalesce(n.id, o.id) END AS named_id,
           named_id + CASE WHEN outcome = 'ok' AND named_id > as_read THEN by_now - as_read ELSE 0 END
               AS note_id,
           CASE WHEN http_method <> 'DELETE' THEN [o.title, o.description, o.completed, o.created_date] END
               AS wanted
    FROM outcomes o LEFT JOIN all_notes n USING (call_id), last_ids
    WHERE http_method IN ('POST', 'PUT', 'DELETE')
),
last_writes AS (
    FROM writes WHERE outcome = 'ok' QUALIFY call_id = max(call_id) OVER (PARTITION BY note_id)
),
-- The notes that the service has changed; a deleted one is null.
live AS (
    SELECT id, CASE WHEN NOT deleted THEN [title, description, completed, created_date] END AS note
    FROM note_live_writes
    EXCEPT
    SELECT id, [title, description, completed, created_date] FROM notes
)
