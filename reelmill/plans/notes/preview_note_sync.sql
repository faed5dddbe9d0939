WITH
-- with: reconciled
SELECT call_id,
       CASE WHEN w.outcome <> 'ok' THEN w.outcome
            WHEN call_id NOT IN (SELECT call_id FROM last_writes) THEN 'superseded'
            WHEN live.id IS NOT NULL AND live.note IS DISTINCT FROM wanted THEN 'conflict'
            ELSE 'applied' END AS outcome,
       note_id
FROM writes w LEFT JOIN live ON live.id = note_id
