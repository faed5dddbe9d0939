WITH
-- with: reconciled
SELECT id, note[1] AS title, note[2] AS description, note[3] AS completed, note[4] AS created_date, written_by
FROM (SELECT id, note, 'service' AS written_by, 1 AS precedence FROM live
      UNION ALL
      SELECT note_id, wanted, 'batch', 2 FROM last_writes
      UNION ALL
      SELECT id, [title, description, completed, created_date], NULL, 3 FROM notes)
QUALIFY precedence = min(precedence) OVER (PARTITION BY id) AND note IS NOT NULL
