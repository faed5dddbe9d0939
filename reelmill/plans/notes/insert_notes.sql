WITH
-- with: created
FROM all_notes
