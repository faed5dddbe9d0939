WITH
-- with: updated_notes
SELECT id, title, description, completed, created_date, n_updates FROM updated_notes
