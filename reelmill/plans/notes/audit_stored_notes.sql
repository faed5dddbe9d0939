SELECT id, 'id' AS field_name, id::VARCHAR AS found FROM notes WHERE id <= 0
UNION ALL
SELECT id, 'title', title FROM notes WHERE title IS NULL OR length(title) NOT BETWEEN 3 AND 50
UNION ALL
SELECT id, 'description', description FROM notes
WHERE description IS NULL OR length(description) NOT BETWEEN 3 AND 50
UNION ALL
SELECT id, 'completed', completed FROM notes WHERE completed IS NULL OR length(completed) > 8
UNION ALL
SELECT id, 'created_date', created_date FROM notes
WHERE created_date IS NULL OR created_date LIKE '0000%'
   OR strftime(try_strptime(created_date, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') IS DISTINCT FROM created_date
