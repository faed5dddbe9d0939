SELECT id, title, description, completed, created_date FROM notes
