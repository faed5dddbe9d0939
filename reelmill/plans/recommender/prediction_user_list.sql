SELECT user_id, min(row_id) AS first_row_id, row_number() OVER (ORDER BY min(row_id)) - 1 AS pos
FROM predictions
WHERE user_id IS NOT NULL
GROUP BY user_id
