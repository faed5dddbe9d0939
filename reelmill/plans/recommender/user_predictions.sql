SELECT row_id, user_id, movie_id, rating, rated_at, prediction
FROM predictions
WHERE user_id = (
    SELECT user_id FROM predictions WHERE user_id IS NOT NULL
    GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
