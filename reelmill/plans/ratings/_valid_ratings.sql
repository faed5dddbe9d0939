valid_ratings AS (
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
)
