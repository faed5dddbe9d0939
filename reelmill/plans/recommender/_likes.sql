likes AS (
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 4 AND 5
),
fans AS (SELECT movie_id, count(*) AS n_fans FROM likes GROUP BY movie_id)
