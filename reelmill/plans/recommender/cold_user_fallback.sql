WITH
-- with: likes
,
cold AS (
    SELECT DISTINCT user_id FROM ratings ANTI JOIN user_factors USING (user_id) WHERE user_id IS NOT NULL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_fans DESC, movie_id)::INT AS place,
       movie_id, n_fans
FROM cold CROSS JOIN fans ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY place <= 10
