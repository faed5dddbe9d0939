WITH RECURSIVE
valid AS (
    SELECT user_id, movie_id, rating::DOUBLE AS rating, avg(rating::DOUBLE) OVER () AS mu
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
),
-- Every rating carries the offsets of its user and its movie from one iteration to the next.
fitted AS (
    SELECT *, 0 AS iteration, 0::DOUBLE AS user_offset, 0::DOUBLE AS movie_offset FROM valid
    UNION ALL
    SELECT user_id, movie_id, rating, mu, iteration + 1,
           sum(rating - mu - new_offset) OVER (PARTITION BY user_id)
           / (count(*) OVER (PARTITION BY user_id) + 10),
           new_offset
    FROM (
        SELECT *, sum(rating - mu - user_offset) OVER (PARTITION BY movie_id)
                  / (count(*) OVER (PARTITION BY movie_id) + 10) AS new_offset
        FROM fitted WHERE iteration < 10)
)
SELECT 'user' AS side, user_id AS id, count(*) AS n_ratings, any_value(mu + user_offset) AS estimate
FROM fitted WHERE iteration = 10 GROUP BY user_id
UNION ALL
SELECT 'movie', movie_id, count(*), any_value(mu + movie_offset)
FROM fitted WHERE iteration = 10 GROUP BY movie_id
