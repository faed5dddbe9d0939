WITH
-- with: valid_ratings
,
ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, row_id DESC
           ) = 1 AS is_current
    FROM valid_ratings
)
SELECT movie_id, count(*) FILTER (is_current) AS n_users,
       avg(rating::DOUBLE) FILTER (is_current) AS mean_rating, count(*) FILTER (NOT is_current) AS n_replaced
FROM ranked
GROUP BY movie_id
