WITH
-- with: vectors
,
arrived AS (
    SELECT strftime(make_timestamp(rated_at::BIGINT * 1000000), '%Y-%m') AS rated_month,
           CASE WHEN u IS NOT NULL AND m IS NOT NULL THEN list_inner_product(u, m) - rating END AS miss
    FROM ratings LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rated_at IS NOT NULL
)
SELECT rated_month, count(*) AS n_ratings, count(miss) AS n_scored,
       (n_ratings - n_scored) / n_ratings AS cold_share, sqrt(avg(miss * miss)) AS rmse
FROM arrived
GROUP BY rated_month
