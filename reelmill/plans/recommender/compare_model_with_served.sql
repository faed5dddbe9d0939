WITH
-- with: vectors
,
-- with: scored
,
compared AS (
    SELECT *, list_inner_product(u, m) AS score
    FROM scored JOIN user_vectors USING (user_id) JOIN movie_vectors USING (movie_id)
),
favourites AS (
    SELECT first(movie_id ORDER BY prediction DESC, row_id) AS served,
           first(movie_id ORDER BY score DESC, row_id) AS modelled
    FROM compared GROUP BY user_id
)
SELECT count(*) AS n_compared, count(DISTINCT user_id) AS n_users, sqrt(avg(miss * miss)) AS rmse_served,
       sqrt(avg((score - rating) ** 2)) AS rmse_model, avg(abs(score - prediction)) AS mean_gap,
       (SELECT count(*) FROM favourites WHERE served <> modelled) AS n_changed
FROM compared
