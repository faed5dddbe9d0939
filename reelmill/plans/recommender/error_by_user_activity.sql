WITH
-- with: scored
SELECT CASE WHEN n >= 500 THEN 500 WHEN n >= 100 THEN 100 WHEN n >= 20 THEN 20 WHEN n >= 1 THEN 1
            ELSE 0 END AS band_from,
       count(DISTINCT user_id) AS n_users, count(*) AS n_scored,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, avg(miss) AS mean_error
FROM scored LEFT JOIN (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id) USING (user_id)
GROUP BY band_from
