WITH
-- with: asked
SELECT user_id, count(*) AS n_requests, min(ts) AS first_ts, max(ts) AS last_ts,
       EXISTS (FROM ratings WHERE ratings.user_id = asked.user_id) AS has_ratings
FROM asked ANTI JOIN predictions USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
