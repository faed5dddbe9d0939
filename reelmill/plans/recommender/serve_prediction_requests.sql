WITH
-- with: asked
,
-- with: best
SELECT request_id,
       CASE WHEN user_id IS NULL THEN 'invalid' WHEN row_id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       user_id, movie_id, rating, prediction
FROM asked LEFT JOIN best USING (user_id)
