WITH
-- with: best
SELECT user_id, row_id, movie_id, rating, prediction FROM best
