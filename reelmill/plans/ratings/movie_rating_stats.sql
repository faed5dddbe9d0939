WITH
-- with: valid_ratings
SELECT coalesce(m.movie_id, r.movie_id) AS movie_id, m.movie_id IS NOT NULL AS listed, title,
       count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating::DOUBLE) AS mean_rating, stddev_pop(rating::DOUBLE) AS stddev_rating
FROM movies m FULL JOIN valid_ratings r ON m.movie_id = r.movie_id
GROUP BY 1, 2, 3
