WITH
-- with: valid_ratings
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       count(*) / (SELECT count(*) FROM valid_ratings) AS row_share,
       avg(rating::DOUBLE) AS mean_rating, median(rating::DOUBLE) AS median_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM valid_ratings
GROUP BY user_id
