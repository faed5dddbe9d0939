SELECT 'ratings' AS table_name, count(*) AS n_rows, 5 AS n_columns,
       5 * count(*) - count(row_id) - count(user_id) - count(movie_id) - count(rating)
       - count(rated_at) AS n_nulls
FROM ratings
UNION ALL
SELECT 'movies', count(*), 3, 3 * count(*) - count(movie_id) - count(title) - count(genres) FROM movies
UNION ALL
SELECT 'predictions', count(*), 6,
       6 * count(*) - count(row_id) - count(user_id) - count(movie_id) - count(rating)
       - count(rated_at) - count(prediction)
FROM predictions
