WITH
-- with: scored
,
movie_genres AS (
    SELECT DISTINCT movie_id, lower(trim(piece, ' ')) AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE genre <> ''
)
SELECT coalesce(genre, 'unknown') AS genre, count(DISTINCT movie_id) AS n_movies, count(*) AS n_scored,
       sqrt(avg(miss * miss)) AS rmse
FROM scored LEFT JOIN movie_genres USING (movie_id)
GROUP BY 1
