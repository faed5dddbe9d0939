WITH
-- with: vectors
,
directed AS (SELECT *, sqrt(list_inner_product(m, m)) AS norm FROM movie_vectors WHERE norm > 0),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id,
           round(list_inner_product(a.m, b.m) / (a.norm * b.norm), 9) AS similarity
    FROM directed a JOIN directed b ON a.movie_id <> b.movie_id
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)::INT AS place,
       similar_movie_id, similarity
FROM pairs
QUALIFY place <= 10
