WITH
-- with: vectors
,
file_cut AS (
    SELECT *, row_number() OVER (ORDER BY row_id) <= count(*) OVER () * 4 // 5 AS is_train FROM ratings
),
train AS (FROM file_cut WHERE is_train),
candidates AS (
    SELECT user_id, movie_id,
           row_number() OVER (PARTITION BY user_id ORDER BY list_inner_product(u, m) DESC, movie_id) AS place
    FROM user_vectors CROSS JOIN (FROM movie_vectors SEMI JOIN train USING (movie_id))
    ANTI JOIN train USING (user_id, movie_id)
)
SELECT user_id, count(*) AS n_relevant, count(*) FILTER (place <= 10) AS n_hits,
       n_hits / n_relevant AS recall, min(place) FILTER (place <= 10)::INT AS first_hit
FROM candidates
SEMI JOIN (FROM file_cut WHERE NOT is_train AND rating BETWEEN 4 AND 5) USING (user_id, movie_id)
GROUP BY user_id
