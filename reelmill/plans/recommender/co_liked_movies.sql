WITH
-- with: likes
,
shared AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2 HAVING n_common >= 3
),
measured AS (
    SELECT shared.*, n_common / (own.n_fans + other.n_fans - n_common) AS jaccard
    FROM shared JOIN fans own USING (movie_id) JOIN fans other ON other.movie_id = other_movie_id
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, other_movie_id)::INT AS place,
       other_movie_id, n_common, jaccard
FROM measured
QUALIFY place <= 10
