-- with: vectors
,
unrated_pairs AS (
    SELECT user_id, movie_id, list_inner_product(u, m) AS score
    FROM user_vectors CROSS JOIN movie_vectors ANTI JOIN ratings USING (user_id, movie_id)
)
