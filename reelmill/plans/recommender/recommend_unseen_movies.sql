WITH
-- with: unrated_pairs
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS place,
       movie_id, score, title
FROM unrated_pairs LEFT JOIN movies USING (movie_id)
QUALIFY place <= 10
