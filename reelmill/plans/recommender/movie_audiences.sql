WITH
-- with: unrated_pairs
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id)::INT AS place,
       user_id, score
FROM unrated_pairs
QUALIFY place <= 10
