WITH
-- with: vectors
SELECT row_id, user_id, movie_id, rating, rated_at, list_inner_product(u, m)::FLOAT AS prediction
FROM ratings JOIN user_vectors USING (user_id) JOIN movie_vectors USING (movie_id)
