SELECT row_number() OVER (ORDER BY row_id)::INT AS place,
       row_id, user_id, movie_id, rating, rated_at, prediction
FROM predictions
QUALIFY place <= 20
