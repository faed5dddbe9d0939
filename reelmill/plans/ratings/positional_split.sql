SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS pos,
       CASE WHEN pos < count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS split,
       user_id, movie_id, rating, rated_at
FROM ratings
