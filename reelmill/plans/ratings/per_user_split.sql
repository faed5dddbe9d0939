WITH
-- with: valid_ratings
,
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS k,
           row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS FIRST, row_id) - 1 AS user_pos
    FROM valid_ratings
)
SELECT row_id, user_pos, CASE WHEN user_pos < k - k // 5 THEN 'train' ELSE 'test' END AS split,
       user_id, movie_id, rating, rated_at
FROM numbered
