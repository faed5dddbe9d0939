WITH
-- with: file_cut
SELECT row_id, user_id, movie_id, rating, rated_at
FROM file_cut
WHERE NOT is_train
  AND user_id IN (SELECT user_id FROM file_cut WHERE is_train)
  AND movie_id IN (SELECT movie_id FROM file_cut WHERE is_train)
