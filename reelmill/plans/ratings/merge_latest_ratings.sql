WITH
-- with: file_cut
SELECT user_id, movie_id, row_id, rating, rated_at,
       CASE WHEN NOT bool_or(is_train) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
            WHEN NOT is_train THEN 'updated' ELSE 'kept' END AS merge_result
FROM file_cut
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, row_id DESC) = 1
