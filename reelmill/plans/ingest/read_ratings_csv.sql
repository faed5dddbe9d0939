WITH
-- with: csv_lines
,
typed AS (
    SELECT file_id, line_no, cells,
           CASE WHEN regexp_full_match(cells[1], '-?[0-9]+') THEN try_cast(cells[1] AS INT) END AS user_id,
           CASE WHEN regexp_full_match(cells[2], '-?[0-9]+') THEN try_cast(cells[2] AS INT) END AS movie_id,
           CASE WHEN regexp_full_match(cells[3], '-?[0-9]+(\.[0-9]+)?') THEN cells[3]::FLOAT END AS rating,
           CASE WHEN regexp_full_match(cells[4], '-?[0-9]+') THEN try_cast(cells[4] AS INT) END AS rated_at
    FROM csv_lines
    WHERE line_no > 1 AND file_id IN (
        SELECT file_id FROM csv_lines WHERE line_no = 1 AND line = 'userId,movieId,rating,timestamp')
)
SELECT file_id, line_no, user_id, movie_id, rating, rated_at,
       len(cells) <> 4
       OR (user_id IS NULL AND cells[1] <> '') OR (movie_id IS NULL AND cells[2] <> '')
       OR (rating IS NULL AND cells[3] <> '') OR (rated_at IS NULL AND cells[4] <> '') AS malformed
FROM typed
