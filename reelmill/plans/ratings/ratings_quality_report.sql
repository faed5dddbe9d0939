WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY row_id) AS no_in_pair,
           row_number() OVER (
               PARTITION BY user_id, movie_id, rating, rated_at ORDER BY row_id) AS no_in_copies,
           movie_id IN (SELECT movie_id FROM movies) AS listed
    FROM ratings
),
counts AS (
    SELECT count(*) AS n_total,
           count(*) FILTER (user_id IS NULL) AS null_user,
           count(*) FILTER (movie_id IS NULL) AS null_movie,
           count(*) FILTER (rating IS NULL) AS null_rating,
           count(*) FILTER (rated_at IS NULL) AS null_time,
           count(*) FILTER (isnan(rating) OR rating < 0.5 OR rating > 5) AS out_of_range,
           count(*) FILTER (rating BETWEEN 0.5 AND 5 AND 2 * rating <> floor(2 * rating)) AS off_step,
           count(*) FILTER (movie_id IS NOT NULL AND NOT listed) AS unlisted_movie,
           count(*) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL AND no_in_pair > 1) AS repeated_pair,
           count(*) FILTER (no_in_copies > 1) AS repeated_row
    FROM numbered
)
SELECT check_name, n_rows, n_total
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_total) INTO NAME check_name VALUE n_rows)
