WITH places AS (
    SELECT user_id, movie_id, count(*) OVER () * 4 // 5 AS n_train,
           row_number() OVER (ORDER BY row_id) AS file,
           row_number() OVER (ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, row_id) AS "user",
           row_number() OVER (
               ORDER BY rated_at NULLS FIRST, user_id NULLS FIRST, movie_id NULLS FIRST, row_id) AS "time"
    FROM ratings
),
cuts AS (
    SELECT cut_order, user_id, place <= n_train AS is_train,
           user_id IS NOT NULL AND bool_or(is_train) OVER (PARTITION BY cut_order, user_id) AS user_known,
           movie_id IS NOT NULL AND bool_or(is_train) OVER (PARTITION BY cut_order, movie_id) AS movie_known
    FROM places UNPIVOT (place FOR cut_order IN (file, "user", "time"))
)
SELECT cut_order,
       count(*) FILTER (is_train) AS n_train,
       count(*) FILTER (NOT is_train) AS n_test,
       count(*) FILTER (NOT is_train AND NOT user_known) AS n_cold_user,
       count(*) FILTER (NOT is_train AND NOT movie_known) AS n_cold_movie,
       count(*) FILTER (NOT is_train AND user_known AND movie_known) AS n_scorable,
       count(DISTINCT user_id) FILTER (NOT is_train AND user_known AND movie_known) AS n_scorable_users
FROM (VALUES ('file'), ('user'), ('time')) orders (cut_order) LEFT JOIN cuts USING (cut_order)
GROUP BY cut_order
