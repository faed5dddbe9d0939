-- All ratings, and whether each is among the first 80 percent of the file.
file_cut AS (
    SELECT *, row_number() OVER (ORDER BY row_id) <= count(*) OVER () * 4 // 5 AS is_train FROM ratings
)
